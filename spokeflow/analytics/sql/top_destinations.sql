SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY ride_count DESC, end_station_id))::INT AS place,
       end_station_id, ride_count, ride_count / sum(ride_count) OVER (PARTITION BY start_station_id) AS share
FROM {pair_counts}
WHERE start_station_id <> end_station_id
QUALIFY place <= 3
