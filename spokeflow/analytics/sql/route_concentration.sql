SELECT start_station_id, end_station_id, ride_count, row_number() OVER ranking AS place,
       (sum(ride_count) OVER ranking)::BIGINT AS cumulative_rides,
       sum(ride_count) OVER ranking / sum(ride_count) OVER () AS cumulative_share
FROM {pair_counts}
WHERE has_both_ids
WINDOW ranking AS (ORDER BY ride_count DESC, start_station_id, end_station_id)
