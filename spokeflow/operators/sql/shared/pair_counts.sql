-- Every pair that occurs, with its rides and its ids as the reports print them.
SELECT start_station_id, end_station_id, count(*) AS ride_count,
       coalesce(start_station_id::VARCHAR, 'None') || ',' || coalesce(end_station_id::VARCHAR, 'None') AS pair_text,
       start_station_id IS NOT NULL AND end_station_id IS NOT NULL AS has_both_ids
FROM trips
GROUP BY start_station_id, end_station_id
