SELECT start_station_id, end_station_id, count(*) AS ride_count, sum(coalesce(km, 0)) AS total_distance_km,
       max(loaded_at) AS last_loaded_at
FROM {rides}
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
