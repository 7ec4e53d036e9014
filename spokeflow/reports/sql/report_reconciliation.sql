SELECT start_station_id, end_station_id, ride_count,
       printf('%.2f', ride_count * km)::DECIMAL(18, 2) AS distances_km,
       if(has_both_ids, coalesce(distances_km, 0), NULL)::DECIMAL(18, 2) AS summary_km,
       CASE
           WHEN NOT has_both_ids THEN 'null_id'
           WHEN km IS NULL THEN 'unknown_station'
           WHEN start_station_id = end_station_id THEN 'round_trip'
           ELSE 'measured'
       END AS verdict
FROM {routes}
