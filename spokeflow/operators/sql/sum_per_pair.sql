SELECT start_station_id, end_station_id, sum(km) AS total_distance_km FROM {rides} WHERE km IS NOT NULL GROUP BY ALL
