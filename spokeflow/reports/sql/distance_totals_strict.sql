WITH points AS {points_with_null_id}
SELECT start_station_id, end_station_id, km IS NOT NULL AS resolved, ride_count * km AS total_distance_km,
       printf('%s,%.2f', pair_text, total_distance_km) AS line, bool_and(km IS NOT NULL) OVER () AS published
FROM {routes_on_points}
