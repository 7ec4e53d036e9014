WITH points AS {points_with_null_id}
SELECT start_station_id, end_station_id, ride_count * km AS total_distance_km,
       printf('%s,%.2f', pair_text, total_distance_km) AS line
FROM {routes_on_points}
WHERE lat1 IS NOT NULL AND lat2 IS NOT NULL
