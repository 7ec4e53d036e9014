SELECT start_station_id, end_station_id, ride_count, km AS distance_km, ride_count * km AS total_distance_km
FROM {routes}
WHERE km IS NOT NULL
