SELECT rental_id, start_station_id, end_station_id, duration, km AS distance_km, 3600 * km / duration AS speed_kmh
FROM {rides}
WHERE duration > 0 AND speed_kmh > 40
