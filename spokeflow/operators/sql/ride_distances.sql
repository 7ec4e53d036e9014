SELECT rental_id, start_station_id, end_station_id, a.latitude AS start_latitude, a.longitude AS start_longitude,
       b.latitude AS end_latitude, b.longitude AS end_longitude, km AS distance_km
FROM {rides} rides
LEFT JOIN {points} a ON a.id = start_station_id
LEFT JOIN {points} b ON b.id = end_station_id
