SELECT rental_id, start_station_id, end_station_id
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
