SELECT DISTINCT rental_id, start_station_id, end_station_id, start_date, end_date FROM trips
