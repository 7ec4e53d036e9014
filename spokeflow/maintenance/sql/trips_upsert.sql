SELECT rental_id, start_station_id, end_station_id, start_date, end_date, duration, bike_id, loaded_at,
       first_loaded_at
FROM {rentals} rentals
JOIN (SELECT rental_id, min(loaded_at) AS first_loaded_at FROM trips GROUP BY ALL) firsts USING (rental_id)
