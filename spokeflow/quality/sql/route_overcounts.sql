WITH current AS (SELECT start_station_id, end_station_id, count(*) AS rentals FROM {rentals} GROUP BY ALL)
SELECT start_station_id, end_station_id, ride_count, coalesce(rentals, 0) AS rental_count,
       ride_count * coalesce(km, 0) AS total_distance_km, (ride_count - rental_count) * coalesce(km, 0) AS excess_km
FROM {routes} routes LEFT JOIN current USING (start_station_id, end_station_id)
WHERE has_both_ids AND ride_count > rental_count
