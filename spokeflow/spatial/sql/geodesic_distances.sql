SELECT ride_id,
       CASE
           WHEN start_latitude + start_longitude + end_latitude + end_longitude IS NULL THEN 'missing'
           WHEN direct_km IS NULL THEN 'invalid'
           ELSE 'ok'
       END AS status,
       direct_km AS distance_km
FROM gps_rides LEFT JOIN {direct_distances} direct USING (ride_id)
