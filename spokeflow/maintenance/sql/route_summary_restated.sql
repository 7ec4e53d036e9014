WITH new_points AS (
    SELECT station_id AS id, latitude, longitude
    FROM {timeline}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY since DESC) = 1
),
affected AS (
    SELECT id
    FROM new_points n LEFT JOIN {points} o USING (id)
    WHERE n.latitude IS DISTINCT FROM o.latitude OR n.longitude IS DISTINCT FROM o.longitude
),
new_routes AS (WITH points AS (FROM new_points) FROM {routes_on_points})
SELECT start_station_id, end_station_id, o.ride_count, o.total_distance_km AS old_total_km,
       o.ride_count * coalesce(n.km, 0) AS new_total_km
FROM {route_totals} o JOIN new_routes n USING (start_station_id, end_station_id)
WHERE start_station_id IN (FROM affected) OR end_station_id IN (FROM affected)
