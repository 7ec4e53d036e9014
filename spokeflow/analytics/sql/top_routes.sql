WITH totals AS {route_totals},
entries AS (
    SELECT 'rides' AS ranking, ride_count::DOUBLE AS merit, * FROM totals
    UNION ALL
    SELECT 'km', round(total_distance_km, 2), * FROM totals
)
SELECT ranking,
       (row_number() OVER (PARTITION BY ranking ORDER BY merit DESC, start_station_id, end_station_id))::INT AS place,
       start_station_id, end_station_id, ride_count, total_distance_km
FROM entries
QUALIFY place <= 100
