WITH moves AS (
    SELECT bike_id, lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_date, rental_id) AS from_station_id,
           start_station_id AS to_station_id
    FROM {rentals}
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY from_station_id <> to_station_id
),
counted AS (
    SELECT from_station_id, to_station_id, count(*) AS move_count, count(DISTINCT bike_id) AS bike_count,
           a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM moves LEFT JOIN {points} a ON a.id = from_station_id LEFT JOIN {points} b ON b.id = to_station_id
    GROUP BY ALL
)
SELECT from_station_id, to_station_id, move_count, bike_count, move_count * {geodesic_km} AS total_distance_km
FROM counted
