WITH names AS (
    SELECT replace(lower(station_name), ' ', '') AS name, min(id) AS id
    FROM stations
    GROUP BY name
    HAVING name <> '' AND count(DISTINCT id) = 1
),
repaired AS (
    SELECT coalesce(start_station_id, a.id) AS start_id, coalesce(end_station_id, b.id) AS end_id,
           start_station_id IS NULL OR end_station_id IS NULL AS recovered
    FROM trips
    LEFT JOIN names a ON a.name = replace(lower(start_station_name), ' ', '')
    LEFT JOIN names b ON b.name = replace(lower(end_station_name), ' ', '')
)
SELECT start_id AS start_station_id, end_id AS end_station_id, count(*) AS ride_count,
       count(*) FILTER (recovered) AS recovered_count
FROM repaired
WHERE start_id IS NOT NULL AND end_id IS NOT NULL
GROUP BY ALL
