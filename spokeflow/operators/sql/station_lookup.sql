WITH listed AS (
    SELECT s.id, p.latitude AS lat1, p.longitude AS lon1, s.latitude AS lat2, s.longitude AS lon2
    FROM stations s JOIN {points_with_null_id} p ON p.id IS NOT DISTINCT FROM s.id
)
SELECT id, lat1 AS latitude, lon1 AS longitude, count(*) AS row_count,
       count(DISTINCT (lat2, lon2)) AS point_count, max(km) AS spread_km
FROM (SELECT *, {geodesic_km} AS km FROM listed)
GROUP BY ALL
