-- Every valid fix with the id of its nearest station within 0.3 km, if any.
WITH fixes AS MATERIALIZED {fixes},
candidates AS MATERIALIZED (
    SELECT ride_id, is_end, id, f.latitude AS lat1, f.longitude AS lon1, p.latitude AS lat2, p.longitude AS lon2
    FROM fixes f JOIN {points} p ON p.latitude BETWEEN f.latitude - 0.003 AND f.latitude + 0.003
),
measured AS MATERIALIZED (SELECT ride_id, is_end, id, {geodesic_km} AS km FROM candidates),
nearest AS (
    SELECT ride_id, is_end, first(id ORDER BY round(km, 9), id) AS id FROM measured WHERE km <= 0.3 GROUP BY ALL
)
SELECT * FROM fixes LEFT JOIN nearest USING (ride_id, is_end)
