WITH RECURSIVE
unserved AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ride_id, is_end) AS fix FROM {snapped_fixes} WHERE id IS NULL
),
candidates AS MATERIALIZED (
    SELECT a.fix AS a, b.fix AS b, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM unserved a JOIN unserved b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
),
links AS MATERIALIZED (SELECT a, b FROM candidates WHERE {geodesic_km} <= 0.2),
reach AS (
    SELECT a AS origin, a AS fix FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = fix
)
SELECT min(ride_id) AS first_ride_id, if(first(is_end ORDER BY fix), 'end', 'start') AS first_side,
       count(*) AS fix_count, count(DISTINCT ride_id) AS ride_count
FROM unserved JOIN (SELECT fix, min(origin) AS hotspot FROM reach GROUP BY fix) grouped USING (fix)
GROUP BY hotspot
HAVING fix_count >= 5
