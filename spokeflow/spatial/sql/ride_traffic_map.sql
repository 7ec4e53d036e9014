-- A line is cut wherever it meets the grid; every cut and a point between each two neighbouring cuts mark its tiles.
WITH fixes AS (
    SELECT ride_id, place, fix.latitude AS lat1, fix.longitude AS lon1, lon1 % 360 AS turn,
           (turn + CASE WHEN turn >= 180 THEN -360 WHEN turn < -180 THEN 360 ELSE 0 END) / 360 * 262144 AS x1,
           -asinh(tan(radians(lat1))) / (2 * pi()) * 262144 AS y1
    FROM (
        SELECT ride_id, unnest(path) AS fix, generate_subscripts(path, 1) AS place
        FROM (
            SELECT ride_id, [struct_pack(latitude := start_latitude, longitude := start_longitude)]
                   || coalesce(waypoints, [])
                   || [struct_pack(latitude := end_latitude, longitude := end_longitude)] AS path
            FROM gps_rides
        )
    )
    WHERE abs(fix.latitude) <= 85 AND isfinite(fix.longitude)
),
steps AS (
    SELECT *, lag(lat1) OVER w AS lat2, lag(lon1) OVER w AS lon2, lag(x1) OVER w - x1 AS east, lag(y1) OVER w - y1 AS dy
    FROM fixes
    WINDOW w AS (PARTITION BY ride_id ORDER BY place)
),
legs AS (
    SELECT *, east - 262144 * round(east / 262144) AS dx FROM steps WHERE lat2 IS NOT NULL AND {geodesic_km} <= 2
),
cuts AS (
    SELECT ride_id, place, (line - x1) / dx AS t, line::DOUBLE AS x, y1 + t * dy AS y
    FROM (SELECT *, unnest(range(floor(least(x1, x1 + dx))::INT + 1, ceil(greatest(x1, x1 + dx))::INT)) AS line FROM legs)
    UNION ALL
    SELECT ride_id, place, (line - y1) / dy AS t, x1 + t * dx, line
    FROM (SELECT *, unnest(range(floor(least(y1, y1 + dy))::INT + 1, ceil(greatest(y1, y1 + dy))::INT)) AS line FROM legs)
    UNION ALL
    SELECT ride_id, place, t, x1 + t * dx, y1 + t * dy FROM (SELECT *, unnest([0, 1]) AS t FROM legs)
),
marks AS (
    SELECT ride_id, 1 AS is_fix, x1 AS x, y1 AS y FROM fixes
    UNION ALL
    SELECT ride_id, 0, x, y FROM cuts WHERE t > 0 AND t < 1
    UNION ALL
    SELECT ride_id, 0, (x + lag(x) OVER w) / 2, (y + lag(y) OVER w) / 2
    FROM cuts
    WINDOW w AS (PARTITION BY ride_id, place ORDER BY t)
)
SELECT zoom::INT AS zoom, ((floor(x)::BIGINT + 393216) % 262144) >> (18 - zoom) AS tile_x,
       (floor(y)::BIGINT + 131072) >> (18 - zoom) AS tile_y,
       count(DISTINCT ride_id) AS ride_count, sum(is_fix)::BIGINT AS fix_count
FROM (SELECT *, unnest(range(10, 19)) AS zoom FROM marks WHERE x IS NOT NULL)
GROUP BY ALL
