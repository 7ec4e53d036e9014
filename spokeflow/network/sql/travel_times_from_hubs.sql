WITH RECURSIVE
rides AS (SELECT * FROM trips WHERE start_station_id <> end_station_id AND duration > 0),
legs AS MATERIALIZED (
    SELECT start_station_id, end_station_id, list_sort(list(duration))[(count(*) + 1) // 2] AS leg_seconds
    FROM rides
    GROUP BY start_station_id, end_station_id
    HAVING count(*) >= 3
),
hubs AS (
    SELECT first(id ORDER BY departures DESC, id) AS id
    FROM (SELECT start_station_id AS id, count(*) AS departures FROM rides GROUP BY ALL) busy JOIN {points} p USING (id)
    WHERE town IS NOT NULL
    GROUP BY town
),
best (station_id, way) USING KEY (station_id) AS (
    SELECT id, [0, 0, id] FROM hubs
    UNION ALL
    SELECT end_station_id, min([best.way[1] + leg_seconds, best.way[2] + 1, best.way[3]]) AS offer
    FROM best
    JOIN legs ON start_station_id = best.station_id
    LEFT JOIN recurring.best so_far ON so_far.station_id = end_station_id
    GROUP BY end_station_id, so_far.way
    HAVING so_far.way IS NULL OR offer < so_far.way
)
SELECT station_id, way[3] AS hub_id, way[1] AS travel_seconds, way[2]::INT AS leg_count FROM best
