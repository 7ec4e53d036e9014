WITH RECURSIVE
routes AS (SELECT start_station_id AS a, end_station_id AS b, ride_count FROM {pair_counts} WHERE has_both_ids),
arcs AS MATERIALIZED (SELECT a, b FROM routes WHERE ride_count >= 3),
reach AS (
    SELECT id AS station_id, id AS other FROM (SELECT unnest([a, b]) AS id FROM routes)
    UNION
    SELECT station_id, b FROM reach JOIN arcs ON a = other
),
relatives AS (
    SELECT station_id, other, bool_or(below) AS is_descendant, bool_or(NOT below) AS is_ancestor
    FROM (SELECT station_id, other, true AS below FROM reach UNION ALL SELECT other, station_id, false FROM reach)
    GROUP BY ALL
)
SELECT station_id, min(other) FILTER (is_descendant AND is_ancestor) AS component_id,
       count(*) FILTER (is_descendant AND is_ancestor) AS component_size,
       bool_and(is_ancestor) AND NOT bool_and(is_descendant) AS is_trap
FROM relatives
GROUP BY station_id
