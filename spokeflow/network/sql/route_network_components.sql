WITH RECURSIVE
both_ways AS (
    SELECT start_station_id AS a, end_station_id AS b, ride_count FROM {pair_counts} WHERE has_both_ids
    UNION ALL
    SELECT end_station_id, start_station_id, ride_count FROM {pair_counts} WHERE has_both_ids
),
links AS MATERIALIZED (SELECT a, b FROM both_ways GROUP BY ALL HAVING sum(ride_count) >= 3),
reach AS (
    SELECT a AS station_id, a AS other FROM both_ways
    UNION
    SELECT station_id, b FROM reach JOIN links ON a = other
)
SELECT station_id, min(other) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
