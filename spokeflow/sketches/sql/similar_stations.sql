WITH reached AS (
    SELECT start_station_id, end_station_id, count(*) OVER (PARTITION BY start_station_id) AS size
    FROM {pair_counts}
    WHERE has_both_ids
    QUALIFY size >= 10
)
SELECT a.start_station_id AS station_a, b.start_station_id AS station_b, count(*) AS shared_count,
       count(*) / (max(a.size) + max(b.size) - count(*)) AS similarity
FROM reached a JOIN reached b ON a.end_station_id = b.end_station_id AND a.start_station_id < b.start_station_id
GROUP BY ALL
HAVING similarity >= 0.7e0
