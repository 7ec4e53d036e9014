SELECT 'easy' AS report, printf('%s,%d', pair_text, ride_count) AS value FROM {pair_counts} WHERE has_both_ids
UNION ALL
SELECT 'hard', line FROM {route_totals}
