SELECT start_station_id, end_station_id, ride_count, printf('%s,%d', pair_text, ride_count) AS line
FROM {pair_counts}
WHERE has_both_ids
