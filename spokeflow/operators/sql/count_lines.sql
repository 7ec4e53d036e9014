SELECT printf('%s,%d', pair_text, ride_count) AS value FROM {pair_counts}
