SELECT printf('%s,%.2f', pair_text, ride_count * km) AS value FROM {routes} WHERE km IS NOT NULL
