SELECT start_station_id, end_station_id, count(*) AS ride_count,
       quantile_cont(duration::DOUBLE, 0.5) AS median_seconds, quantile_cont(duration::DOUBLE, 0.9) AS p90_seconds,
       3600 * max(km) / median_seconds AS speed_kmh
FROM {rides}
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration > 0
GROUP BY start_station_id, end_station_id
