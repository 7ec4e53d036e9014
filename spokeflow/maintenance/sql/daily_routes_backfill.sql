SELECT start_date::DATE AS ride_day, start_station_id, end_station_id, count(*) AS ride_count,
       count(*) FILTER (loaded_at::DATE - start_date::DATE >= 2) AS late_count,
       sum(coalesce(km, 0)) AS total_distance_km
FROM {rides}
WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
