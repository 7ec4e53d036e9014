SELECT date_trunc('hour', start_date) AS hour_start, start_station_id, end_station_id, count(*) AS ride_count
FROM trips
WHERE loaded_at BETWEEN start_date AND start_date + INTERVAL 24 HOURS
  AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
