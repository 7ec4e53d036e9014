SELECT start_station_id, end_station_id, count(*) AS ride_count FROM trips GROUP BY ALL
