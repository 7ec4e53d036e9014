SELECT start_station_id, end_station_id, count(*) AS ride_count
FROM trips
WHERE start_station_id IN (SELECT id FROM stations) AND end_station_id IN (SELECT id FROM stations)
GROUP BY ALL
