WITH ends AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_date, true AS departs FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, start_date, false FROM trips
)
SELECT station_id, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals,
       min(start_date) AS first_seen, max(start_date) AS last_seen,
       first(name ORDER BY times_sent DESC, name) AS usual_name
FROM (SELECT *, count(name) OVER (PARTITION BY station_id, name) AS times_sent FROM ends)
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM {points})
GROUP BY station_id
