WITH firsts AS (
    SELECT *
    FROM dock_events
    WHERE rental_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id, kind ORDER BY event_time, event_id) = 1
),
matched AS (
    SELECT rental_id, undock.station_id AS start_station_id, dock.station_id AS end_station_id,
           undock.event_time AS started_at, dock.event_time AS ended_at,
           a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM (FROM firsts WHERE kind = 'undock') undock
    FULL JOIN (FROM firsts WHERE kind = 'dock') dock USING (rental_id)
    LEFT JOIN {points} a ON a.id = undock.station_id
    LEFT JOIN {points} b ON b.id = dock.station_id
)
SELECT rental_id,
       CASE
           WHEN ended_at IS NULL THEN 'open'
           WHEN started_at IS NULL THEN 'orphan'
           WHEN ended_at < started_at THEN 'reversed'
           WHEN ended_at > started_at + INTERVAL 3 HOURS THEN 'overdue'
           ELSE 'complete'
       END AS status,
       start_station_id, end_station_id, started_at, ended_at, {geodesic_km} AS distance_km
FROM matched
