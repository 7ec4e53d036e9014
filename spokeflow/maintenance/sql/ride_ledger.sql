WITH first_moves AS (
    SELECT *
    FROM dock_events
    WHERE rental_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id, kind ORDER BY event_time, event_id) = 1
),
offers AS (
    SELECT 1 AS trust, rental_id, 'trips' AS source, start_station_id, end_station_id, start_date, end_date
    FROM {rentals}
    UNION ALL
    SELECT 2, rental_id, 'dock_events', undock.station_id, dock.station_id, undock.event_time, dock.event_time
    FROM (FROM first_moves WHERE kind = 'undock') undock
    FULL JOIN (FROM first_moves WHERE kind = 'dock') dock USING (rental_id)
    UNION ALL
    SELECT 3, rental_id, 'trip_lines', start_station_id, end_station_id, start_date, end_date
    FROM {parsed_lines}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY line_id DESC) = 1
),
records AS (
    SELECT offers.*, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM offers
    LEFT JOIN {points} a ON a.id = start_station_id
    LEFT JOIN {points} b ON b.id = end_station_id
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY trust) = 1
)
SELECT rental_id, source, start_station_id, end_station_id, start_date, end_date, {geodesic_km} AS distance_km
FROM records
