-- Each undock and dock once, if it was received within six hours.
SELECT DISTINCT event_id, station_id, kind, event_time
FROM dock_events
WHERE kind IN ('undock', 'dock') AND station_id IS NOT NULL
  AND received_at BETWEEN event_time AND event_time + INTERVAL 6 HOURS
