WITH latest AS (
    SELECT *
    FROM dock_events
    WHERE kind IN ('undock', 'dock') AND bike_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT bike_id, if(kind = 'undock', 'riding', 'docked') AS status, station_id, event_time AS status_since,
       EXISTS (
           FROM dock_events fault
           WHERE fault.kind = 'fault' AND fault.bike_id = latest.bike_id AND fault.event_time >= latest.event_time
       ) AS fault_reported
FROM latest
