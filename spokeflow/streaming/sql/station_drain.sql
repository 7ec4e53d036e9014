WITH windowed AS (
    SELECT station_id, kind,
           time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {timely_movements}
)
SELECT station_id, window_start, count(*) FILTER (kind = 'undock') AS undocks, count(*) FILTER (kind = 'dock') AS docks,
       undocks - docks AS net_loss
FROM windowed
GROUP BY station_id, window_start
HAVING net_loss >= 2
