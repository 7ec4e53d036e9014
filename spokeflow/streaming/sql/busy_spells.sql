WITH marked AS (
    SELECT *,
           epoch(event_time - lag(event_time) OVER (PARTITION BY station_id ORDER BY event_time)) > 600 AS opens
    FROM {timely_movements}
)
SELECT station_id, min(event_time) AS spell_start, max(event_time) AS spell_end,
       count(*) FILTER (kind = 'undock') AS undocks, count(*) FILTER (kind = 'dock') AS docks
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY station_id ORDER BY event_time) AS spell FROM marked)
GROUP BY station_id, spell
