WITH departures AS (
    SELECT start_station_id AS station_id, date_trunc('hour', start_date) AS hour,
           hour(start_date) + if(isodow(start_date) > 5, 24, 0) AS slot
    FROM {rentals}
    WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL
),
network AS (SELECT hour, slot, count(*) AS rides FROM departures GROUP BY ALL),
shares AS (
    SELECT station_id, slot, count(*) / sum(count(*)) OVER (PARTITION BY slot) AS share
    FROM departures
    GROUP BY station_id, slot
),
silences AS (
    SELECT station_id, hour + INTERVAL 1 HOUR AS silent_from, lead(hour) OVER w IS NULL AS ongoing,
           coalesce(lead(hour) OVER w, max(hour) OVER () + INTERVAL 1 HOUR) AS silent_until
    FROM (SELECT DISTINCT station_id, hour FROM departures)
    WINDOW w AS (PARTITION BY station_id ORDER BY hour)
)
SELECT station_id, silent_from, silent_until, sum(rides * share) AS lost_rides, ongoing
FROM silences
JOIN network ON hour >= silent_from AND hour < silent_until
JOIN shares USING (station_id, slot)
GROUP BY station_id, silent_from, silent_until, ongoing
HAVING round(lost_rides, 6) >= 5
