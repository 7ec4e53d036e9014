WITH weekly AS (
    SELECT date_trunc('week', start_date)::DATE AS week_start, start_station_id, end_station_id, count(*) AS rides
    FROM trips
    WHERE start_date IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly)
SELECT week_start, start_station_id, end_station_id, coalesce(weekly.rides, 0) AS ride_count,
       coalesce(earlier.rides, 0) AS previous_count, (ride_count - previous_count) / earlier.rides AS growth
FROM weekly FULL JOIN earlier USING (week_start, start_station_id, end_station_id)
WHERE week_start <= (SELECT max(week_start) FROM weekly)
