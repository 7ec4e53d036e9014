WITH rides AS (
    SELECT start_station_id, if(isodow(start_date) >= 6, 'weekend', 'weekday') AS day_type,
           hour(start_date)::INT AS hour_of_day, start_date::DATE AS ride_day
    FROM trips
    WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL
),
hourly AS (SELECT start_station_id, day_type, hour_of_day, count(*) AS departures FROM rides GROUP BY ALL),
calendar AS (SELECT day_type, count(DISTINCT ride_day) AS day_count FROM rides GROUP BY ALL)
SELECT hourly.*, departures / day_count AS mean_per_day,
       row_number() OVER (PARTITION BY start_station_id, day_type ORDER BY departures DESC, hour_of_day) = 1 AS is_peak
FROM hourly JOIN calendar USING (day_type)
