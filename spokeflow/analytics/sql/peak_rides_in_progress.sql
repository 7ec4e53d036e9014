WITH rentals AS (SELECT * FROM {rentals} WHERE end_date > start_date),
started AS (SELECT start_date::DATE AS ride_day, count(*) AS started_count FROM rentals GROUP BY ALL),
marks AS (
    SELECT start_date AS moment, 1 AS step FROM rentals
    UNION ALL SELECT end_date, -1 FROM rentals
    UNION ALL SELECT ride_day::TIMESTAMP, 0 FROM started
),
levels AS (SELECT moment, sum(step) OVER (ORDER BY moment) AS under_way FROM marks)
SELECT ride_day, started_count, max(under_way)::BIGINT AS peak_rides,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM started JOIN levels ON moment::DATE = ride_day
GROUP BY ALL
