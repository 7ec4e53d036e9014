WITH monthly AS (
    SELECT bike_id, date_trunc('month', start_date)::DATE AS month_start, count(*) AS ride_count,
           count(*) - count(km) AS unmeasured_count, coalesce(sum(km), 0) AS distance_km
    FROM {rentals} rentals LEFT JOIN {routes} routes USING (start_station_id, end_station_id)
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(distance_km) OVER (PARTITION BY bike_id ORDER BY month_start) AS odometer_km FROM monthly
