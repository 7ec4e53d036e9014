WITH daily AS (
    SELECT start_date::DATE AS ride_day, count(*) AS rides, sum(km) AS km,
           count(DISTINCT start_station_id || ',' || end_station_id) AS routes
    FROM {rides}
    GROUP BY ALL
),
calendar AS (SELECT unnest(generate_series(min(ride_day), max(ride_day), INTERVAL 1 DAY))::DATE AS ride_day FROM daily),
filled AS (
    SELECT ride_day, coalesce(rides, 0) AS ride_count, coalesce(routes, 0) AS route_count,
           coalesce(km, 0) AS distance_km
    FROM calendar LEFT JOIN daily USING (ride_day)
)
SELECT *, (sum(ride_count) OVER (ORDER BY ride_day ROWS 6 PRECEDING))::BIGINT AS rides_7d,
       sum(distance_km) OVER (ORDER BY ride_day) AS cumulative_km
FROM filled
