WITH stays AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY station_id ORDER BY since) AS until
    FROM {timeline}
),
located AS (
    SELECT start_station_id, end_station_id, count(*) AS rides,
           a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM (SELECT *, coalesce(start_date, TIMESTAMP '-infinity') AS began FROM trips) rides
    LEFT JOIN stays a ON a.station_id = start_station_id AND began >= a.since AND began < a.until
    LEFT JOIN stays b ON b.station_id = end_station_id AND began >= b.since AND began < b.until
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT start_station_id, end_station_id, sum(rides)::BIGINT AS ride_count,
       sum(if(km IS NULL, 0, rides))::BIGINT AS measured_count, coalesce(sum(rides * km), 0) AS total_distance_km
FROM (SELECT *, {geodesic_km} AS km FROM located)
GROUP BY ALL
