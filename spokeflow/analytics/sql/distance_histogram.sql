WITH bands AS (
    SELECT bike_model, least(floor(km / 0.5e0), 40)::INT AS band, count(*) AS ride_count, sum(km) AS total_distance_km
    FROM {rides}
    WHERE km IS NOT NULL AND start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT *,
       sum(ride_count) OVER (PARTITION BY bike_model ORDER BY band) / sum(ride_count) OVER (PARTITION BY bike_model)
           AS cumulative_share
FROM bands
