WITH moves AS (
    SELECT *
    FROM {timeline}
    WINDOW station AS (PARTITION BY station_id ORDER BY since)
    QUALIFY latitude IS DISTINCT FROM lag(latitude) OVER station
         OR longitude IS DISTINCT FROM lag(longitude) OVER station
)
SELECT station_id, (count(latitude) OVER station)::INT AS version_no, latitude, longitude,
       nullif(since, TIMESTAMP '-infinity') AS valid_from, lead(since) OVER station AS valid_to
FROM moves
WINDOW station AS (PARTITION BY station_id ORDER BY since)
QUALIFY latitude IS NOT NULL
