WITH legs AS (
    SELECT *,
           start_station_id = lag(end_station_id) OVER bike
           AND epoch(start_date - lag(end_date) OVER bike) BETWEEN 0 AND 300 AS continues
    FROM {rentals}
    WHERE bike_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW bike AS (PARTITION BY bike_id ORDER BY start_date, rental_id)
),
numbered AS (
    SELECT *, row_number() OVER bike AS leg, sum(if(continues, 0, 1)) OVER bike AS journey
    FROM legs
    WINDOW bike AS (PARTITION BY bike_id ORDER BY start_date, rental_id)
)
SELECT first(rental_id ORDER BY leg) AS first_rental_id, bike_id,
       first(start_station_id ORDER BY leg) AS start_station_id, last(end_station_id ORDER BY leg) AS end_station_id,
       first(start_date ORDER BY leg) AS start_date, last(end_date ORDER BY leg) AS end_date, count(*) AS leg_count
FROM numbered
GROUP BY bike_id, journey
HAVING leg_count >= 2
