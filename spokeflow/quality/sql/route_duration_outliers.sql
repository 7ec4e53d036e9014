WITH centred AS (
    SELECT rental_id, start_station_id, end_station_id, duration, median(duration::DOUBLE) OVER route AS median_duration
    FROM trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration > 0
    WINDOW route AS (PARTITION BY start_station_id, end_station_id)
    QUALIFY count(*) OVER route >= 10
)
SELECT *, median(abs(duration - median_duration)) OVER route AS median_deviation
FROM centred
WINDOW route AS (PARTITION BY start_station_id, end_station_id)
QUALIFY median_deviation > 0 AND abs(duration - median_duration) > 5 * median_deviation
