-- Each rental's latest version.
SELECT *
FROM trips
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY loaded_at DESC, end_date DESC NULLS LAST, end_station_id DESC NULLS LAST, start_date DESC NULLS LAST,
             start_station_id DESC NULLS LAST, bike_id DESC NULLS LAST, duration DESC NULLS LAST
) = 1
