-- The valid first and last fixes of dockless rides.
SELECT *
FROM (
    SELECT ride_id, false AS is_end, start_latitude AS latitude, start_longitude AS longitude FROM gps_rides
    UNION ALL
    SELECT ride_id, true, end_latitude, end_longitude FROM gps_rides
)
WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90
