-- Every counted pair with its km on the caller's table of points, null unless both ends are in it.
SELECT *, {geodesic_km} AS km
FROM (
    SELECT pairs.*, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM {pair_counts} pairs
    LEFT JOIN points a ON a.id IS NOT DISTINCT FROM start_station_id
    LEFT JOIN points b ON b.id IS NOT DISTINCT FROM end_station_id
)
