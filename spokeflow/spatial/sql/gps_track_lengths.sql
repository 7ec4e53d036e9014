WITH paths AS (
    SELECT ride_id, direct_km,
           [struct_pack(latitude := lat1, longitude := lon1)]
           || list_filter(waypoints, lambda fix: abs(fix.latitude) <= 90 AND isfinite(fix.longitude))
           || [struct_pack(latitude := lat2, longitude := lon2)] AS path
    FROM gps_rides JOIN {direct_distances} direct USING (ride_id)
),
legs AS (
    SELECT ride_id, direct_km, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM (SELECT ride_id, direct_km, unnest(path[:-2]) AS a, unnest(path[2:]) AS b FROM paths WHERE len(path) > 2)
)
SELECT ride_id, (count(*) - 1)::INT AS waypoint_count, sum(km) AS path_km, direct_km,
       if(direct_km < 0.05, NULL, path_km / direct_km) AS detour_ratio
FROM (SELECT *, {geodesic_km} AS km FROM legs)
GROUP BY ride_id, direct_km
