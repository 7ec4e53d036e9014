-- The dockless rides with two valid ends, and the km between them.
WITH ends AS MATERIALIZED (
    SELECT ride_id, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM {fixes} a JOIN {fixes} b USING (ride_id)
    WHERE NOT a.is_end AND b.is_end
)
SELECT *, {geodesic_km} AS direct_km FROM ends
