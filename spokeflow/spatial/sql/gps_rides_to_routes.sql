WITH snapped AS {snapped_fixes}
SELECT a.id AS start_station_id, b.id AS end_station_id, count(*) AS ride_count, sum(direct_km) AS total_distance_km
FROM {direct_distances} direct JOIN snapped a USING (ride_id) JOIN snapped b USING (ride_id)
WHERE NOT a.is_end AND b.is_end
GROUP BY ALL
