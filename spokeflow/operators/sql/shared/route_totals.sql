-- The route summary: pairs with both ids, at 0 km where a station is unknown.
SELECT start_station_id, end_station_id, ride_count, ride_count * coalesce(km, 0) AS total_distance_km,
       printf('%s,%d,%.2f', pair_text, ride_count, total_distance_km) AS line
FROM {routes}
WHERE has_both_ids
