SELECT start_station_id, end_station_id, ride_count, coalesce(km, 0) AS distance_km FROM {routes}
