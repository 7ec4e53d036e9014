-- Every trips row with its km, null unless both stations are known.
SELECT trips.*, km FROM trips LEFT JOIN {routes} routes USING (start_station_id, end_station_id)
