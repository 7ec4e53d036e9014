SELECT start_station_id, end_station_id FROM trips
