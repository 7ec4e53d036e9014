SELECT id, latitude, longitude FROM stations
