SELECT *
FROM {route_totals}
WHERE start_station_id IN (SELECT id FROM stations) AND end_station_id IN (SELECT id FROM stations)
