SELECT * FROM {route_totals}
