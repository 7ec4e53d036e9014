SELECT * EXCLUDE (line) FROM {route_totals}
