SELECT line AS value FROM {route_totals}
