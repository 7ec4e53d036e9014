"""Exact route, station, time-series and fleet metrics."""
