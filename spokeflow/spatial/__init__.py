"""Geospatial analysis: nearest stations, dockless rides and unserved demand."""
