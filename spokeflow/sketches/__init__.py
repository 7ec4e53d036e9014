"""Approximate aggregation, sampling and similarity search, for when an exact query would shuffle too much data."""
