"""Data-quality checks that detect, count and repair defects in the trip data behind the reports."""
