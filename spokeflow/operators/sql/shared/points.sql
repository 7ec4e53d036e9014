-- One row per known station.
SELECT * FROM {points_with_null_id} WHERE id IS NOT NULL
