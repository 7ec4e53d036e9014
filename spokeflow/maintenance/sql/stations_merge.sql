SELECT id, latitude, longitude, station_name, last_change_id
FROM (
    SELECT id, latitude, longitude, station_name, NULL AS last_change_id, NULL AS changed_at
    FROM stations
    WHERE id IS NOT NULL
    UNION ALL
    SELECT station_id, latitude, longitude, station_name, change_id, changed_at FROM {valid_changes}
)
QUALIFY latitude IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY changed_at DESC NULLS LAST, last_change_id DESC, latitude DESC, longitude DESC,
             station_name DESC NULLS LAST
)
