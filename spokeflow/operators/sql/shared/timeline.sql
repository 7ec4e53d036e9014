-- Each station's point from each instant on, beginning with the registry's.
SELECT id AS station_id, TIMESTAMP '-infinity' AS since, latitude, longitude FROM {points}
UNION ALL
SELECT station_id, changed_at, latitude, longitude
FROM {valid_changes}
QUALIFY row_number() OVER (PARTITION BY station_id, changed_at ORDER BY change_id DESC) = 1
