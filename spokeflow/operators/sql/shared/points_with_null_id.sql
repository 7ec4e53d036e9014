-- One row per id, the null id included.
SELECT id, latitude, longitude, town, district
FROM stations
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY latitude DESC, longitude DESC, town DESC NULLS LAST, district DESC NULLS LAST
) = 1
