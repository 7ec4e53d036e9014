-- The change log with its typed-in coordinates judged and, where possible, read as numbers.
SELECT *,
       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number_pattern,
       try_cast(trim(latitude, ' ') AS DOUBLE) AS lat,
       try_cast(trim(longitude, ' ') AS DOUBLE) AS lon,
       CASE
           WHEN coalesce(trim(latitude, ' '), '') = '' OR coalesce(trim(longitude, ' '), '') = '' THEN 'missing'
           WHEN NOT regexp_full_match(trim(latitude, ' '), number_pattern)
             OR NOT regexp_full_match(trim(longitude, ' '), number_pattern) THEN 'not_numeric'
           WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 'ok'
           ELSE 'out_of_range'
       END AS status
FROM station_changes
