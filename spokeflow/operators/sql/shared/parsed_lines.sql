-- Every extract line with its status and, if that is 'ok', its typed fields.
WITH split AS (
    SELECT line_id, raw_line,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){9}') AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda text: nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
           ) AS fields
    FROM trip_lines
),
judged AS (
    SELECT line_id,
           CASE
               WHEN coalesce(raw_line, '') = '' THEN 'blank'
               WHEN starts_with(raw_line, 'rental_id,') THEN 'header'
               WHEN NOT well_formed THEN 'bad_shape'
               WHEN list_bool_or(list_transform(
                   list_select(fields, [1, 2, 3, 5, 8]),
                   lambda text: text IS NOT NULL
                       AND (NOT regexp_full_match(text, '-?[0-9]+') OR try_cast(text AS BIGINT) IS NULL)
               )) THEN 'bad_number'
               WHEN list_bool_or(list_transform(
                   list_select(fields, [4, 7]),
                   lambda text: text LIKE '%/0000 %'
                       OR strftime(try_strptime(text, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M') IS DISTINCT FROM text
               )) THEN 'bad_date'
               WHEN fields[1] IS NULL THEN 'no_rental_id'
               ELSE 'ok'
           END AS status,
           fields
    FROM split
)
SELECT line_id, status, f[1]::BIGINT AS rental_id, f[2]::BIGINT AS duration, f[3]::BIGINT AS bike_id,
       strptime(f[4], '%d/%m/%Y %H:%M') AS end_date, f[5]::BIGINT AS end_station_id, f[6] AS end_station_name,
       strptime(f[7], '%d/%m/%Y %H:%M') AS start_date, f[8]::BIGINT AS start_station_id, f[9] AS start_station_name
FROM (SELECT line_id, status, if(status = 'ok', fields, NULL) AS f FROM judged)
