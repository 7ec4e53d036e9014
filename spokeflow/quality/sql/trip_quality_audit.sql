SELECT loaded_at::DATE AS load_day,
       count(*) AS row_count,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS null_id_rows,
       count(*) FILTER (start_station_id NOT IN (SELECT id FROM {points})
                        AND start_station_id IS NOT NULL
                        OR end_station_id NOT IN (SELECT id FROM {points})
                        AND end_station_id IS NOT NULL) AS unknown_station_rows,
       count(*) FILTER (start_date IS NULL OR end_date IS NULL OR duration IS NULL) AS null_time_rows,
       count(*) FILTER (end_date < start_date) AS reversed_rows,
       count(*) FILTER (abs(duration::HUGEINT * 1000000 - (epoch_us(end_date) - epoch_us(start_date))) > 60000000)
           AS duration_mismatch_rows,
       count(*) FILTER (loaded_at > start_date + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (delivery > 1) AS repeat_rows
FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY loaded_at) AS delivery FROM trips)
GROUP BY load_day
