WITH spans AS (SELECT DISTINCT bike_id, rental_id, start_date, end_date FROM trips WHERE end_date > start_date)
SELECT bike_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
       max(epoch_us(least(a.end_date, b.end_date)) - epoch_us(greatest(a.start_date, b.start_date))) // 1000000
           AS overlap_seconds
FROM spans a JOIN spans b USING (bike_id)
WHERE a.rental_id < b.rental_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
