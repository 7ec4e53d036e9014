SELECT *, (rides_ab - rides_ba) / (rides_ab + rides_ba) AS imbalance
FROM (
    SELECT least(start_station_id, end_station_id) AS station_a,
           greatest(start_station_id, end_station_id) AS station_b,
           count(*) FILTER (start_station_id < end_station_id) AS rides_ab,
           count(*) FILTER (start_station_id > end_station_id) AS rides_ba
    FROM trips
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
