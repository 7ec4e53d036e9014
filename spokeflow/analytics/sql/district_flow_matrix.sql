WITH placed AS (
    SELECT coalesce(a.town, '(unknown)') AS start_town, coalesce(a.district, '(unknown)') AS start_district,
           coalesce(b.town, '(unknown)') AS end_town, coalesce(b.district, '(unknown)') AS end_district,
           ride_count AS rides, total_distance_km AS km
    FROM {route_totals} totals
    LEFT JOIN {points} a ON a.id = start_station_id
    LEFT JOIN {points} b ON b.id = end_station_id
)
SELECT CASE grouping(start_town, start_district) WHEN 0 THEN 'district' WHEN 1 THEN 'town' ELSE 'all' END AS grain,
       start_town, start_district, end_town, end_district, sum(rides)::BIGINT AS ride_count,
       sum(km) AS total_distance_km
FROM placed
GROUP BY GROUPING SETS ((start_town, start_district, end_town, end_district), (start_town, end_town), ())
HAVING count(*) > 0
