WITH candidates AS (
    SELECT a.id AS station_id, b.id AS neighbour_id,
           a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM {points} a JOIN {points} b ON a.id <> b.id AND b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
),
measured AS MATERIALIZED (SELECT station_id, neighbour_id, {geodesic_km} AS distance_km FROM candidates)
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 9), neighbour_id))::INT AS place,
       neighbour_id, distance_km
FROM measured
WHERE distance_km <= 1
QUALIFY place <= 3
