WITH ids AS (
    SELECT id AS station_id FROM stations
    UNION SELECT start_station_id FROM trips
    UNION SELECT end_station_id FROM trips
),
outbound AS (
    SELECT start_station_id AS station_id, count(*) AS rides, sum(km) AS km,
           count(*) FILTER (start_station_id = end_station_id) AS loops,
           count(DISTINCT nullif(end_station_id, start_station_id)) AS destinations
    FROM {rides}
    GROUP BY start_station_id
),
inbound AS (SELECT end_station_id AS station_id, count(*) AS rides FROM trips GROUP BY ALL)
SELECT station_id, station_id IN (SELECT id FROM {points}) AS known, coalesce(outbound.rides, 0) AS departures,
       coalesce(inbound.rides, 0) AS arrivals, coalesce(loops, 0) AS round_trips, arrivals - departures AS net_inflow,
       coalesce(destinations, 0) AS destination_count, coalesce(km, 0) AS outbound_km
FROM ids LEFT JOIN outbound USING (station_id) LEFT JOIN inbound USING (station_id)
WHERE station_id IS NOT NULL
