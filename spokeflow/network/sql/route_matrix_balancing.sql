WITH RECURSIVE
cells AS MATERIALIZED (
    SELECT start_station_id, end_station_id, ride_count,
           sum(ride_count) OVER (PARTITION BY start_station_id)::DOUBLE AS departures,
           sum(ride_count) OVER (PARTITION BY end_station_id)::DOUBLE AS arrivals
    FROM {pair_counts}
    QUALIFY has_both_ids
),
fitted AS (
    SELECT * REPLACE (
               arrivals * (SELECT sum(departures) FROM (SELECT DISTINCT start_station_id, departures FROM cells))
                        / (SELECT sum(arrivals) FROM (SELECT DISTINCT end_station_id, arrivals FROM cells))
               AS arrivals),
           ride_count::DOUBLE AS rides, 0 AS scalings
    FROM cells
    UNION ALL
    SELECT start_station_id, end_station_id, ride_count, departures, arrivals,
           rides * if(scalings % 2 = 0,
                      departures / sum(rides) OVER (PARTITION BY start_station_id),
                      arrivals / sum(rides) OVER (PARTITION BY end_station_id)),
           scalings + 1
    FROM fitted
    WHERE scalings < 40
)
SELECT start_station_id, end_station_id, ride_count, rides AS balanced_rides FROM fitted WHERE scalings = 40
