WITH rentals AS {rentals},
movements AS (
    SELECT start_station_id AS station_id, start_date AS moment, -1 AS step FROM rentals
    UNION ALL
    SELECT end_station_id, end_date, 1 FROM rentals
),
balances AS (
    SELECT *, moment::DATE AS stock_day,
           sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
    FROM movements
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
),
needs AS (
    SELECT station_id, stock_day, (-least(min(balance), 0))::BIGINT AS bikes_needed,
           (greatest(max(balance), 0) - least(min(balance), 0))::BIGINT AS docks_needed, sum(step)::BIGINT AS net_change
    FROM balances
    GROUP BY ALL
)
SELECT *, docks_needed > (SELECT max(docks_count) FROM stations WHERE id = station_id) AS over_capacity FROM needs
