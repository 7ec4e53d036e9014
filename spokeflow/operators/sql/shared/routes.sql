-- Every counted pair with its km, null unless both stations are known.
WITH points AS {points}, measured AS MATERIALIZED {routes_on_points}
SELECT * FROM measured
