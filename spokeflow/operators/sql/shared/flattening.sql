-- The flattening of WGS-84.
1 / 298.257223563e0
