-- WGS-84 kilometres between (lat1, lon1) and (lat2, lon2), by Vincenty's series (1975).
-- list_transform([value], lambda name: body)[1] gives a value a name.
list_transform(
    [CASE WHEN cos(radians(lon2 - lon1)) > -0.98 THEN {arc_by_iteration} ELSE {arc_by_bisection} END],
    lambda arc: list_transform(
        [(1 - arc.sin_alpha ** 2) * (1 / (1 - {flattening}) ** 2 - 1)],
        lambda u2: list_transform(
            [u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))],
            lambda big_b: 6378.137e0 * (1 - {flattening})
                * (1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))))
                * (arc.sigma - big_b * sin(arc.sigma) * (arc.m + big_b / 4 * (
                    cos(arc.sigma) * (2 * arc.m ** 2 - 1)
                    - big_b / 6 * arc.m * (4 * sin(arc.sigma) ** 2 - 3) * (4 * arc.m ** 2 - 3))))
        )[1]
    )[1]
)[1] + 0 * (lat1 + lon1 + lat2 + lon2)
