-- The arc between nearly opposite points, by bisecting the azimuth at the point nearer to a pole.
list_transform(
    [struct_pack(
        p := atan((1 - {flattening}) * tan(radians(greatest(abs(lat1), abs(lat2))))),
        q := atan((1 - {flattening}) * tan(radians(least(abs(lat1), abs(lat2))))) * -sign(lat1 * lat2),
        gap := abs(atan2(sin(radians(lon2 - lon1)), cos(radians(lon2 - lon1)))))],
    lambda u: CASE
        WHEN u.p = 0 AND u.gap <= (1 - {flattening}) * pi()
        THEN struct_pack(sigma := u.gap / (1 - {flattening}), sin_alpha := 1e0, m := 0e0)
        ELSE list_reduce(
            list_transform(range(50), lambda step: struct_pack(
                azimuth := pi() / 2 ** (step + 1), found := struct_pack(sigma := 0e0, sin_alpha := 0e0, m := 0e0))),
            lambda shot, turn: list_transform(
                [struct_pack(
                    east := sin(shot.azimuth) * cos(u.p),
                    north1 := cos(shot.azimuth) * cos(u.p),
                    north2 := sqrt((cos(shot.azimuth) * cos(u.p)) ** 2 + sin(u.p - u.q) * sin(u.p + u.q)))],
                lambda v: list_transform(
                    [struct_pack(
                        sigma := atan2(sin(u.q), v.north2) + atan2(sin(u.p), v.north1),
                        sin_alpha := v.east,
                        m := cos(atan2(sin(u.q), v.north2) - atan2(sin(u.p), v.north1)))],
                    lambda g: struct_pack(
                        azimuth := shot.azimuth + turn.azimuth * sign(
                            u.gap + {longitude_lag}
                            - atan2(v.east * sin(u.q), v.north2) - atan2(v.east * sin(u.p), v.north1)),
                        found := g)
                )[1]
            )[1]
        ).found
    END
)[1]
