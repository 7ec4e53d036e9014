-- The arc on the auxiliary sphere by Vincenty's iteration, which converges unless the points are nearly opposite.
list_transform(
    [struct_pack(
        p := atan((1 - {flattening}) * tan(radians(lat1))),
        q := atan((1 - {flattening}) * tan(radians(lat2))))],
    lambda u: list_reduce(
        list_transform(range(12), lambda step: struct_pack(sigma := 0e0, sin_alpha := 0e0, m := 0e0)),
        lambda g, step: list_transform(list_transform(list_transform(
            [radians(lon2 - lon1) + {longitude_lag}],
            lambda omega: struct_pack(
                east := cos(u.q) * sin(omega),
                north := cos(u.p) * sin(u.q) - sin(u.p) * cos(u.q) * cos(omega),
                up := sin(u.p) * sin(u.q) + cos(u.p) * cos(u.q) * cos(omega))),
            lambda v: struct_pack(
                sigma := atan2(sqrt(v.east ** 2 + v.north ** 2), v.up),
                sin_alpha := cos(u.p) * sin(atan2(v.east, v.north)),
                sigma1 := atan2(tan(u.p), cos(atan2(v.east, v.north))))),
            lambda w: struct_pack(sigma := w.sigma, sin_alpha := w.sin_alpha, m := cos(2 * w.sigma1 + w.sigma))
        )[1]
    )
)[1]
