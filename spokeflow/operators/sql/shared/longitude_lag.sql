-- How much less longitude the geodesic spans on the ellipsoid than the arc g does on the auxiliary sphere.
list_transform(
    [{flattening} / 16 * (1 - g.sin_alpha ** 2) * (4 + {flattening} * (1 + 3 * g.sin_alpha ** 2))],
    lambda big_c: (1 - big_c) * {flattening} * g.sin_alpha
        * (g.sigma + big_c * sin(g.sigma) * (g.m + big_c * cos(g.sigma) * (2 * g.m ** 2 - 1)))
)[1]
