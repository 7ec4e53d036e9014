"""A zoomable map of dockless ride traffic on Web Mercator tiles.

Paths are rasterised once at the maximum zoom; coarser tiles are derived by dropping low bits. Both steps, and tile
deduplication, happen within each ride's row, so only the partially aggregated counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeflow.functions.geodesic import geodesic_sql

MAX_LATITUDE = 85
# Consecutive fixes farther apart than this are treated as a recording gap and are not connected.
MAX_LEG_KM = 2.0

_PATH_SQL = f"""filter(
    concat(
        array(struct(start_latitude AS latitude, start_longitude AS longitude)),
        coalesce(waypoints, array()),
        array(struct(end_latitude AS latitude, end_longitude AS longitude))),
    fix -> abs(fix.latitude) <= {MAX_LATITUDE}D AND abs(fix.longitude) < double('inf'))"""


def traffic_map(
    rides: DataFrame,
    min_zoom: int = 10,
    max_zoom: int = 18,
    max_leg_km: float = MAX_LEG_KM,
) -> DataFrame:
    """Count the distinct rides and valid fixes in each visited tile at each zoom level.

    A ride visits the tiles of its fixes and of the segments between them. A tile includes its west and north edges.
    """
    grid_size = 2**max_zoom
    # Pack the tile's column into the high bits and its row into the low bits. Masking both gives a coarser tile.
    tile_id = f"pmod(floor(at.x) + {grid_size // 2}, {grid_size}) * {grid_size} + floor(at.y) + {grid_size // 2}"
    ride_tiles = (
        rides.selectExpr(
            f"explode(array(transform({_PATH_SQL}, fix -> {_projected_fix_sql(grid_size)}))) AS fixes"
        )
        .selectExpr(
            "fixes",
            f"flatten(transform({_legs_sql(grid_size, max_leg_km)}, leg -> {_crossed_tiles_sql()})) AS crossed",
        )
        .selectExpr(
            *(
                f"transform({column}, at -> {tile_id}) AS {column}"
                for column in ("fixes", "crossed")
            )
        )
        .selectExpr("fixes", "array_union(fixes, crossed) AS touched")
    )
    return (
        ride_tiles.withColumn(
            "zoom", expr(f"explode(sequence({min_zoom}, {max_zoom}))")
        )
        .withColumn(
            "mask", expr(f"~((shiftleft(1L, {max_zoom} - zoom) - 1) * {grid_size + 1})")
        )
        .withColumn(
            "touched", expr("array_distinct(transform(touched, tile -> tile & mask))")
        )
        .selectExpr(
            "zoom",
            "mask",
            "size(fixes) AS fix_count",
            "posexplode(concat(fixes, touched)) AS (place, tile)",
        )
        .groupBy("zoom", expr("tile & mask AS tile"))
        .agg(
            expr("count_if(place >= fix_count) AS ride_count"),
            expr("count_if(place < fix_count) AS fix_count"),
        )
        .selectExpr(
            "zoom",
            f"shiftright(tile div {grid_size}, {max_zoom} - zoom) AS tile_x",
            f"shiftright(tile % {grid_size}, {max_zoom} - zoom) AS tile_y",
            "ride_count",
            "fix_count",
        )
    )


def _projected_fix_sql(grid_size: int) -> str:
    """Build SQL projecting a fix to ``x`` (east) and ``y`` (south), in maximum-zoom tiles from the map's centre."""
    lon_mod = "(fix.longitude % 360D)"
    longitude = f"CASE WHEN {lon_mod} >= 180 THEN {lon_mod} - 360 WHEN {lon_mod} < -180 THEN {lon_mod} + 360 ELSE {lon_mod} END"
    return f"""struct(
        fix.latitude, fix.longitude, {longitude} / 360D * {grid_size} AS x,
        -atanh(sin(radians(fix.latitude))) / (2 * pi()) * {grid_size} AS y)"""


def _legs_sql(grid_size: int, max_leg_km: float) -> str:
    """Build SQL for the segments between consecutive fixes at most ``max_leg_km`` apart.

    Segments cross the antimeridian when that is shorter, and run west to east regardless of travel direction.
    """
    distance_km = geodesic_sql(
        "pair.a.latitude", "pair.a.longitude", "pair.b.latitude", "pair.b.longitude"
    )
    a, b = (
        f"struct(pair.{end}.x + if(pair.{other}.x - pair.{end}.x > {grid_size // 2}, {grid_size}, 0) AS x, pair.{end}.y)"
        for end, other in ("ab", "ba")
    )
    pairs = "transform(slice(fixes, 2, size(fixes)), (fix, i) -> struct(fixes[i] AS a, fix AS b))"
    return f"""transform(
        filter({pairs}, pair -> {distance_km} <= {max_leg_km}D),
        pair -> struct(least({a}, {b}) AS west, greatest({a}, {b}) AS east))"""


def _crossed_tiles_sql() -> str:
    """Build SQL listing a leg's tiles from entry row to exit row in each column. A column excludes its east edge."""

    def interpolate_y(x: str) -> str:
        return f"leg.west.y + (leg.east.y - leg.west.y) * (({x} - leg.west.x) / (leg.east.x - leg.west.x))"

    entry_y = f"CASE WHEN x <= leg.west.x THEN leg.west.y WHEN x = leg.east.x THEN leg.east.y ELSE {interpolate_y('x')} END"
    exit_y = f"if(x + 1 >= leg.east.x, leg.east.y, {interpolate_y('x + 1')})"
    last_row = f"if(x + 1 <= leg.east.x AND {exit_y} > {entry_y}, ceil({exit_y}) - 1, floor({exit_y}))"
    return f"""flatten(transform(
        sequence(floor(leg.west.x), floor(leg.east.x)),
        x -> transform(sequence(floor({entry_y}), {last_row}), y -> struct(x, y))))"""
