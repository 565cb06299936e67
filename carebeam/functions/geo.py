"""Geometry as column expressions.

Points are struct<lon, lat> in degrees.  Areas are multipolygons,
array<polygon>, polygon = array<ring>, ring = array<[lon, lat]>, with the
first ring the shell and the rest holes.  Containment is planar in
degrees and strict: a point on an edge or vertex is outside, and so is a
point in a hole.  Distances are on a sphere (haversine) or on the WGS84
spheroid (Lambert's closed form, relative error about 1e-5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPHERE_RADIUS_M = 6_371_008.77
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
# Lower bounds used to prove k-NN answers exact.
MIN_METERS_PER_DEGREE_LAT = 110_574.0
POLAR_RADIUS_M = 6_356_752.0


def _clamp1(x: Column) -> Column:
    """min(x, 1) that keeps a null null (least() would skip it)."""
    return F.when(x > 1, F.lit(1.0)).otherwise(x)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = SPHERE_RADIUS_M) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(_clamp1(F.sqrt(h)))


def spheroid_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres on the WGS84 spheroid by Lambert's formula."""
    f = WGS84_F
    b1 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat1)))
    b2 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat2)))
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    sigma = F.lit(2.0) * F.asin(_clamp1(F.sqrt(h)))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    d = F.lit(WGS84_A) * (sigma - F.lit(f / 2) * (x + y))
    return F.when(sigma == 0, F.lit(0.0)).otherwise(d)


def with_spheroid_m(df, lat1: str, lon1: str, lat2: str, lon2: str, out: str):
    """df with `out` = spheroid_m of the four columns, computed in stages.

    Each intermediate is its own column, so it is evaluated once per row and
    the projection stays inside whole-stage codegen; the single nested
    expression repeats subterms and is several times slower on large joins.
    """
    f = WGS84_F
    tmp = ["_g_b1", "_g_b2", "_g_h", "_g_s", "_g_p", "_g_q"]
    staged = (
        df.withColumn("_g_b1", F.atan(F.lit(1 - f) * F.tan(F.radians(F.col(lat1)))))
        .withColumn("_g_b2", F.atan(F.lit(1 - f) * F.tan(F.radians(F.col(lat2)))))
        .withColumn("_g_h", F.pow(F.sin((F.col("_g_b2") - F.col("_g_b1")) / 2), 2)
                    + F.cos("_g_b1") * F.cos("_g_b2")
                    * F.pow(F.sin((F.radians(F.col(lon2)) - F.radians(F.col(lon1))) / 2), 2))
        .withColumn("_g_s", F.lit(2.0) * F.asin(_clamp1(F.sqrt("_g_h"))))
        .withColumn("_g_p", (F.col("_g_b1") + F.col("_g_b2")) / 2)
        .withColumn("_g_q", (F.col("_g_b2") - F.col("_g_b1")) / 2)
    )
    sg = F.col("_g_s")
    x = (sg - F.sin(sg)) * F.pow(F.sin("_g_p"), 2) * F.pow(F.cos("_g_q"), 2) / F.pow(F.cos(sg / 2), 2)
    y = (sg + F.sin(sg)) * F.pow(F.cos("_g_p"), 2) * F.pow(F.sin("_g_q"), 2) / F.pow(F.sin(sg / 2), 2)
    d = F.when(sg == 0, F.lit(0.0)).otherwise(F.lit(WGS84_A) * (sg - F.lit(f / 2) * (x + y)))
    return staged.withColumn(out, d).drop(*tmp)


def _edges(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 2)


def ring_crossings_odd(ring: Column, x: Column, y: Column) -> Column:
    """Ray casting: true when a ray from the point crosses the ring an odd number of times."""
    def step(acc, i):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[i + 1][0], ring[i + 1][1]
        straddles = (y1 > y) != (y2 > y)
        crosses = straddles & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)
        return acc + F.when(crosses, F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(_edges(ring), F.lit(0), step) % 2 == 1


def on_ring(ring: Column, x: Column, y: Column) -> Column:
    """True when the point lies on an edge or vertex of the ring."""
    def on_edge(i):
        x1, y1 = ring[i][0], ring[i][1]
        x2, y2 = ring[i + 1][0], ring[i + 1][1]
        collinear = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0
        return (collinear & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
                & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2)))
    return F.exists(_edges(ring), on_edge)


def strictly_inside(geom: Column, x: Column, y: Column) -> Column:
    """Planar strict containment of (x=lon, y=lat) in a multipolygon; false for null geometry."""
    def in_polygon(poly):
        shell = poly[0]
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        in_shell = ring_crossings_odd(shell, x, y) & ~on_ring(shell, x, y)
        in_hole = F.exists(holes, lambda h: ring_crossings_odd(h, x, y) | on_ring(h, x, y))
        return in_shell & ~in_hole
    return F.coalesce(F.exists(geom, in_polygon), F.lit(False))


def bbox_strict(x: Column, y: Column, prefix: str = "") -> Column:
    """Cheap pre-filter: strictly inside the area's bounding box."""
    return ((x > F.col(f"{prefix}min_lon")) & (x < F.col(f"{prefix}max_lon"))
            & (y > F.col(f"{prefix}min_lat")) & (y < F.col(f"{prefix}max_lat")))


def cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def bbox_columns(geom: Column) -> list[Column]:
    pts = F.flatten(F.flatten(geom))
    lons = F.transform(pts, lambda p: p[0])
    lats = F.transform(pts, lambda p: p[1])
    return [F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
            F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat")]


def meters_lower_bound(lat: Column, dlat_deg: Column, dlon_deg: Column) -> Column:
    """A lower bound on the spheroid distance from a point at `lat` to any point
    at least dlat_deg away in latitude or dlon_deg away in longitude."""
    by_lat = dlat_deg * F.lit(MIN_METERS_PER_DEGREE_LAT)
    # Closest point on a meridian dlon away: sin(d / R) = cos(lat) * sin(dlon).
    coslat = F.cos(F.radians(F.least(F.lit(90.0), F.abs(lat))))
    arg = F.least(F.lit(1.0), coslat * F.sin(F.radians(F.least(dlon_deg, F.lit(90.0)))))
    by_lon = F.lit(POLAR_RADIUS_M) * F.asin(arg)
    return F.lit(0.99) * F.least(by_lat, by_lon)

