"""Spatial joins between addresses, facilities and service areas.

Containment joins meet on grid cells: an area is listed under every cell
its bounding box touches and a point under its one cell, so the join is
an equi-join (AQE splits a crowded cell), followed by a bounding-box test
and exact ray casting.  Nearest-facility search is exact: it looks in a
square of cells around each probe, proves the k-th distance is below a
lower bound for anything outside the square, and widens the square only
for the probes it could not prove.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from carebeam.functions.geo import (
    MIN_METERS_PER_DEGREE_LAT,
    bbox_columns,
    bbox_strict,
    cell,
    haversine_m,
    meters_lower_bound,
    strictly_inside,
    with_spheroid_m,
)
from carebeam.session import materialize, shared_dir

AREA_GEOM = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))


def facility_geometry(facilities: DataFrame) -> DataFrame:
    """Geom = Coordinates as struct(lon, lat) when present, else the stored Geom."""
    pt = F.struct(F.col("Coordinates.lon").cast("double").alias("lon"),
                  F.col("Coordinates.lat").cast("double").alias("lat"))
    return facilities.withColumn("Geom", F.when(F.col("Coordinates").isNotNull(), pt).otherwise(F.col("Geom")))


def service_area_geometry(areas: DataFrame) -> DataFrame:
    """Geom from a GeoJSON Polygon or MultiPolygon Definition, as a multipolygon,
    with its bounding box; other definitions keep the stored Geom."""
    kind = F.get_json_object(F.col("Definition"), "$.type")
    poly = F.from_json(F.col("Definition"), "struct<coordinates: array<array<array<double>>>>")
    multi = F.from_json(F.col("Definition"), "struct<coordinates: array<array<array<array<double>>>>>")
    geom = (F.when(kind == "Polygon", F.array(poly["coordinates"]))
            .when(kind == "MultiPolygon", multi["coordinates"])
            .otherwise(F.col("Geom")))
    out = areas.withColumn("Geom", geom.cast(AREA_GEOM))
    return out.select(*[c for c in out.columns if c not in ("min_lon", "min_lat", "max_lon", "max_lat")],
                      *bbox_columns(F.col("Geom")))


def _area_cells(areas: DataFrame, size: float) -> DataFrame:
    return (areas.filter(F.col("Geom").isNotNull())
            .withColumn("cx", F.explode(F.sequence(cell(F.col("min_lon"), size), cell(F.col("max_lon"), size))))
            .withColumn("cy", F.explode(F.sequence(cell(F.col("min_lat"), size), cell(F.col("max_lat"), size)))))


def area_cell_size(areas: DataFrame) -> float:
    """A cell edge (degrees) of half the areas' usual extent: small areas get small
    cells, yet all areas together touch only some ten times their own number of cells."""
    wide, high = F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat")
    mean = areas.agg(F.avg(wide).alias("w"), F.avg(high).alias("h"), F.avg(wide * high).alias("a")).first()
    return max(1e-4, max(mean["w"] or 0.0, mean["h"] or 0.0, math.sqrt(mean["a"] or 0.0)) / 2)


def areas_for_locations(points: DataFrame, areas: DataFrame, cell_size: float | None = None) -> DataFrame:
    """(AddressId, ServiceAreaId, Name, Type) for every area strictly containing
    each point (Id, Longitude, Latitude); points without both coordinates
    give no row.  Without a cell_size, the areas' extents decide it."""
    cell_size = cell_size or area_cell_size(areas)
    pts = (points.filter(F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull())
           .select(F.col("Id").alias("AddressId"), F.col("Longitude").cast("double").alias("x"),
                   F.col("Latitude").cast("double").alias("y"))
           .withColumn("cx", cell(F.col("x"), cell_size)).withColumn("cy", cell(F.col("y"), cell_size)))
    a = _area_cells(areas, cell_size).select(F.col("Id").alias("ServiceAreaId"), "Name", "Type", "Geom",
                                             "min_lon", "min_lat", "max_lon", "max_lat", "cx", "cy")
    j = pts.join(a, ["cx", "cy"])
    return (j.filter(bbox_strict(F.col("x"), F.col("y")))
            .filter(strictly_inside(F.col("Geom"), F.col("x"), F.col("y")))
            .select("AddressId", "ServiceAreaId", "Name", "Type"))


def facility_in_area(pairs: DataFrame, facilities: DataFrame, areas: DataFrame) -> DataFrame:
    """Inside for each (FacilityId, ServiceAreaId); false when a side or its geometry is missing."""
    f = facilities.select(F.col("Id").alias("FacilityId"), F.col("Geom").alias("pt"))
    a = areas.select(F.col("Id").alias("ServiceAreaId"), F.col("Geom").alias("area"),
                     "min_lon", "min_lat", "max_lon", "max_lat")
    j = pairs.select("FacilityId", "ServiceAreaId").join(f, "FacilityId", "left").join(a, "ServiceAreaId", "left")
    x, y = F.col("pt.lon"), F.col("pt.lat")
    inside = F.coalesce(bbox_strict(x, y) & strictly_inside(F.col("area"), x, y), F.lit(False))
    return j.select("FacilityId", "ServiceAreaId", inside.alias("Inside"))


def facility_coverage(facilities: DataFrame, areas: DataFrame, inside_only: bool = False,
                      cell_size: float | None = None) -> DataFrame:
    """Every (facility, area) pair where both have geometry, with names and Inside.

    The full listing is facilities x areas by definition.  With
    inside_only the grid join returns just the containing pairs.
    """
    f = facilities.filter(F.col("Geom").isNotNull()).select(
        F.col("Id").alias("FacilityId"), F.col("Name").alias("FacilityName"), F.col("Geom").alias("pt"))
    a = areas.filter(F.col("Geom").isNotNull()).select(
        F.col("Id").alias("ServiceAreaId"), F.col("Name").alias("ServiceAreaName"), F.col("Geom").alias("area"),
        "min_lon", "min_lat", "max_lon", "max_lat")
    if inside_only:
        pts = f.select(F.col("FacilityId").alias("Id"), F.col("pt.lon").alias("Longitude"),
                       F.col("pt.lat").alias("Latitude"))
        hits = areas_for_locations(pts, areas.filter(F.col("Geom").isNotNull()), cell_size)
        return hits.join(f.select("FacilityId", "FacilityName"), hits["AddressId"] == f["FacilityId"]).select(
            "FacilityId", "FacilityName", "ServiceAreaId", F.col("Name").alias("ServiceAreaName"),
            F.lit(True).alias("Inside"))
    j = f.crossJoin(a)
    x, y = F.col("pt.lon"), F.col("pt.lat")
    inside = bbox_strict(x, y) & strictly_inside(F.col("area"), x, y)
    return j.select("FacilityId", "FacilityName", "ServiceAreaId", "ServiceAreaName", inside.alias("Inside"))


def patient_distances(pairs: DataFrame, primary_points: DataFrame) -> DataFrame:
    """Great-circle km on a sphere between two patients' primary address points.

    primary_points is (PatientId, Longitude, Latitude), one row per patient;
    a missing coordinate gives null.
    """
    p = primary_points.select("PatientId", F.col("Longitude").cast("double").alias("lon"),
                              F.col("Latitude").cast("double").alias("lat"))
    a = p.select(F.col("PatientId").alias("patient_a"), F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"))
    b = p.select(F.col("PatientId").alias("patient_b"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"))
    j = pairs.select("patient_a", "patient_b").join(a, "patient_a", "left").join(b, "patient_b", "left")
    km = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) / F.lit(1000.0)
    return j.select("patient_a", "patient_b", km.alias("distance_km"))


def primary_address_points(patient_addresses: DataFrame, addresses: DataFrame) -> DataFrame:
    """(PatientId, Longitude, Latitude) of each patient's primary address; the
    lowest AddressId wins when several are primary."""
    prim = patient_addresses.filter(F.col("IsPrimary")).groupBy("PatientId").agg(F.min("AddressId").alias("Id"))
    return prim.join(addresses.select("Id", "Longitude", "Latitude"), "Id").select(
        "PatientId", "Longitude", "Latitude")


#: Cell edges in degrees that are tried on the facilities.
CELL_SIZES = [10.0 / 2 ** i for i in range(11)]


def auto_cell_size(facilities: DataFrame, k: int) -> float:
    """A cell edge (degrees) about twice the distance from a facility to its
    k-th nearest, so that a 3x3 block usually proves the answer in the first
    round.

    It follows from how many others share a facility's cell, on average over
    the facilities (flon, flat).  So crowded places decide, and empty land
    between them doesn't matter.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), F.floor(F.col("flon") / size).alias("x"), F.floor(F.col("flat") / size).alias("y"))
                                for size in CELL_SIZES]))
    counts = facilities.select(cells.alias("cell")).groupBy("cell").agg(F.count("*").cast("double").alias("n"))
    crowds = counts.groupBy("cell.size").agg((F.sum(F.col("n") * (F.col("n") - 1)) / F.sum("n")).alias("others")).collect()
    wanted = 4 * k / math.pi
    size, others = min(((r["size"], max(r["others"], 1e-3)) for r in crowds), key=lambda c: (abs(math.log(c[1] / wanted)), -c[0]))
    return float(min(CELL_SIZES[0], max(CELL_SIZES[-1], size * math.sqrt(wanted / others))))


#: Pairs of probe and facility that one task ranks, on average, and the facilities that may be broadcast.
PAIRS_PER_TASK = 500_000
BROADCAST_FACILITIES = 1_000_000


def nearest_facilities(spark: SparkSession, probes: DataFrame, facilities: DataFrame, k: int = 10,
                       cell_size: float | None = None) -> DataFrame:
    """(ProbeId, rank, FacilityId, DistanceMeters): each probe's k nearest
    active facilities on the WGS84 spheroid; ties go to the lower FacilityId.

    probes is (Id, Longitude, Latitude); facilities is (Id, Geom, IsActive).
    Each round searches the 3x3 cells around each probe (longitude cells wrap
    around the antimeridian).  A probe is done when it has k candidates and its
    k-th distance is within the lower bound for any facility outside those
    cells; the rest go to the next round with cells twice as wide, at last so
    wide that they hold every facility.  Each round's ranking is written to the
    shared folder, cutting the lineage.  A round first counts the pairs that it
    has to rank, and has as many tasks as that takes: so the memory of a task
    doesn't grow with the tables.
    """
    shared_dir(spark)
    fac = (facilities.filter(F.col("IsActive") & F.col("Geom").isNotNull())
           .select(F.col("Id").alias("FacilityId"), F.col("Geom.lon").alias("flon"), F.col("Geom.lat").alias("flat")))
    n_fac = fac.count()
    if n_fac == 0:
        return spark.createDataFrame([], "ProbeId bigint, rank int, FacilityId bigint, DistanceMeters double")
    if cell_size is None:
        cell_size = auto_cell_size(fac, k)
    pending = (probes.filter(F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull())
               .select(F.col("Id").alias("ProbeId"), F.col("Longitude").cast("double").alias("plon"),
                       F.col("Latitude").cast("double").alias("plat")))
    done_parts = []
    while True:
        # Longitude cells wrap around the antimeridian, so their width divides 360 exactly.
        n_lon = max(1, int(360 // cell_size))
        lon_w, lat_h = 360.0 / n_lon, float(cell_size)
        all_lon = n_lon <= 3
        everything = all_lon and lat_h >= 90
        lon_cell = lambda c: F.pmod(F.floor((c + F.lit(180.0)) / F.lit(lon_w)).cast("long"), F.lit(n_lon))
        lat_cell = lambda c: F.floor(c / F.lit(lat_h)).cast("long")
        around = F.sequence(F.lit(-1), F.lit(1))
        lon_cells = (F.sequence(F.lit(0), F.lit(n_lon - 1)) if all_lon
                     else F.transform(around, lambda o: F.pmod(F.col("pcx") + o, F.lit(n_lon))))
        located = pending.withColumn("pcx", lon_cell(F.col("plon"))).withColumn("pcy", lat_cell(F.col("plat")))
        with_cells = lambda rows: (rows.withColumn("cx", F.explode(lon_cells))
                                   .withColumn("cy", F.explode(F.transform(around, lambda o: F.col("pcy") + o))))
        targets = fac.withColumn("cx", lon_cell(F.col("flon"))).withColumn("cy", lat_cell(F.col("flat")))
        pairs = (with_cells(located.groupBy("pcx", "pcy").agg(F.count("*").alias("from")))
                 .join(targets.groupBy("cx", "cy").agg(F.count("*").alias("to")), ["cx", "cy"])
                 .agg(F.sum(F.col("from") * F.col("to"))).first()[0])
        tasks = min(10_000, 1 + (pairs or 0) // PAIRS_PER_TASK)
        few = n_fac <= BROADCAST_FACILITIES
        if few:
            located, targets = located.repartition(tasks, "ProbeId"), F.broadcast(targets)
        cand = with_cells(located).join(targets, ["cx", "cy"])
        d = with_spheroid_m(cand, "plat", "plon", "flat", "flon", "DistanceMeters")
        # Lower bound for anything outside the searched square, from the probe's
        # distance (degrees) to the square's edges; computed before the shuffle so
        # only narrow rows cross it.  When the square spans every longitude, only
        # its north and south edges bound the search.
        south = (F.col("pcy") - 1) * F.lit(lat_h)
        north = (F.col("pcy") + 2) * F.lit(lat_h)
        dlat = F.least(F.col("plat") - south, north - F.col("plat"))
        if all_lon:
            lb = F.lit(0.99) * dlat * F.lit(MIN_METERS_PER_DEGREE_LAT)
        else:
            into = (F.col("plon") + F.lit(180.0)) - F.floor((F.col("plon") + F.lit(180.0)) / F.lit(lon_w)) * F.lit(lon_w)
            dlon = F.least(into, F.lit(lon_w) - into) + F.lit(lon_w)
            lb = meters_lower_bound(F.col("plat"), dlat, dlon)
        narrow = d.select("ProbeId", "FacilityId", "DistanceMeters", lb.alias("lb"))
        if not few:
            narrow = narrow.repartition(tasks, "ProbeId")
        w = Window.partitionBy("ProbeId").orderBy(F.col("DistanceMeters"), F.col("FacilityId"))
        ranked = narrow.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        whole = Window.partitionBy("ProbeId")
        n = F.count(F.lit(1)).over(whole)
        dk = F.max("DistanceMeters").over(whole)
        proven = F.lit(everything) | ((n >= F.lit(min(k, n_fac))) & (dk <= F.col("lb"))) | (n >= F.lit(n_fac))
        ranked = ranked.withColumn("proven", proven).select(
            "ProbeId", "rank", "FacilityId", "DistanceMeters", "proven")
        ranked = materialize(ranked, "nearest-round")
        done_parts.append(ranked.filter("proven").select("ProbeId", "rank", "FacilityId", "DistanceMeters"))
        # Everything not proven goes on, including probes that had no candidate at all.
        pending = pending.join(ranked.filter("proven").select("ProbeId"), "ProbeId", "left_anti")
        if everything or pending.limit(1).count() == 0:
            break
        cell_size *= 2
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out.select("ProbeId", F.col("rank").cast("int").alias("rank"), "FacilityId", "DistanceMeters")
