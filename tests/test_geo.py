"""Spatial joins against brute force on small invented points."""

import math
import random

from pyspark.sql import functions as F

from carebeam.operators import geo
from test_functions import vincenty


def square(x, y, size):
    return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]


def test_nearest_facilities_equal_brute_force(spark):
    rnd = random.Random(3)
    fac = [(i, rnd.uniform(-100, -80), rnd.uniform(30, 45), i % 7 != 0) for i in range(1, 120)]
    fac += [(500, -90.0, 40.0, True), (501, -90.0, 40.0, True)]  # equal locations: the lower id ranks first
    probes = [(i, rnd.uniform(-101, -79), rnd.uniform(29, 46)) for i in range(1, 80)]
    probes += [(900, -90.0, 40.0), (901, 10.0, 10.0), (902, None, 40.0)]
    fdf = spark.createDataFrame(fac, "Id long, lon double, lat double, IsActive boolean").select(
        "Id", "IsActive", F.struct("lon", "lat").alias("Geom"))
    pdf = spark.createDataFrame(probes, "Id long, Longitude double, Latitude double")
    got = {}
    for r in geo.nearest_facilities(spark, pdf, fdf, k=5).collect():
        got.setdefault(r["ProbeId"], []).append((r["rank"], r["FacilityId"], r["DistanceMeters"]))
    active = [f for f in fac if f[3]]
    assert set(got) == {p[0] for p in probes if p[1] is not None and p[2] is not None}
    for pid, lon, lat in probes:
        if lon is None or lat is None:
            continue
        truth = sorted((vincenty(lat, lon, f[2], f[1]), f[0]) for f in active)[:5]
        mine = sorted(got[pid])
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        for (d_true, fid_true), (_, fid, d) in zip(truth, mine):
            assert abs(d - d_true) <= 1e-4 * max(d_true, 1.0)
            if fid != fid_true:  # only near-ties may swap
                assert abs(d_true - vincenty(lat, lon, *[(f[2], f[1]) for f in fac if f[0] == fid][0])) \
                    <= 2e-4 * max(d_true, 1.0)


def test_areas_for_locations_equal_brute_force(spark):
    areas = [(1, "a", "polygon", square(0.0, 0.0, 3.0)), (2, "b", "polygon", square(2.0, 2.0, 3.0)),
             (3, "c", "polygon", [square(10.0, 10.0, 1.0)[0], square(10.25, 10.25, 0.5)[0]])]
    adf = spark.createDataFrame([(i, n, t, g) for i, n, t, g in areas],
                                "Id long, Name string, Type string, Geom array<array<array<double>>>")
    adf = adf.select("Id", "Name", "Type", F.array("Geom").alias("Geom")).select(
        "*", *geo.bbox_columns(F.col("Geom")))
    rnd = random.Random(5)
    pts = [(i, rnd.choice([rnd.uniform(-1, 12), float(rnd.randrange(0, 12))]),
            rnd.choice([rnd.uniform(-1, 12), float(rnd.randrange(0, 12))])) for i in range(400)]
    pts += [(1000, 10.5, 10.5), (1001, 10.1, 10.1), (1002, None, 1.0)]
    pdf = spark.createDataFrame(pts, "Id long, Longitude double, Latitude double")
    got = {(r["AddressId"], r["ServiceAreaId"]) for r in geo.areas_for_locations(pdf, adf, cell_size=0.7).collect()}

    def inside(x, y, area_id):
        if area_id == 1:
            return 0 < x < 3 and 0 < y < 3
        if area_id == 2:
            return 2 < x < 5 and 2 < y < 5
        return 10 < x < 11 and 10 < y < 11 and not (10.25 <= x <= 10.75 and 10.25 <= y <= 10.75)

    want = {(i, a) for i, x, y in pts if x is not None and y is not None for a in (1, 2, 3) if inside(x, y, a)}
    assert got == want


def test_service_area_geometry_and_facility_geometry(spark):
    rows = [(1, '{"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,1],[0,0]]]}', None),
            (2, '{"type": "MultiPolygon", "coordinates": [[[[0,0],[1,0],[1,1],[0,0]]], [[[5,5],[6,5],[6,6],[5,5]]]]}',
             None),
            (3, '{"zips": ["00000"]}', [[[[9.0, 9.0], [9.5, 9.0], [9.0, 9.5], [9.0, 9.0]]]])]
    df = spark.createDataFrame(rows, "Id long, Definition string, Geom array<array<array<array<double>>>>")
    out = {r["Id"]: r for r in geo.service_area_geometry(df).collect()}
    assert len(out[1]["Geom"]) == 1 and out[1]["max_lon"] == 1.0
    assert len(out[2]["Geom"]) == 2 and out[2]["max_lat"] == 6.0
    assert out[3]["Geom"][0][0][1] == [9.5, 9.0] and out[3]["min_lon"] == 9.0
    f = spark.createDataFrame([(1, (1.0, 2.0), None), (2, None, (0.0, 0.0))],
                              "Id long, Coordinates struct<lon:double,lat:double>, Geom struct<lon:double,lat:double>")
    g = {r["Id"]: (r["Geom"]["lon"], r["Geom"]["lat"]) for r in geo.facility_geometry(f).collect()}
    assert g == {1: (1.0, 2.0), 2: (0.0, 0.0)}


def test_patient_distance_and_missing_points(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, None, 5.0)],
                                "PatientId long, Longitude double, Latitude double")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4)], "patient_a long, patient_b long")
    got = {(r["patient_a"], r["patient_b"]): r["distance_km"] for r in geo.patient_distances(pairs, pts).collect()}
    assert round(got[(1, 2)], 3) == 111.195 and got[(1, 3)] is None and got[(1, 4)] is None


def test_nearest_facilities_across_the_antimeridian(spark):
    rnd = random.Random(9)
    fac = [(i, rnd.choice([rnd.uniform(170, 180), rnd.uniform(-180, -170)]), rnd.uniform(-10, 10), True)
           for i in range(1, 60)]
    fac += [(100, 179.99, 0.0, True), (101, -10.0, 0.0, True)]
    probes = [(1, -179.99, 0.0), (2, 179.5, 5.0), (3, -170.5, -9.0), (4, 0.0, 80.0)]
    fdf = spark.createDataFrame(fac, "Id long, lon double, lat double, IsActive boolean").select(
        "Id", "IsActive", F.struct("lon", "lat").alias("Geom"))
    pdf = spark.createDataFrame(probes, "Id long, Longitude double, Latitude double")
    got = {}
    for r in geo.nearest_facilities(spark, pdf, fdf, k=3, cell_size=0.5).collect():
        got.setdefault(r["ProbeId"], []).append((r["rank"], r["FacilityId"], r["DistanceMeters"]))
    for pid, lon, lat in probes:
        truth = sorted((vincenty(lat, lon, f[2], f[1]), f[0]) for f in fac)[:3]
        mine = sorted(got[pid])
        assert [m[1] for m in mine] == [t[1] for t in truth], (pid, mine, truth)
    assert sorted(got[1])[0][1] == 100


def test_a_distant_facility_does_not_widen_the_cells(spark):
    city = spark.range(2000).select((F.col("id") % 50 / 100).alias("flon"), (F.floor(F.col("id") / 50) / 100).alias("flat"))
    far = spark.createDataFrame([(170.0, -60.0)], "flon double, flat double")
    alone, both = geo.auto_cell_size(city, 10), geo.auto_cell_size(city.union(far), 10)
    assert abs(alone - both) < 0.01 * alone and 0.01 < alone < 0.1
    assert geo.auto_cell_size(far, 10) == 10


def test_pairs_of_one_input_task_are_ranked_by_many(spark, monkeypatch):
    rounds, store = [], geo.materialize
    monkeypatch.setattr(geo, "materialize", lambda df, name: rounds.append(store(df, name)) or rounds[-1])
    monkeypatch.setattr(geo, "PAIRS_PER_TASK", 1000, raising=False)
    probes = spark.range(0, 300, 1, 1).select(F.col("id").alias("Id"), (F.col("id") % 20 / 10).alias("Longitude"), (F.col("id") / 200).alias("Latitude"))
    facilities = spark.range(0, 400, 1, 1).select(F.col("id").alias("Id"), F.lit(True).alias("IsActive"), F.struct(
        (F.col("id") % 20 / 10).alias("lon"), (F.col("id") / 300).alias("lat")).alias("Geom"))
    found = []
    for most in (1000, 0):
        monkeypatch.setattr(geo, "BROADCAST_FACILITIES", most, raising=False)
        rounds.clear()
        found.append(sorted(map(tuple, geo.nearest_facilities(spark, probes, facilities, k=3).collect())))
        assert rounds[0].select(F.input_file_name()).distinct().count() > 4
    assert found[0] == found[1] and len(found[0]) == 900
