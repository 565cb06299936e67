"""Column functions: masks, exact percentages, UTC buckets and geometry."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from carebeam.functions import geo, masking, numeric, timeutil


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("o")).first()["o"]


# The names, e-mails, phone numbers and record numbers below are made up for the test.


def test_mask_name_examples(spark):
    cases = {"": ".", "A": "A.", "Al": "Al", "Alice": "A***e", "Zoë": "Z*ë", None: None, "Bo ": "B* "}
    for src, want in cases.items():
        assert one(spark, masking.mask_name, src) == want, src


def test_mask_email_examples(spark):
    cases = {"ab@x.org": "a*@x.org", "alice@x.org": "a***e@x.org", "@x.org": "*@x.org", "alice": "a***e",
             "abc@d@e": "a*c@d@e", None: None}
    for src, want in cases.items():
        assert one(spark, masking.mask_email, src) == want, src


def test_mask_phone_examples(spark):
    cases = {"(555) 010-0142": "***-***-42", "7": "***-***-7", "none": "***-***-", None: None}
    for src, want in cases.items():
        assert one(spark, masking.mask_phone, src) == want, src


def test_mask_mrn_examples(spark):
    cases = {"MRN12345": "MR****45", "ABCD": "ABCD", "ABC": "ABBC", "A": "AA", None: None}
    for src, want in cases.items():
        assert one(spark, masking.mask_mrn, src) == want, src


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (0, 5), (0, 0), (1, 200)], "p long, w long")
    got = [r["o"] for r in df.select(numeric.percent_2dp(F.col("p"), F.col("w")).alias("o")).collect()]
    from decimal import Decimal as D
    assert got == [D("3.13"), D("12.50"), D("66.67"), D("0.00"), None, D("0.50")]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        t = dt.datetime(2024, 3, 1, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(t,)], "t timestamp")
        row = df.select(timeutil.utc_date(F.col("t")).alias("d"), timeutil.utc_month(F.col("t")).alias("m")).first()
        assert row["d"] == dt.date(2024, 3, 1) and row["m"] == "202403"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_haversine_one_degree(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select((geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")) / 1000).alias("k")).first()["k"]
    assert round(km, 3) == 111.195


def vincenty(lat1, lon1, lat2, lon2, a=6378137.0, f=1 / 298.257223563):
    """Independent inverse geodesic by Vincenty's iteration (for the test only)."""
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if sin_s == 0:
            return 0.0
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cl
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sl / sin_s
        cos2a = 1 - sin_a ** 2
        c2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        C = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev, lam = lam, L + (1 - C) * f * sin_a * (sigma + C * sin_s * (c2sm + C * cos_s * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_s * (c2sm + B / 4 * (cos_s * (-1 + 2 * c2sm ** 2) - B / 6 * c2sm * (-3 + 4 * sin_s ** 2)
                                     * (-3 + 4 * c2sm ** 2)))
    return b * A * (sigma - ds)


def test_spheroid_distance_within_a_hundredth_of_a_percent(spark):
    rng = np.random.default_rng(7)
    pts = [tuple(float(x) for x in (rng.uniform(-60, 60), rng.uniform(-120, 120), rng.uniform(-60, 60),
                                   rng.uniform(-120, 120))) for _ in range(300)]
    pts += [(35.0, -100.0, 35.0001, -100.0), (10.0, 10.0, 10.0, 10.0), (36.5, -95.25, 41.0, -91.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r["m"] for r in df.select(geo.spheroid_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"))
           .collect()]
    for (a, b, c, d), m in zip(pts, got):
        ref = vincenty(a, b, c, d)
        if ref == 0:
            assert m == 0
        else:
            assert abs(m - ref) / ref < 1e-4, (a, b, c, d, m, ref)


def test_strict_containment_edges_vertices_holes(spark):
    square = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
    other = [[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]
    geom = [[square, hole], [other]]
    probes = {(3.0, 3.0): True, (0.0, 2.0): False, (4.0, 4.0): False, (1.5, 1.5): False, (1.0, 1.5): False,
              (10.5, 10.5): True, (5.0, 5.0): False, (2.0, 0.0): False, (3.999, 0.001): True}
    rows = [(x, y, geom) for (x, y) in probes]
    df = spark.createDataFrame(rows, "x double, y double, g array<array<array<array<double>>>>")
    got = df.select("x", "y", geo.strictly_inside(F.col("g"), F.col("x"), F.col("y")).alias("i")).collect()
    for r in got:
        assert r["i"] == probes[(r["x"], r["y"])], (r["x"], r["y"])
    nulls = spark.createDataFrame([(1.0, 1.0, None)], "x double, y double, g array<array<array<array<double>>>>")
    assert nulls.select(geo.strictly_inside(F.col("g"), F.col("x"), F.col("y")).alias("i")).first()["i"] is False


def test_quality_split_is_whole(spark, odd):
    from carebeam.operators import quality
    tables = quality.load_quality_tables(spark, odd)
    broken = quality.violations(tables).cache()
    scan = quality.data_quality_scan(tables).cache()
    for t in ("patients", "invoices", "inbound_events", "claim_line_items"):
        clean, rejected = quality.split_table(quality.tag_table(tables[t], broken.filter(F.col("table") == t)))
        assert clean.count() + rejected.count() == tables[t].count()
        assert rejected.select("Id").distinct().count() == scan.filter(F.col("table") == t).select("key").distinct().count()


def test_exact_median_matches_numpy(spark):
    from carebeam.operators.stats import exact_median
    rng = np.random.default_rng(1)
    rows = [("hot", float(x)) for x in rng.normal(size=5001)] + [("a", 60.0), ("a", 121.0), ("b", 5.0),
                                                                 ("c", None)]
    rows += [("d", float(x)) for x in [3, 1, 2, 2, 7, 7]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", partitions=7).collect()}
    assert got["a"] == 90.5 and got["b"] == 5.0 and "c" not in got and got["d"] == 2.5
    assert abs(got["hot"] - float(np.median([v for g, v in rows if g == "hot"]))) < 1e-12
