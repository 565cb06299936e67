"""Search for patient records that probably belong to one person.

Two records are compared if they share a birth date, by the edit distance of
their names.  Comparing everyone born on a day would fail on a day that many
records share, such as a default date.  Instead, of two names at most k edits
apart, one is cut into k + 1 pieces: no k edits can touch them all, so at least
one piece stands unchanged in the other name, near its old place.  An equality
join on the pieces therefore finds every pair, and only those that it finds are
measured.  Equal names are compared once, however many records bear them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.sources.tables import read_table

MIN_SCORE = 0.85
#: Scores have this many places.
UNITS = 10_000


def full_name() -> Column:
    """First and last name without outer blanks, in lower case."""
    return F.concat(F.lower(F.trim("FirstName")), F.lit(" "), F.lower(F.trim("LastName")))


def _edits(length: Column, min_score: float) -> Column:
    """Edits that a name of this length may be away from a shorter or equally long one; whole numbers keep the limit exact."""
    return F.floor(length * round(UNITS * (1 - min_score)) / UNITS).cast("int")


def _piece_start(length: Column, edits: Column, i: Column) -> Column:
    """Where piece i starts, from 0; all pieces are about equally long."""
    return F.floor(i * length / (edits + 1)).cast("int")


def similar_names(names: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """DateOfBirth, a, b and edits for every two different names of one birth date that are similar enough.

    names holds each (DateOfBirth, name) once.  b is at least as long as a.
    """
    sized = names.select("DateOfBirth", "name", F.length("name").alias("size"))
    edits = _edits(F.col("size"), min_score)
    # A longer or equally long name gives its pieces.
    pieces = (sized.where(edits > 0).select("DateOfBirth", F.col("name").alias("b"), "size", edits.alias("edits"))
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits"))))
              .withColumn("start", _piece_start(F.col("size"), F.col("edits"), F.col("i")))
              .withColumn("end", _piece_start(F.col("size"), F.col("edits"), F.col("i") + 1))
              .select("DateOfBirth", "b", "size", "i", F.expr("substring(b, start + 1, end - start)").alias("piece")))
    # The other name looks for them wherever edits before and after a piece could have moved it.
    looks = (sized.select("DateOfBirth", F.col("name").alias("a"), F.col("size").alias("own"))
             .withColumn("size", F.explode(F.sequence(F.col("own"), F.floor(F.col("own") / min_score).cast("int"))))
             .withColumn("edits", _edits(F.col("size"), min_score))
             .where((F.col("edits") > 0) & (F.col("size") - F.col("own") <= F.col("edits")))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("edits"))))
             .withColumn("start", _piece_start(F.col("size"), F.col("edits"), F.col("i")))
             .withColumn("length", _piece_start(F.col("size"), F.col("edits"), F.col("i") + 1) - F.col("start"))
             .withColumn("shorter", F.col("size") - F.col("own"))
             .withColumn("first", F.greatest(F.lit(0), F.expr("start - i"), F.expr("start - shorter - (edits - i)")))
             .withColumn("last", F.least(F.expr("own - length"), F.expr("start + i"), F.expr("start - shorter + (edits - i)")))
             .where(F.col("first") <= F.col("last"))
             .withColumn("at", F.explode(F.sequence("first", "last")))
             .select("DateOfBirth", "a", "size", "i", F.expr("substring(a, at + 1, length)").alias("piece")).distinct())
    near = looks.join(pieces, ["DateOfBirth", "size", "i", "piece"]).where(
        (F.length("a") < F.col("size")) | (F.col("a") < F.col("b")))
    limit = F.levenshtein("a", "b")
    return (near.withColumn("edits", limit).where(F.col("edits") <= _edits(F.col("size"), min_score))
            .select("DateOfBirth", "a", "b", "edits").distinct())


def search_duplicates(patients: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """PatientId1 (the smaller id), PatientId2 and SimilarityScore of all live patients alike in birth date and name.

    The score is 1 less the share of the longer name that has to be edited, and
    min_score (above 0) is compared with it before it is rounded to four places.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must lie above 0 and be at most 1")
    live = patients.where(F.col("DeletedAt").isNull()).select("Id", "DateOfBirth", full_name().alias("name"))
    names = live.groupBy("DateOfBirth", "name").agg(F.count("*").alias("n"))
    shared = names.where("n > 1").select("DateOfBirth", F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("edits"))
    alike = similar_names(names.drop("n"), min_score).unionByName(shared)
    one = live.select("DateOfBirth", F.col("name").alias("a"), F.col("Id").alias("x"))
    other = live.select("DateOfBirth", F.col("name").alias("b"), F.col("Id").alias("y"))
    length = F.length("b")
    # Whole numbers round halves up exactly.
    score = F.floor((2 * UNITS * (length - F.col("edits")) + length) / (2 * length))
    return (alike.join(one, ["DateOfBirth", "a"]).join(other, ["DateOfBirth", "b"])
            .where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("PatientId1"), F.greatest("x", "y").alias("PatientId2"),
                    (score / UNITS).cast("decimal(5,4)").alias("SimilarityScore")))


def duplicate_patient_search_job(spark: SparkSession, base: str, min_score: float = MIN_SCORE) -> DataFrame:
    return search_duplicates(read_table(spark, base, "patients"), min_score)
