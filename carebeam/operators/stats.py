"""Exact order statistics without gathering a group in one task.

The interpolated median of a group is the mean of the values at ranks
floor((n-1)/2) and ceil((n-1)/2).  Ranks come from a distributed sort:
rows are range partitioned on (group, value), so a group holding a third
of all rows spans many partitions; each row's rank is its position inside
its partition plus the count of the group's rows in earlier partitions,
taken from a small table of per-partition counts.  Only the two middle
rows of each group are kept and averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carebeam.session import materialize


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """(group_cols..., out_col): the exact interpolated median of value_col per group.

    Null values are ignored; groups with no value are absent (join back for nulls).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    # Stored, as range bounds are sampled and a second computation could deal rows out differently.
    ranged = materialize(vals.repartitionByRange(n_parts, *group_cols, "_v")
                         .withColumn("_part", F.spark_partition_id()), "ranged")
    local_w = Window.partitionBy("_part", *group_cols).orderBy("_v")
    local = ranged.withColumn("_rn", F.row_number().over(local_w) - 1)
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols,
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*group_cols)).alias("_n"))
    ranks = local.join(offsets, ["_part", *group_cols]).withColumn("_rank", F.col("_off") + F.col("_rn"))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    middle = ranks.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*group_cols).agg(F.avg("_v").alias(out_col))


def nth_smallest(values: DataFrame, n: int, few: int = 10_000, buckets: int = 1000) -> int | None:
    """The n-th smallest value (from 1) of a column of whole numbers named value; None if there are fewer.

    Counts in equal steps of the range tell in which step the value lies, and
    that step is divided again until few rows are left in it.  So no task ever
    sorts more than a few rows, whatever n is.
    """
    low, high, rows = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if n < 1 or rows < n:
        return None
    while low < high:
        within = values.where(F.col("value").between(low, high))
        if rows <= few:
            return within.orderBy("value").limit(n).agg(F.max("value")).first()[0]
        width = (high - low) // buckets + 1
        counts = within.groupBy(F.expr(f"(value - {low}L) div {width}L").alias("step")).count().orderBy("step").collect()
        for step, rows in counts:
            if n <= rows:
                break
            n -= rows
        low, high = low + step * width, min(high, low + (step + 1) * width - 1)
    return low
