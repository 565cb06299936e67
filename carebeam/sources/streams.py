"""Streaming reads of landed tables.

A table may be a folder of Parquet files or a single file.  A single file
is streamed from its folder with a file-name filter, since a file source
watches folders.  The schema is always declared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carebeam.schemas import TABLES
from carebeam.sources.tables import table_path


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
