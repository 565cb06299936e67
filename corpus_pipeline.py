"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one reads it, so a lost executor costs one stage's work
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebeam.llm import decontamination, line_dedup, packing, quality, simhash
from carebeam.llm.tokens import tokenizer_path
from carebeam.session import materialize


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier rejects."""
    return quality.keep_good(docs, quality.training_labels(spark, folder))


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out of texts that their source repeats on many pages."""
    return line_dedup.drop_boilerplate(docs)


def duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the token ids of all remaining documents, two bytes each, and where each document lies."""
    return packing.pack_sequences(docs, tokenizer_path("byte_bpe_50k.json"), id_bytes=2)


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", line_stage),
    ("near duplicates", duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
