"""Field classification coverage.

Classified fields (phi, pii, secret) are listed with the number of
columns their table has in the landed data (0 when the table is unknown)
and the number of landed rows that hold a value in that field, ordered
by table and then by sensitivity, highest first.  The row counts come
from one aggregate scan per table over only its classified columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.schemas import SOURCE_TABLE_NAMES, TABLES
from carebeam.sources.tables import read_raw

# The seeded field classifications: table, column, classification, sensitivity.
FIELD_CLASSIFICATIONS = [
    ("Patients", "FirstName", "pii", 2),
    ("Patients", "LastName", "pii", 2),
    ("Patients", "DateOfBirth", "phi", 5),
    ("Patients", "MedicalRecordNumber", "phi", 6),
    ("MedicalRecords", "Content", "phi", 9),
    ("MedicalRecords", "RecordType", "phi", 4),
]

SENSITIVE = ["phi", "pii", "secret"]


def field_classifications(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FIELD_CLASSIFICATIONS,
                                 "TableName string, ColumnName string, Classification string, Sensitivity smallint")


def column_catalog(spark: SparkSession, base: str) -> DataFrame:
    """(TableName, ColumnName) for every column of the landed tables, from their file schemas."""
    rows = []
    for source, dataset in SOURCE_TABLE_NAMES.items():
        if dataset in TABLES:
            rows += [(source, c) for c in read_raw(spark, base, dataset).columns]
    return spark.createDataFrame(rows, "TableName string, ColumnName string")


def populated_counts(spark: SparkSession, base: str, fields: list[tuple[str, str]]) -> DataFrame:
    """(TableName, ColumnName, rows_with_value) for the given fields of the landed tables."""
    parts = []
    for source, dataset in SOURCE_TABLE_NAMES.items():
        if dataset not in TABLES:
            continue
        df = read_raw(spark, base, dataset)
        cols = sorted({c for t, c in fields if t == source and c in df.columns})
        if not cols:
            continue
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("ColumnName"), F.col(c).alias("rows_with_value"))
                                      for c in cols]))
        parts.append(counts.select(stacked.alias("s")).select(F.lit(source).alias("TableName"), "s.*"))
    if not parts:
        return spark.createDataFrame([], "TableName string, ColumnName string, rows_with_value bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sensitive_field_coverage(classifications: DataFrame, catalog: DataFrame, populated: DataFrame) -> DataFrame:
    per_table = catalog.groupBy("TableName").agg(F.count(F.lit(1)).alias("total_columns_in_table"))
    zero = F.lit(0).cast("long")
    out = (classifications.filter(F.col("Classification").isin(SENSITIVE))
           .join(F.broadcast(per_table), "TableName", "left")
           .join(F.broadcast(populated), ["TableName", "ColumnName"], "left")
           .withColumn("total_columns_in_table", F.coalesce(F.col("total_columns_in_table"), zero))
           .withColumn("rows_with_value", F.coalesce(F.col("rows_with_value"), zero)))
    return out.select("TableName", "ColumnName", "Classification", "Sensitivity", "total_columns_in_table",
                      "rows_with_value").orderBy("TableName", F.col("Sensitivity").desc())


def sensitive_field_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    fields = [(t, c) for t, c, k, _ in FIELD_CLASSIFICATIONS if k in SENSITIVE]
    return sensitive_field_coverage(field_classifications(spark), column_catalog(spark, base),
                                    populated_counts(spark, base, fields))


# The coverage stated in SQL (DuckDB dialect; views named as the landed datasets), used to test the job.
SENSITIVE_FIELD_COVERAGE_SQL = """
WITH fc(TableName, ColumnName, Classification, Sensitivity, dataset) AS (VALUES
  ('Patients', 'FirstName', 'pii', 2, 'patients'), ('Patients', 'LastName', 'pii', 2, 'patients'),
  ('Patients', 'DateOfBirth', 'phi', 5, 'patients'), ('Patients', 'MedicalRecordNumber', 'phi', 6, 'patients'),
  ('MedicalRecords', 'Content', 'phi', 9, 'medical_records'),
  ('MedicalRecords', 'RecordType', 'phi', 4, 'medical_records'))
SELECT TableName, ColumnName, Classification, CAST(Sensitivity AS SMALLINT) AS Sensitivity,
       (SELECT count(*) FROM information_schema.columns c WHERE c.table_name = fc.dataset) AS total_columns_in_table,
       CASE ColumnName WHEN 'FirstName' THEN (SELECT count(FirstName) FROM patients)
                       WHEN 'LastName' THEN (SELECT count(LastName) FROM patients)
                       WHEN 'DateOfBirth' THEN (SELECT count(DateOfBirth) FROM patients)
                       WHEN 'MedicalRecordNumber' THEN (SELECT count(MedicalRecordNumber) FROM patients)
                       WHEN 'Content' THEN (SELECT count(Content) FROM medical_records)
                       WHEN 'RecordType' THEN (SELECT count(RecordType) FROM medical_records) END AS rows_with_value
FROM fc ORDER BY TableName, Sensitivity DESC
"""
