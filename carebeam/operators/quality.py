"""Data-quality scans.

Every rule reports violations as rows and never drops data: each table
can be split into clean rows and rejected rows that carry the names of
the rules they break.  Rules evaluate with SQL null semantics: a rule
that yields null passes.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebeam.functions.timeutil import date_lit
from carebeam.schemas import ENUM_COLUMNS, ENUMS, FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS
from carebeam.session import materialize
from carebeam.sources.tables import read_table

AS_OF_DATE = "2026-01-01"

QUALITY_TABLES = [
    "patients", "appointments", "provider_time_slots", "invoices", "payment_transactions",
    "invoice_adjustments", "insurance_claims", "claim_line_items", "work_items", "inbound_events",
    "medical_records",
]


def check_rules(as_of: str | date = AS_OF_DATE) -> dict[str, list[tuple[str, Column]]]:
    """Declared check rules per table: (name, condition that must hold)."""
    zero = F.lit(0)
    return {
        "patients": [("dob_past", F.col("DateOfBirth") < date_lit(as_of))],
        "appointments": [("completed_after_started", F.col("CompletedAt") >= F.col("StartedAt"))],
        "provider_time_slots": [("end_after_start", F.col("EndTime") > F.col("StartTime"))],
        "invoices": [("total_matches",
                      F.coalesce(F.col("SubTotal"), zero) + F.coalesce(F.col("Tax"), zero)
                      == F.coalesce(F.col("Total"), zero))],
        "medical_records": [("sensitivity_range", F.col("Sensitivity").between(0, 5))],
        "providers": [("rating_range", F.col("Ratings").between(0, 5))],
        "encryption_keys": [("lifecycle", F.when(F.col("Status") == "active", F.col("ActivatedAt").isNotNull())
                             .when(F.col("Status") == "retired", F.col("RetiredAt").isNotNull())
                             .when(F.col("Status") == "compromised", F.col("CompromisedAt").isNotNull()))],
        "patient_duplicate_candidates": [("score_range", F.col("SimilarityScore").between(0, 1)),
                                         ("pair_order", F.col("PatientId1") < F.col("PatientId2"))],
        "reencryption_batches": [("keys_differ", F.col("FromKeyVersion") != F.col("ToKeyVersion"))],
        "schedule_templates": [("day_range", F.col("DayOfWeek").between(0, 6))],
        "availability_exceptions": [("end_after_start", F.col("EndsAt") > F.col("StartsAt"))],
    }


def _broken(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of rules that evaluate to false (null passes)."""
    return F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules]))


def _union(tables: dict[str, DataFrame], parts: list[DataFrame], schema: str) -> DataFrame:
    """All parts together; without any, no rows."""
    spark = next(iter(tables.values())).sparkSession
    return reduce(DataFrame.unionByName, parts or [spark.createDataFrame([], schema)])


def check_violations(tables: dict[str, DataFrame], as_of: str | date = AS_OF_DATE) -> DataFrame:
    """(table, rule, Id) for every row that breaks a check rule; one pass per table."""
    out = None
    for table, rules in check_rules(as_of).items():
        if table not in tables:
            continue
        v = tables[table].select(F.lit(table).alias("table"), F.explode(_broken(rules)).alias("rule"), "Id")
        out = v if out is None else out.unionByName(v)
    return out


def domain_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, rule kind, condition that must hold) for required and enum columns."""
    rules = [(c, "required", F.col(c).isNotNull()) for c in REQUIRED.get(table, [])]
    for (t, c), enum in ENUM_COLUMNS.items():
        if t == table:
            rules.append((c, "enum", F.col(c).isNull() | F.col(c).isin(ENUMS[enum])))
    return rules


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, rule, Id) for nulls in required columns and labels outside their enum."""
    out = None
    for table, df in tables.items():
        rules = domain_rules(table)
        if not rules:
            continue
        tags = F.array_compact(F.array(*[
            F.when(~cond, F.struct(F.lit(c).alias("column"), F.lit(kind).alias("rule"))) for c, kind, cond in rules
        ]))
        v = df.select(F.lit(table).alias("table"), F.explode(tags).alias("v"), "Id").select(
            "table", "v.column", "v.rule", "Id")
        out = v if out is None else out.unionByName(v)
    return out


def _key_value(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def unique_keys() -> list[tuple[str, list[str]]]:
    return [(t, ["Id"]) for t in QUALITY_TABLES] + list(UNIQUE_KEYS)


def unique_violations(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """(table, key_name, key_value, count) for key values that occur more than once."""
    out = None
    for table, cols in keys or unique_keys():
        if table not in tables:
            continue
        v = (
            tables[table].dropna(subset=cols)
            .groupBy(*cols).count()
            .filter(F.col("count") > 1)
            .select(F.lit(table).alias("table"), F.lit("+".join(cols)).alias("key_name"),
                    _key_value(cols).alias("key_value"), "count")
        )
        out = v if out is None else out.unionByName(v)
    return out


def references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, Id, parent, missing) for every non-null reference; one pass per table."""
    parts = []
    for child, df in tables.items():
        edges = [(column, parent) for t, column, parent, _ in FOREIGN_KEYS if t == child and parent in tables]
        if edges:
            refs = F.array_compact(F.array(*[
                F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.lit(parent).alias("parent"), F.col(c).alias("missing")))
                for c, parent in edges]))
            parts.append(df.select(F.lit(child).alias("table"), "Id", F.explode(refs).alias("r")).select("table", "Id", "r.*"))
    return _union(tables, parts, "table string, Id long, column string, parent string, missing long")


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, Id, missing) for non-null references without a parent row.

    Soft-deleted parents count as present.  The references of all tables meet
    the ids of all parents in one join.
    """
    parents = sorted({parent for child, _, parent, _ in FOREIGN_KEYS if child in tables and parent in tables})
    ids = _union(tables, [tables[t].select(F.lit(t).alias("parent"), F.col("Id").alias("missing")) for t in parents],
                 "parent string, missing long")
    # Spark would push an anti-join below the union and so repeat it for every table.
    found = references(tables).join(ids.withColumn("found", F.lit(True)), ["parent", "missing"], "left")
    return found.filter(F.col("found").isNull()).select("table", "column", "Id", "missing")


SCAN_UNIQUE_KEYS = [
    ("insurance_claims", ["ClaimNumber"]),
    ("patients", ["MedicalRecordNumber"]),
    ("inbound_events", ["SourceSystem", "DedupKey"]),
]


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, Id) for every row whose unique key another row has too."""
    parts = []
    for table, cols in SCAN_UNIQUE_KEYS:
        if table in tables:
            keyed = tables[table].dropna(subset=cols)
            repeated = keyed.groupBy(*cols).count().filter("count > 1").drop("count")
            parts.append(keyed.join(repeated, cols, "left_semi").select(
                F.lit(table).alias("table"), F.lit("unique_" + "_".join(cols)).alias("rule"), "Id"))
    return _union(tables, parts, "table string, rule string, Id long")


def row_faults(tables: dict[str, DataFrame], as_of: str | date = AS_OF_DATE) -> DataFrame:
    """(table, rule, Id) for every rule that a row breaks by itself; one pass per table."""
    parts = []
    for table, df in tables.items():
        rules = check_rules(as_of).get(table, []) + [(f"{kind}_{c}", cond) for c, kind, cond in domain_rules(table)]
        if rules:
            parts.append(df.select(F.lit(table).alias("table"), F.explode(_broken(rules)).alias("rule"), "Id"))
    return _union(tables, parts, "table string, rule string, Id long")


def violations(tables: dict[str, DataFrame], as_of: str | date = AS_OF_DATE) -> DataFrame:
    """(table, rule, Id) for every violation; only ids and keys are shuffled, never whole rows."""
    orphans = orphan_rows(tables).select("table", F.concat(F.lit("orphan_"), "column").alias("rule"), "Id")
    return row_faults(tables, as_of).unionByName(repeated_rows(tables)).unionByName(orphans)


def tag_table(df: DataFrame, broken: DataFrame) -> DataFrame:
    """df with `rejected_rules`: names of every rule the row breaks; broken is (rule, Id).

    The per-id rule lists are small (violating ids only); each table row is
    joined to them once.
    """
    rules = broken.groupBy(F.col("Id").alias("_vid")).agg(F.array_sort(F.collect_set("rule")).alias("_rules"))
    j = df.join(rules, df["Id"] == rules["_vid"], "left")
    return j.withColumn("rejected_rules", F.coalesce(F.col("_rules"), F.array().cast("array<string>"))).drop(
        "_vid", "_rules")


def split_table(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) halves of a tagged table; clean rows drop the tag column."""
    bad = F.size("rejected_rules") > 0
    return tagged.filter(~bad).drop("rejected_rules"), tagged.filter(bad)


def data_quality_scan(tables: dict[str, DataFrame], as_of: str | date = AS_OF_DATE) -> DataFrame:
    """(table, rule, key) for every violation across all tables; key is the row's Id as text."""
    return violations(tables, as_of).select("table", "rule", F.col("Id").cast("string").alias("key")).distinct()


def run_quality_scan(spark: SparkSession, base: str, out_root: str, as_of: str | date = AS_OF_DATE) -> None:
    """Write every table under out_root/<table>/, split into state=clean and state=rejected.

    Rejected rows name the rules they break in `rejected_rules`."""
    tables = load_quality_tables(spark, base)
    write_split(tables, materialize(violations(tables, as_of), "violations"), out_root)


def write_split(tables: dict[str, DataFrame], broken: DataFrame, out_root: str) -> None:
    """Write each table under out_root/<table>/, its clean rows apart from those that broken (table, rule, Id) names."""
    for table, df in tables.items():
        state = F.when(F.size("rejected_rules") > 0, "rejected").otherwise("clean")
        tagged = tag_table(df, broken.filter(F.col("table") == table)).withColumn("state", state)
        tagged.write.mode("errorifexists").partitionBy("state").parquet(f"{out_root}/{table}")


# ---- slot overlaps ------------------------------------------------------------------------------

def slot_overlaps(slots: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """(ProviderId, SlotId1, SlotId2) for live slots of one provider whose
    half-open ranges overlap, each pair once with SlotId1 < SlotId2.

    An interval join: each slot is listed under every time bucket it
    touches, slots meet by equi-join on (ProviderId, bucket), and a pair is
    kept only in the bucket where its overlap begins, so no pair repeats.
    Bucketing keeps the candidate pairs close to the real overlaps.
    """
    us = F.lit(bucket_seconds * 1_000_000)
    s = (
        slots.filter(F.col("DeletedAt").isNull() & (F.col("EndTime") > F.col("StartTime")))
        .select("Id", "ProviderId", "StartTime", "EndTime")
        .withColumn("_b0", F.floor(F.unix_micros("StartTime") / us))
        .withColumn("_b1", F.floor((F.unix_micros("EndTime") - 1) / us))
        .withColumn("bucket", F.explode(F.sequence("_b0", "_b1")))
        .drop("_b0", "_b1")
    )
    a, b = s.alias("a"), s.alias("b")
    pairs = a.join(
        b,
        (F.col("a.ProviderId") == F.col("b.ProviderId")) & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.Id") < F.col("b.Id"))
        & (F.col("a.StartTime") < F.col("b.EndTime")) & (F.col("b.StartTime") < F.col("a.EndTime")),
    )
    first = F.floor(F.unix_micros(F.greatest("a.StartTime", "b.StartTime")) / us)
    return pairs.filter(F.col("a.bucket") == first).select(
        F.col("a.ProviderId").alias("ProviderId"), F.col("a.Id").alias("SlotId1"), F.col("b.Id").alias("SlotId2"))


# ---- jobs over a folder of landed tables -------------------------------------------------------

def load_quality_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base, t) for t in QUALITY_TABLES}


def check_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return check_violations(load_quality_tables(spark, base))


def domain_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return domain_violations(load_quality_tables(spark, base))


def unique_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return unique_violations(load_quality_tables(spark, base))


def orphan_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return orphan_rows(load_quality_tables(spark, base))


def data_quality_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return data_quality_scan(load_quality_tables(spark, base))


def slot_overlaps_job(spark: SparkSession, base: str) -> DataFrame:
    return slot_overlaps(read_table(spark, base, "provider_time_slots"))


# ---- scans stated in SQL (DuckDB dialect), used to test the jobs -------------------------------

CHECK_VIOLATIONS_SQL = """
SELECT 'patients' AS "table", 'dob_past' AS rule, Id FROM patients WHERE NOT (DateOfBirth < DATE '2026-01-01')
UNION ALL SELECT 'appointments', 'completed_after_started', Id FROM appointments WHERE NOT (CompletedAt >= StartedAt)
UNION ALL SELECT 'provider_time_slots', 'end_after_start', Id FROM provider_time_slots WHERE NOT (EndTime > StartTime)
UNION ALL SELECT 'invoices', 'total_matches', Id FROM invoices
  WHERE NOT (coalesce(SubTotal, 0) + coalesce(Tax, 0) = coalesce(Total, 0))
UNION ALL SELECT 'medical_records', 'sensitivity_range', Id FROM medical_records WHERE NOT (Sensitivity BETWEEN 0 AND 5)
"""


def _domain_sql() -> str:
    parts = []
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", 'required' AS rule, Id "
                         f"FROM {table} WHERE {c} IS NULL")
    for (table, c), enum in ENUM_COLUMNS.items():
        labels = ", ".join(f"'{x}'" for x in ENUMS[enum])
        parts.append(f"SELECT '{table}', '{c}', 'enum', Id FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({labels})")
    return "\nUNION ALL ".join(parts)


DOMAIN_VIOLATIONS_SQL = _domain_sql()


def _unique_sql() -> str:
    parts = []
    for table, cols in unique_keys():
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"SELECT '{table}' AS \"table\", '{'+'.join(cols)}' AS key_name, {value} AS key_value, "
                     f"count(*) AS count FROM {table} WHERE {nn} GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


UNIQUE_VIOLATIONS_SQL = _unique_sql()


def _orphan_sql() -> str:
    parts = []
    for child, col, parent, _ in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}' AS \"table\", '{col}' AS \"column\", Id, {col} AS missing FROM {child} c "
                     f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.Id = c.{col})")
    return "\nUNION ALL ".join(parts)


ORPHAN_ROWS_SQL = _orphan_sql()

SLOT_OVERLAPS_SQL = """
WITH s AS (SELECT * FROM provider_time_slots WHERE DeletedAt IS NULL AND EndTime > StartTime)
SELECT a.ProviderId, a.Id AS SlotId1, b.Id AS SlotId2
FROM s a JOIN s b ON a.ProviderId = b.ProviderId AND a.Id < b.Id
 AND a.StartTime < b.EndTime AND b.StartTime < a.EndTime
"""
