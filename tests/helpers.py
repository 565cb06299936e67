"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dict):
        return ("r", tuple(norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("r", tuple(norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return v


def bag(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def sql_bag(con, sql: str, cols: list[str]) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def make(spark, table: str, rows: list[dict]):
    """A DataFrame with a table's declared schema; unspecified columns are null."""
    from carebeam.schemas import TABLES
    schema = TABLES[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ts(s: str):
    import datetime as dt
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
