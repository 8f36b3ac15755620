"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normalize(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(normalize(v) for v in rec))
    return list(pdf.columns), rows


def normalize(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "tolist") and getattr(v, "ndim", 0):
        v = v.tolist()
    if hasattr(v, "item"):
        return normalize(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Equal column names and equal rows (as a multiset, or in order when ``ordered``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    if ordered:
        assert s_rows == d_rows
    else:
        s_count = collections.Counter(s_rows)
        d_count = collections.Counter(d_rows)
        if s_count != d_count:
            only_s = list((s_count - d_count).elements())[:5]
            only_d = list((d_count - s_count).elements())[:5]
            raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; "
                                 f"only duckdb: {only_d}")
    return len(s_rows)


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata (pushed filters, read schema) in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
