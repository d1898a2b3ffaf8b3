"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(frame_rows):
    return [tuple(_norm(v) for v in row) for row in frame_rows]


def _key(row):
    return tuple(
        (v is None, type(v).__name__ if not isinstance(v, (int, float)) else "num", v if not isinstance(v, tuple) else str(v))
        for v in row
    )


def _equal(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_df: DataFrame, expected: pd.DataFrame, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and an expected frame (empty when equal)."""
    problems = []
    got_cols = spark_df.columns
    exp_cols = list(expected.columns)
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        return [f"columns differ: {got_cols} vs {exp_cols}"]
    got = _rows([tuple(r) for r in spark_df.collect()])
    exp = _rows(expected.itertuples(index=False, name=None))
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for i, (g, e) in enumerate(zip(got, exp)):
        if len(g) != len(e) or not all(_equal(x, y) for x, y in zip(g, e)):
            problems.append(f"row {i}: {g} != {e}")
            if len(problems) > 5:
                break
    return problems
