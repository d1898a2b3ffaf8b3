"""Run clocks: ``as_of`` dates and ``run_ts`` stamps.

Jobs never read the wall clock on their own.  A caller passes ``as_of`` and
``run_ts``; when it does not, they are taken from the newest event time in
the job's input, so a job describes its input "as of" the latest change it
holds and a rerun over the same input reproduces the same table.  The
default costs one global ``max`` aggregate, combined per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import parse_iso


def newest(df: DataFrame, column: Column) -> dt.datetime | None:
    """Largest value of a timestamp expression over ``df``; None when empty."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    if value is None:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    return value


def newest_iso(df: DataFrame, column: str) -> dt.datetime | None:
    """Newest ISO timestamp text of ``column``."""
    return newest(df, parse_iso(F.col(column)))


def resolve_run_ts(run_ts: dt.datetime | None, df: DataFrame, column: str, iso_text: bool = True) -> dt.datetime:
    """``run_ts`` if given, else the newest time in ``df[column]`` (epoch if empty)."""
    if run_ts is not None:
        return run_ts
    found = newest_iso(df, column) if iso_text else newest(df, F.col(column))
    return found or dt.datetime(1970, 1, 1)


def resolve_as_of(as_of: dt.date | None, run_ts: dt.datetime) -> dt.date:
    return as_of if as_of is not None else run_ts.date()
