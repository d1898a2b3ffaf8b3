"""The raw (bronze) logs on storage.

Layout: one folder of logs, partitioned by source table and ingest date::

    <logs>/table=<table name>/year=2026/month=06/day=30/part-*.snappy.parquet

Every table name gets its own subtree (its log) from a single write job, so
a batch with many tables is decoded and written in one pass.  Files carry the
metadata columns (``_table_name`` included) and every decoded attribute;
readers declare the columns they want, so Parquet reads only those.  The
partition values are declared as strings, which keeps ``'06'`` from being
read back as ``6``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary import schemas
from tributary.operators.feed import TAG_TYPES, LogColumn, declared_columns, found_columns
from tributary.sources.store import VersionedTable

log = logging.getLogger(__name__)

TABLE_PARTITION = "table"
LOG_PARTITIONS = (TABLE_PARTITION, *schemas.PARTITION_COLUMNS)


def log_read_schema(attributes: Mapping[str, T.DataType]) -> T.StructType:
    """Metadata, attributes, then the partition columns as strings."""
    fields = list(schemas.LOG_METADATA.fields)
    fields += [T.StructField(name, dtype) for name, dtype in attributes.items()]
    fields.append(T.StructField(TABLE_PARTITION, T.StringType()))
    fields += list(schemas.LOG_PARTITIONS.fields)
    return T.StructType(fields)


def balanced(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Rows gathered by the output's partition values, for few files of even size.

    Spark merges partitions that are small and splits those that are large, so
    a single large date is written by many tasks.
    """
    return rows.hint("rebalance", *[F.col(c) for c in partitions])


def write_logs(rows: DataFrame, logs: str, mode: str = "append") -> None:
    """Append raw-log rows (``to_bronze`` output) under ``logs``.  An empty batch
    writes no data files."""
    out = rows.withColumn(TABLE_PARTITION, F.col("_table_name"))
    out = balanced(out, LOG_PARTITIONS)
    (
        out.write.mode(mode)
        .option("compression", "snappy")
        .partitionBy(*LOG_PARTITIONS)
        .parquet(logs)
    )


#: Beside the logs stands what their columns hold, so that they mean the same in every run.
COLUMN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LogColumn._fields])


def log_columns(changes: DataFrame, logs: str) -> list[LogColumn]:
    """Columns of the logs under ``logs``, with new ones for what ``changes`` holds besides; remembers them."""
    table = VersionedTable(changes.sparkSession, f"{logs}/_columns", COLUMN_SCHEMA)
    known = stored_columns(changes.sparkSession, logs)
    columns = found_columns(changes, known)
    if columns != known:
        rows = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in c._asdict().items()]) for c in columns])
        table.commit(changes.sparkSession.range(1).select(F.inline(rows)).coalesce(1))
    return columns


def stored_columns(spark: SparkSession, logs: str) -> list[LogColumn]:
    """What the columns of the logs under ``logs`` hold, in the order they were added: the declared ones at least."""
    rows = VersionedTable(spark, f"{logs}/_columns", COLUMN_SCHEMA).read().collect()
    return [LogColumn(*row) for row in rows] or declared_columns()


def column_schema(columns: Sequence[LogColumn]) -> T.StructType:
    """Read schema of logs with these columns."""
    return log_read_schema({c.name: TAG_TYPES[c.tag] for c in columns})


def utc_instant(value: dt.datetime) -> Column:
    """A zone-free UTC wall-clock time as an instant, for file modification times."""
    return F.lit(value.isoformat() + "Z").cast("timestamp")


def read_logs(
    spark: SparkSession,
    logs: str,
    attributes: Mapping[str, T.DataType],
    tables: Sequence[str] | None = None,
    since: dt.datetime | None = None,
    tolerate_corrupt: bool = True,
) -> DataFrame:
    """Rows of the logs under ``logs``, with provenance columns.

    * ``tables`` keeps only those table names (partition pruning);
    * ``since`` keeps only files modified strictly after it (UTC), pruned at
      file listing through the ``_metadata`` column;
    * ``tolerate_corrupt`` skips unreadable files, each with a warning in the
      executor log, instead of failing the job;
    * only files ending in ``.parquet`` are read.

    ``_file`` and ``_file_modified`` (UTC wall clock) name the file of each row.
    """
    reader = (
        spark.read.schema(log_read_schema(attributes))
        .option("basePath", logs)
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreCorruptFiles", "true" if tolerate_corrupt else "false")
    )
    df = reader.parquet(logs)
    if tables is not None:
        df = df.where(F.col(TABLE_PARTITION).isin(*tables))
    if since is not None:
        df = df.where(F.col("_metadata.file_modification_time") > utc_instant(since))
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_file_modified",
        F.to_utc_timestamp(F.col("_metadata.file_modification_time"), F.current_timezone()).cast(
            "timestamp_ntz"
        ),
    )


def read_entity_logs(
    spark: SparkSession,
    logs: str,
    entity: str,
    since: dt.datetime | None = None,
    tolerate_corrupt: bool = True,
) -> DataFrame:
    """Rows of every table routed to ``entity``, with that entity's attributes.

    Routing is by table name, decided per partition value, so only the
    matching tables' folders are listed and read.
    """
    from tributary.functions.naming import entity_of

    df = read_logs(spark, logs, schemas.ENTITY_ATTRIBUTES[entity], None, since, tolerate_corrupt)
    return df.where(entity_of(F.col(TABLE_PARTITION)) == entity)


def date_range_filter(from_date: dt.date, to_date: dt.date) -> Column:
    """Partition-date range on the zero-padded ``year``, ``month``, ``day`` text."""
    day = F.concat_ws("-", "year", "month", "day")
    return (day >= F.lit(from_date.isoformat())) & (day <= F.lit(to_date.isoformat()))
