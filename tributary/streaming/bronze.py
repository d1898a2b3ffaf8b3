"""Bronze ingest and feed deduplication as streams over arriving feed files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tributary import schemas
from tributary.operators import feed
from tributary.plans.clock import newest
from tributary.plans.jobs import read_ingested
from tributary.sources.feed import read_feed
from tributary.sources.logs import LOG_PARTITIONS, TABLE_PARTITION, log_columns
from tributary.sources.store import run_folder
from tributary.sources.tables import change_records, stream_table, table_path
from tributary.streaming.runner import run_available


def bronze_writer(
    changes: DataFrame, logs: str, checkpoint: str, run_ts: dt.datetime | Column | None = None,
    columns: Sequence[feed.LogColumn] | None = None,
) -> DataStreamWriter:
    """Stream of raw-log rows into the partitioned logs under ``logs``.

    The file sink commits each micro-batch in its own metadata log, so a
    restarted query neither loses nor repeats rows.  Without ``run_ts`` each
    micro-batch is stamped with its own start time.  A stream needs its columns up
    front: :func:`tributary.sources.logs.log_columns` finds them in the records
    there are when it starts; without ``columns`` only declared attributes are kept.
    """
    stamp = run_ts if run_ts is not None else F.localtimestamp()
    rows = feed.to_bronze(changes, stamp, columns).withColumn(TABLE_PARTITION, F.col("_table_name"))
    return (
        rows.writeStream.format("parquet")
        .option("path", logs)
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy(*LOG_PARTITIONS)
        .outputMode("append")
    )


def bronze_ingest_stream(
    spark: SparkSession, tables: str, run_ts: dt.datetime | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the change feed as a stream, run to completion, then restarted once
    (which finds nothing new), and return the logs read back."""
    source = table_path(tables, "change_records")
    run_ts = run_ts or newest(read_feed(spark, source), F.col("arrived_at")) or dt.datetime(1970, 1, 1)
    root = run_folder(spark, "bronze_stream")
    for _ in range(2):
        changes = stream_table(spark, tables, "change_records", schemas.CHANGE_RECORD, max_files_per_trigger)
        columns = log_columns(change_records(spark, tables), f"{root}/logs")
        run_available(bronze_writer(changes, f"{root}/logs", f"{root}/checkpoint", run_ts, columns))
    return read_ingested(spark, f"{root}/logs")


def dedup_writer(changes: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Stream of change records with redelivered copies dropped.

    The seen sequence numbers live in the query's state store, without a
    watermark, so a copy redelivered any time later is still dropped; the
    state store should be RocksDB-backed for large feeds.
    """
    return (
        changes.dropDuplicates(["seq"])
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def feed_dedup_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicate the change feed as a stream, restarted once, and return the output."""
    root = run_folder(spark, "feed_dedup")
    for _ in range(2):
        changes = stream_table(spark, tables, "change_records", schemas.CHANGE_RECORD, max_files_per_trigger)
        run_available(dedup_writer(changes, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(read_feed(spark, table_path(tables, "change_records")).schema).parquet(f"{root}/out")


def _bronze_ingest_stream_sql() -> str:
    from tributary.plans.jobs import BRONZE_INGEST_SQL

    return BRONZE_INGEST_SQL


BRONZE_INGEST_STREAM_SQL = _bronze_ingest_stream_sql()

FEED_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (seq) seq, event_id, event_name, source_arn, created_at, arrived_at, keys, new_image, old_image
FROM change_records
"""
