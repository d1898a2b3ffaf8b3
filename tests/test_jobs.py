"""Batch jobs write what they promise: per-table snappy logs, three marts on one
clock, and run counts that agree with the run-count report."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tributary import schemas
from tributary.plans.jobs import CurrentState, ingest_changes, refresh_gold, refresh_silver
from tributary.plans.silver_reports import silver_run_counts
from tributary.sources.store import VersionedTable
from tributary.sources.tables import bronze_log, change_records, daily_sales_history, silver

RUN_TS = dt.datetime(2026, 6, 30, 12, 0, 0)


def test_ingest_writes_one_snappy_log_per_table(spark, sf001, scratch):
    changes = change_records(spark, sf001)
    written = ingest_changes(changes, f"{scratch}/bronze", RUN_TS)
    kept = changes.where(F.col("event_name").isin("INSERT", "MODIFY") & F.col("new_image").isNotNull()).count()
    assert written == kept
    tables = {
        r[0]
        for r in changes.where(F.col("new_image").isNotNull() & F.col("event_name").isin("INSERT", "MODIFY"))
        .select(F.split_part("source_arn", F.lit("/"), F.lit(2)))
        .distinct()
        .collect()
    }
    folders = {name[len("table="):] for name in os.listdir(f"{scratch}/bronze") if name.startswith("table=")}
    assert folders == tables
    files = [n for _, _, names in os.walk(f"{scratch}/bronze") for n in names if n.endswith(".parquet")]
    assert files and all(n.endswith(".snappy.parquet") for n in files)
    dates = {root.split("year=")[1] for root, _, names in os.walk(f"{scratch}/bronze") if "day=" in root}
    assert dates == {"2026/month=06/day=30"}


def test_gold_refresh_stamps_all_marts_with_one_clock(spark, sf001, scratch):
    as_of = dt.date(2026, 4, 30)
    paths = refresh_gold(
        spark,
        silver(spark, sf001, "orders"),
        silver(spark, sf001, "products"),
        daily_sales_history(spark, sf001),
        f"{scratch}/gold",
        as_of,
        RUN_TS,
    )
    assert set(paths) == {"daily_sales_by_region", "product_performance", "key_metrics"}
    stamps = set()
    for name, path in paths.items():
        mart = spark.read.parquet(path)
        if name == "daily_sales_by_region":
            mart = mart.where(F.col("order_date") >= F.lit("2026-04-27").cast("date"))
        stamps |= {r[0] for r in mart.select("computed_at").distinct().collect()}
    assert stamps == {RUN_TS}
    assert spark.read.parquet(paths["key_metrics"]).count() == 5
    assert VersionedTable(spark, f"{scratch}/gold/key_metrics").versions() == [1]


def test_silver_job_counts_match_the_run_count_report(spark, sf001, scratch):
    logs = {entity: bronze_log(spark, sf001, entity) for entity in ("customers", "orders", "products")}
    state = CurrentState(f"{scratch}/silver", spark, {e: silver(spark, sf001, e) for e in logs})
    counts = refresh_silver(state, logs, RUN_TS)
    report = {r["entity"]: r for r in silver_run_counts(spark, sf001).collect()}
    for entity, numbers in counts.items():
        assert numbers["files_read"] == report[entity]["files_read"]
        assert numbers["rows_read"] == report[entity]["rows_read"]
        assert numbers["keys_after_dedup"] == report[entity]["keys_after_dedup"]
    orders = state.read("orders")
    assert orders.count() == orders.select("orderid").distinct().count()
    assert set(orders.columns) == set(schemas.SILVER_ORDERS.names)
