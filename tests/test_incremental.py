"""Tables stored as folders, files that appear late or damaged, and jobs that go on from their last run."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tributary import schemas
from tributary.plans import gold_reports, jobs
from tributary.sources.tables import read_table, silver
from tributary.streaming import bronze

RUN_TS = dt.datetime(2026, 7, 1, 12)


@pytest.fixture()
def folders(spark, sf001, scratch):
    """The same tables, with the feed and the raw logs stored as folders of several files."""
    root = f"{scratch}/tables"
    os.makedirs(root)
    for path in glob.glob(f"{sf001}/*.parquet"):
        name = os.path.basename(path)
        if name.startswith(("bronze_", "change_records")):
            spark.read.parquet(path).repartition(3).write.parquet(f"{root}/{name}")
        elif name.startswith(("silver_", "daily_")):
            os.symlink(path, f"{root}/{name}")
    return root


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    "stream",
    [bronze.bronze_ingest_stream, bronze.feed_dedup_stream],
)
def test_streams_read_folders_like_files(spark, sf001, folders, stream):
    """One file a batch, so later batches retract what earlier ones counted."""
    expected = rows(stream(spark, sf001))
    assert expected and rows(stream(spark, folders, max_files_per_trigger=1)) == expected


def customer_log(spark, customer: str, file: str, modified: dt.datetime, seq: int):
    schema = schemas.log_schema(schemas.ENTITY_ATTRIBUTES["customers"], provenance=True)
    values = {"_seq": seq, "_event_name": "INSERT", "CustomerID": customer, "_file": file, "_file_modified": modified}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_files_that_appear_late_are_read_once(spark, scratch):
    """The customers are made up."""
    state = jobs.CurrentState(f"{scratch}/state", spark, {"customers": spark.createDataFrame([], schemas.SILVER_CUSTOMERS)})
    first = customer_log(spark, "A", "a.parquet", RUN_TS, 1)
    older = customer_log(spark, "B", "b.parquet", RUN_TS - dt.timedelta(seconds=5), 2)
    read = lambda log: jobs.refresh_silver(state, {"customers": log}, RUN_TS)["customers"]["files_read"]
    assert [read(first), read(first.union(older)), read(first.union(older))] == [1, 1, 0]
    assert {r["customerid"] for r in state.read("customers").collect()} == {"A", "B"}


def test_silver_refresh_skips_a_damaged_file_and_goes_on(spark, folders, scratch):
    damaged = sorted(glob.glob(f"{folders}/bronze_orders.parquet/part-*.parquet"))[0]
    with open(damaged, "r+b") as file:  # deliberately damaged for the test
        file.truncate(100)
    os.remove(os.path.join(os.path.dirname(damaged), f".{os.path.basename(damaged)}.crc"))
    first = rows(jobs.silver_refresh(spark, folders, state_folder=f"{scratch}/silver"))
    assert first
    again = rows(jobs.silver_refresh(spark, folders, state_folder=f"{scratch}/silver"))
    assert again == first


def test_gold_refresh_goes_on_from_its_last_run(spark, sf001, scratch):
    day = dt.date(2026, 4, 20)
    marts = f"{scratch}/marts"
    jobs.gold_refresh(spark, sf001, as_of=day, run_ts=RUN_TS, marts_folder=marts)
    second = jobs.gold_refresh(spark, sf001, as_of=day + dt.timedelta(days=9), run_ts=RUN_TS + dt.timedelta(days=9), marts_folder=marts)
    kept = second.where(F.col("computed_at") == F.lit(RUN_TS.isoformat()).cast("timestamp_ntz"))
    assert kept.where(F.col("order_date") >= F.lit("2026-04-17")).count() > 0


def test_raw_logs_keep_attributes_of_every_table(spark, sf001, scratch):
    changes = read_table(spark, sf001, "change_records", schemas.CHANGE_RECORD)
    jobs.ingest_changes(changes, f"{scratch}/logs", RUN_TS)
    log = spark.read.parquet(f"{scratch}/logs").where("ReturnID is not null")
    assert {"ReturnID", "Amount", "Reason"} <= set(log.columns)
    assert log.where("Amount is not null").count() > 0


def test_a_large_date_is_written_by_many_tasks(spark, scratch):
    from tributary.sources.logs import balanced

    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        table = spark.range(0, 200_000, 1, 16).select("id", F.lit("2026-06-30").alias("day"))
        balanced(table, ["day"]).write.partitionBy("day").parquet(f"{scratch}/out")
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch}/out/day=*/part-*")) > 8


def test_marts_answer_sql(spark, sf001):
    gold_reports.register_marts(spark, sf001)
    assert spark.sql("select count(*) n from key_metrics").first()["n"] == 5
    assert spark.sql("select count(*) n from product_performance").first()["n"] == silver(spark, sf001, "products").count()


def test_strict_dates_and_numbers(spark):
    from tributary.functions.dates import order_date
    from tributary.functions.images import decode_attribute, parse_image
    from pyspark.sql import types as T

    texts = spark.createDataFrame([("2026-04-01 10:00:00",), ("2026-04-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(order_date(F.col("t"))).collect()] == [False, True]
    images = spark.createDataFrame([(f'{{"P": {{"N": "{n}"}}}}',) for n in ("12", "12d", "NaN", "Infinity")], "i string")
    price = decode_attribute(parse_image(F.col("i"), ["P"]), "P", T.DoubleType())
    assert [r[0] for r in images.select(price).collect()] == [12.0, None, None, None]
