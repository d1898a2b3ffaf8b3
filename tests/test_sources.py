"""Sources and sinks: envelope feeds, staged SQL merges, registered views,
versioned tables, first-run lookback and interval-triggered streams."""

from __future__ import annotations

import datetime as dt
import json
import os

from fixtures import EDGE_CUSTOMERS, EDGE_ORDERS, feed
from tributary import schemas
from tributary.operators import feed as feed_ops
from tributary.operators import silver
from tributary.plans.jobs import CurrentState, ingest_changes, refresh_silver
from tributary.sources import logs as logstore
from tributary.sources.feed import read_envelopes
from tributary.sources.store import VersionedTable
from tributary.sources.tables import register_views

RUN_TS = dt.datetime(2024, 3, 10, 12, 0, 0)


def test_envelope_batches_flatten_to_change_records(spark, scratch):
    # A made-up delivery batch with nested images, as a stream function receives it.
    batch = {
        "Records": [
            {
                "seq": 1,
                "eventID": "e1",
                "eventName": "INSERT",
                "eventSourceARN": "arn:test:table/shop-orders/stream/1",
                "dynamodb": {
                    "ApproximateCreationDateTime": 1710064800,
                    "Keys": {"OrderID": {"S": "O1"}},
                    "NewImage": {"OrderID": {"S": "O1"}, "TotalAmount": {"N": "100"},
                                 "ProductIDs": {"L": [{"S": "P1"}, {"S": "P2"}]}},
                },
            },
            {
                "seq": 2,
                "eventID": "e2",
                "eventName": "REMOVE",
                "eventSourceARN": "arn:test:table/shop-orders/stream/1",
                "dynamodb": {"Keys": {"OrderID": {"S": "O1"}}},
            },
        ]
    }
    os.makedirs(f"{scratch}/env")
    with open(f"{scratch}/env/batch.json", "w") as handle:
        handle.write(json.dumps(batch) + "\n")
    records = read_envelopes(spark, f"{scratch}/env")
    assert records.columns == schemas.CHANGE_RECORD.names
    kept = feed_ops.filter_changes(records)
    decoded = feed_ops.decode_entity_images(kept, "orders").first()
    assert decoded["OrderID"] == "O1" and decoded["TotalAmount"] == 100.0
    assert decoded["ProductIDs"] == ["P1", "P2"]
    assert records.where("seq = 1").first()["created_at"] == dt.datetime(2024, 3, 10, 10, 0, 0)


def test_sql_merge_equals_dataframe_merge(spark):
    target = spark.createDataFrame([("K1", 1.0), ("K2", 2.0), (None, 3.0)], "k string, v double")
    batch = spark.createDataFrame([("K2", 20.0), ("K3", 30.0)], "k string, v double")
    as_sql = sorted(map(tuple, silver.upsert_sql(target, batch, "k").collect()), key=str)
    as_frames = sorted(map(tuple, silver.upsert(target, batch, "k").collect()), key=str)
    assert as_sql == as_frames == sorted([("K1", 1.0), ("K2", 20.0), ("K3", 30.0), (None, 3.0)], key=str)
    assert not spark.catalog.tableExists("merge_staged")


def test_registered_views_answer_sql(spark, sf001):
    names = register_views(spark, sf001)
    assert "silver_orders" in names
    count = spark.sql("SELECT count(*) AS n FROM silver_orders").first()["n"]
    assert count == spark.read.parquet(f"{sf001}/silver_orders.parquet").count()


def test_versioned_table_hides_uncommitted_versions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", schemas.SILVER_CUSTOMERS)
    assert table.read().count() == 0
    table.commit(spark.createDataFrame([("C1", "a", "r", "t", "t")], schemas.SILVER_CUSTOMERS))
    os.makedirs(f"{scratch}/t/version-000002")  # an interrupted write: no _SUCCESS
    assert table.versions() == [1]
    assert table.read().count() == 1
    path = table.commit(spark.createDataFrame([], schemas.SILVER_CUSTOMERS))
    assert path.endswith("version-000003")
    assert table.read().count() == 0


def test_first_run_lookback_skips_older_files(spark, scratch):
    logs = f"{scratch}/bronze"
    ingest_changes(feed(spark, EDGE_ORDERS), logs, RUN_TS)
    customers = spark.createDataFrame(EDGE_CUSTOMERS, schemas.SILVER_CUSTOMERS)
    state = CurrentState(f"{scratch}/silver", spark, {
        "customers": customers, "orders": spark.createDataFrame([], schemas.SILVER_ORDERS),
    })
    far_future = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(days=400)
    counts = refresh_silver(
        state, {"orders": logstore.read_entity_logs(spark, logs, "orders")}, far_future,
        first_run_lookback=dt.timedelta(hours=24),
    )
    assert counts["orders"]["rows_read"] == 0


def test_log_reads_skip_files_modified_before_the_cursor(spark, scratch):
    logs = f"{scratch}/bronze"
    ingest_changes(feed(spark, EDGE_ORDERS[:5]), logs, RUN_TS)
    old_files = [os.path.join(root, name) for root, _, names in os.walk(logs) for name in names if name.endswith(".parquet")]
    old_time = dt.datetime(2024, 1, 1).replace(tzinfo=dt.timezone.utc).timestamp()
    for path in old_files:
        os.utime(path, (old_time, old_time))
    ingest_changes(feed(spark, EDGE_ORDERS[5:]), logs, RUN_TS + dt.timedelta(days=1))
    cursor = dt.datetime(2024, 6, 1)
    rows = logstore.read_entity_logs(spark, logs, "orders", since=cursor)
    assert sorted(r["_seq"] for r in rows.collect()) == list(range(6, 12))
    everything = logstore.read_entity_logs(spark, logs, "orders")
    assert everything.count() == 11
    modified = {r["_file_modified"] for r in everything.where("_seq <= 5").collect()}
    assert modified == {dt.datetime(2024, 1, 1)}
