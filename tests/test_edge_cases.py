"""End-to-end and single-operator edge cases on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fixtures import EDGE_CUSTOMERS, EDGE_ORDERS, arn, change, feed, image
from tributary import schemas
from tributary.operators import feed as feed_ops
from tributary.operators import gold, silver
from tributary.plans.jobs import CurrentState, ingest_changes, refresh_silver
from tributary.sources import logs as logstore

AS_OF = dt.date(2024, 3, 10)
RUN_TS = dt.datetime(2024, 3, 10, 12, 0, 0)


def edge_silver(spark, scratch):
    changes = feed(spark, EDGE_ORDERS)
    logs = f"{scratch}/bronze"
    written = ingest_changes(changes, logs, RUN_TS)
    customers = spark.createDataFrame(EDGE_CUSTOMERS, schemas.SILVER_CUSTOMERS)
    state = CurrentState(f"{scratch}/silver", spark, {
        "customers": customers,
        "orders": spark.createDataFrame([], schemas.SILVER_ORDERS),
    })
    counts = refresh_silver(state, {"orders": logstore.read_entity_logs(spark, logs, "orders")}, RUN_TS)
    return written, counts, state


def test_edge_feed_through_all_layers(spark, scratch):
    written, counts, state = edge_silver(spark, scratch)
    assert written == 11
    orders = state.read("orders")
    assert orders.count() == 10
    assert counts["orders"]["rows_read"] == 11
    o1 = orders.where("orderid = 'O1'").first()
    assert o1["totalamount"] == 120.0
    mart = gold.daily_sales(orders, RUN_TS, gold.refresh_cutoff(AS_OF, 3))
    got = sorted(
        (r["order_date"].isoformat(), r["region"], r["order_count"], r["total_revenue"], r["avg_order_value"], r["unique_customers"])
        for r in mart.collect()
    )
    assert got == [
        ("2024-03-07", "West", 1, 50.0, 50.0, 1),
        ("2024-03-09", "", 2, 15.0, 7.5, 2),
        ("2024-03-10", "East", 2, 150.0, 75.0, 1),
        ("2024-03-11", "East", 1, 8.0, 8.0, 1),
    ]
    metrics = {r["metric_name"]: r["metric_value"] for r in gold.key_metrics(orders, AS_OF, RUN_TS).collect()}
    assert metrics == {
        "orders_today": 2.0,
        "revenue_today": 150.0,
        "revenue_7d": 293.0,
        "revenue_30d": 493.0,
        "revenue_90d": 893.0,
    }


def test_second_run_without_new_files_changes_nothing(spark, scratch):
    _, _, state = edge_silver(spark, scratch)
    before = sorted(map(tuple, state.read("orders").collect()))
    versions = state.table("orders").versions()
    logs = {"orders": logstore.read_entity_logs(spark, f"{scratch}/bronze", "orders")}
    counts = refresh_silver(state, logs, RUN_TS + dt.timedelta(hours=1))
    assert counts["orders"]["rows_read"] == 0
    assert state.table("orders").versions() == versions
    assert sorted(map(tuple, state.read("orders").collect())) == before


def test_stock_bands(spark):
    rows = [("P1", 9), ("P2", 10), ("P3", 49), ("P4", 50), ("P5", None)]
    products = spark.createDataFrame(
        [(p, "n", 1.0, s, "t", "t") for p, s in rows], schemas.SILVER_PRODUCTS
    )
    bands = {r["productid"]: r["stock_status"] for r in gold.product_snapshot(products, RUN_TS).collect()}
    assert bands == {"P1": "Critical", "P2": "Low", "P3": "Low", "P4": "Good", "P5": "Good"}
    counts = {r["stock_status"]: (r["products"], r["total_stock"]) for r in gold.stock_status_counts(products).collect()}
    assert counts == {"Critical": (1, 9), "Low": (2, 59), "Good": (2, 50)}


def test_stock_decoding_and_defaults(spark):
    images = [
        json.dumps({"ProductID": {"S": "P1"}, "StockLevel": {"N": "9.9"}}),
        json.dumps({"ProductID": {"S": "P2"}}),
        json.dumps({"ProductID": {"S": "P3"}, "StockLevel": {"NULL": True}}),
    ]
    rows = [change(i + 1, "INSERT", "shop-products", "ProductID", f"P{i + 1}", img) for i, img in enumerate(images)]
    bronze = feed_ops.to_bronze(feed(spark, rows), RUN_TS, schemas.PRODUCT_ATTRIBUTES)
    conformed = silver.conform_products(bronze.withColumn("_file", F.lit("f")), RUN_TS)
    stock = {r["productid"]: r["stocklevel"] for r in conformed.collect()}
    assert stock == {"P1": 9, "P2": 0, "P3": 0}
    assert {r["ProductID"]: r["StockLevel"] for r in bronze.collect()} == {"P1": 9.9, "P2": None, "P3": None}


def test_list_and_undecoded_tags(spark):
    body = json.dumps(
        {
            "OrderID": {"S": "O1"},
            "ProductIDs": {"L": [{"S": "p"}, {"N": "2"}]},
            "ShippingAddress": {"M": {"street": {"S": "x"}}},
            "Status": {"SS": ["a", "b"]},
        }
    )
    rows = [change(1, "INSERT", "shop-orders", "OrderID", "O1", body)]
    decoded = feed_ops.decode_entity_images(feed(spark, rows), "orders").first()
    assert decoded["ProductIDs"] == ["p", "2"]
    assert decoded["ShippingAddress"] is None
    assert decoded["Status"] is None


def test_routing(spark):
    rows = [
        change(1, "INSERT", "Orders-Products", "OrderID", "O1", image(OrderID="O1")),
        change(2, "INSERT", "returns", "ReturnID", "R1", image(ReturnID="R1")),
        change(3, "INSERT", "shop-CUSTOMERS", "CustomerID", "C1", image(CustomerID="C1")),
    ]
    routed = {r["seq"]: r["entity"] for r in feed_ops.with_routing(feed(spark, rows)).collect()}
    assert routed == {1: "orders", 2: None, 3: "customers"}
    summary = {r["entity"]: (r["records"], r["tables"]) for r in feed_ops.route_summary(feed(spark, rows)).collect()}
    assert summary == {
        "orders": (1, ["Orders-Products"]),
        "products": (0, []),
        "customers": (1, ["shop-CUSTOMERS"]),
    }


def test_null_region_counts_in_metrics_not_mart(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", "2024-03-10 10:00:00", 40.0, "n", None, "t", "t")], schemas.SILVER_ORDERS
    )
    assert gold.daily_sales(orders, RUN_TS, gold.refresh_cutoff(AS_OF, 3)).count() == 0
    metrics = {r["metric_name"]: r["metric_value"] for r in gold.key_metrics(orders, AS_OF, RUN_TS).collect()}
    assert metrics["revenue_today"] == 40.0


def test_no_orders(spark):
    empty = spark.createDataFrame([], schemas.SILVER_ORDERS)
    assert gold.daily_sales(empty, RUN_TS, gold.refresh_cutoff(AS_OF, 3)).count() == 0
    metrics = gold.key_metrics(empty, AS_OF, RUN_TS).collect()
    assert sorted(r["metric_name"] for r in metrics) == sorted(
        ["orders_today", "revenue_today", "revenue_7d", "revenue_30d", "revenue_90d"]
    )
    assert all(r["metric_value"] == 0.0 for r in metrics)


def test_window_replace_keeps_older_history_and_drops_stale_days(spark):
    stale = [
        (dt.date(2024, 3, 6), "East", 1, 5.0, 5.0, 1, dt.datetime(2024, 3, 7)),
        (dt.date(2024, 3, 8), "East", 1, 6.0, 6.0, 1, dt.datetime(2024, 3, 9)),
    ]
    history = spark.createDataFrame(stale, schemas.DAILY_SALES)
    fresh = spark.createDataFrame([], schemas.DAILY_SALES)
    kept = gold.replace_window(history, fresh, gold.refresh_cutoff(AS_OF, 3)).collect()
    assert [(r["order_date"], r["total_revenue"]) for r in kept] == [(dt.date(2024, 3, 6), 5.0)]


def test_malformed_order_dates_have_no_date(spark):
    texts = ["2024-03-10 09:00:00", "2024-03-10", "10-03-2024 09:00:00", "2024-03-10T09:00:00", "", None, "2024-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "orderdate string")
    from tributary.functions.dates import order_date

    dates = [r[0] for r in df.select(order_date(F.col("orderdate"))).collect()]
    assert dates == [dt.date(2024, 3, 10), None, None, None, None, None, None]


def test_table_name_extraction(spark):
    rows = [(1, arn("shop-orders")), (2, "no-slash-here"), (3, "a/Mixed Case Table")]
    df = spark.createDataFrame(rows, "seq long, source_arn string")
    from tributary.functions.naming import table_name

    names = {r["seq"]: r["t"] for r in df.select("seq", table_name("source_arn").alias("t")).collect()}
    assert names == {1: "shop-orders", 2: None, 3: "Mixed Case Table"}


def test_metadata_columns_win_over_payload_attributes(spark):
    body = json.dumps({"OrderID": {"S": "O1"}, "_seq": {"N": "999"}, "year": {"S": "1999"}})
    rows = [change(7, "INSERT", "shop-orders", "OrderID", "O1", body)]
    attributes = dict(schemas.ORDER_ATTRIBUTES, _seq=schemas.L, year=schemas.S)
    bronze = feed_ops.to_bronze(feed(spark, rows), RUN_TS, attributes).first()
    assert bronze["_seq"] == 7 and bronze["year"] == "2024"


def test_replay_result_does_not_depend_on_batch_count(spark, sf001):
    from tributary.plans.silver_reports import silver_replay_in_batches

    results = [
        sorted(map(tuple, silver_replay_in_batches(spark, sf001, k=k).collect()), key=str) for k in (1, 3, 7)
    ]
    assert results[0] == results[1] == results[2]


def test_upsert_twice_gives_the_same_table(spark, sf001):
    from tributary.sources.tables import bronze_log, silver as silver_table

    log = bronze_log(spark, sf001, "orders")
    batch = silver.order_batch(log, silver_table(spark, sf001, "customers"), RUN_TS)
    once = silver.upsert(silver_table(spark, sf001, "orders"), batch, "orderid")
    twice = silver.upsert(once, batch, "orderid")
    assert once.count() == twice.count() == once.select("orderid").distinct().count()
    assert once.exceptAll(twice).count() == 0


def test_removed_orders_stay_and_are_listed(spark, scratch):
    _, _, state = edge_silver(spark, scratch)
    from tributary.operators.audits import removed_still_present

    present = removed_still_present(feed(spark, EDGE_ORDERS), state.read("orders")).collect()
    assert [(r["orderid"], r["removed_seq"], r["totalamount"]) for r in present] == [("O2", 12, 30.0)]


def test_a_replayed_older_batch_wins_in_a_plain_upsert(spark):
    target = spark.createDataFrame([("K1", "new")], "k string, v string")
    replayed = spark.createDataFrame([("K1", "old")], "k string, v string")
    assert silver.upsert(target, replayed, "k").collect()[0]["v"] == "old"


def test_tolerant_read_skips_a_damaged_file(spark, scratch):
    from tributary.plans.log_reports import read_tolerant

    good = spark.createDataFrame([(1, "a"), (2, "b")], "_seq long, OrderID string")
    good.coalesce(1).write.parquet(f"{scratch}/log/part=1")
    good.coalesce(1).write.parquet(f"{scratch}/log/part=2")
    damaged = [p for p in os.listdir(f"{scratch}/log/part=2") if p.endswith(".parquet")][0]
    with open(f"{scratch}/log/part=2/{damaged}", "wb") as handle:
        handle.write(b"made up for the test: not a parquet file")
    rows, skipped = read_tolerant(spark, f"{scratch}/log", good.schema)
    assert sorted(r["_seq"] for r in rows.collect()) == [1, 2]
    assert [r["_source_file"].endswith(damaged) for r in skipped.collect()] == [True]


def test_naming_skipped_files_does_not_read_the_log_again(spark, scratch):
    from tributary.plans.log_reports import read_tolerant

    good = spark.createDataFrame([(1, "a")], "_seq long, OrderID string")
    good.coalesce(1).write.parquet(f"{scratch}/log/part=1")
    with open(f"{scratch}/log/part=1/damaged.parquet", "wb") as handle:
        handle.write(b"made up for the test: not a parquet file")
    _, skipped = read_tolerant(spark, f"{scratch}/log", good.schema)
    assert [os.path.basename(r["_source_file"]) for r in skipped.collect()] == ["damaged.parquet"]
    assert not [file for file in skipped.inputFiles() if f"{scratch}/log/" in file]


def test_gold_refresh_publishes_nothing_when_one_mart_fails(spark, scratch):
    from tributary.plans.jobs import refresh_gold
    from tributary.sources.store import VersionedTable

    _, _, state = edge_silver(spark, scratch)
    broken_products = spark.createDataFrame(
        [("P1", "n", 1.0, 5, "t", "t")], schemas.SILVER_PRODUCTS
    ).withColumn("stocklevel", F.raise_error(F.lit("made up failure for the test")).cast("int"))
    history = spark.createDataFrame([], schemas.DAILY_SALES)
    try:
        refresh_gold(spark, state.read("orders"), broken_products, history, f"{scratch}/gold", AS_OF, RUN_TS)
        raise AssertionError("the refresh should have failed")
    except Exception as error:
        assert "made up failure" in str(error)
    for name in ("daily_sales_by_region", "product_performance", "key_metrics"):
        assert VersionedTable(spark, f"{scratch}/gold/{name}").versions() == []


def test_empty_batch_writes_no_log_files(spark, scratch):
    written = ingest_changes(feed(spark, []), f"{scratch}/bronze", RUN_TS)
    assert written == 0
    files = [name for _, _, names in os.walk(f"{scratch}/bronze") for name in names if name.endswith(".parquet")]
    assert files == []


def test_aware_run_times_are_stamped_in_utc(spark):
    from tributary.functions.dates import iso_text, ts_literal

    aware = dt.datetime(2024, 3, 10, 14, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert spark.range(1).select(iso_text(ts_literal(aware))).first()[0] == "2024-03-10T12:00:00.000000"


def test_second_incremental_scan_with_the_new_cursor_reads_nothing(spark, sf001):
    from tributary.plans.log_reports import incremental_scan, next_cursor

    first = incremental_scan(spark, sf001, since=dt.datetime(2000, 1, 1))
    assert first.count() > 0
    assert all(r["_file"].endswith(".parquet") for r in first.collect())
    cursor = next_cursor(first, None)
    assert incremental_scan(spark, sf001, since=cursor).count() == 0


def test_feed_validation_splits_every_record(spark, sf001):
    from tributary.sources.tables import change_records

    reasons, good = feed_ops.split_quarantine(change_records(spark, sf001))
    bad_seqs = {r["seq"] for r in reasons.select("seq").distinct().collect()}
    good_seqs = {r["seq"] for r in good.select("seq").distinct().collect()}
    all_seqs = {r["seq"] for r in change_records(spark, sf001).select("seq").distinct().collect()}
    assert bad_seqs.isdisjoint(good_seqs) and bad_seqs | good_seqs == all_seqs


def test_an_intact_empty_file_is_not_named_as_skipped(spark, scratch):
    from tributary.plans.log_reports import read_tolerant

    schema = "_seq long, OrderID string"
    spark.createDataFrame([(1, "a")], schema).coalesce(1).write.parquet(f"{scratch}/log/part=1")
    spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{scratch}/log/part=2")
    rows, skipped = read_tolerant(spark, f"{scratch}/log", spark.createDataFrame([], schema).schema)
    assert [r["_seq"] for r in rows.collect()] == [1]
    assert skipped.count() == 0
