"""Physical plans: filters reach the scan, partitions are pruned, hot keys are
combined map-side, no Python runs per row, and the headline figures scan
their table once."""

from __future__ import annotations

import contextlib
import io
import re

from tributary.plans import feed_reports, gold_reports, log_reports, silver_reports


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_key_metrics_scan_orders_once(spark, sf001):
    from tributary.operators import gold
    from tributary.sources.tables import silver
    import datetime as dt

    text = plan(gold.key_metrics(silver(spark, sf001, "orders"), dt.date(2026, 4, 30), dt.datetime(2026, 4, 30)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_trailing_window_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan(gold_reports.daily_sales_by_region(spark, sf001))
    assert "PushedFilters: [IsNotNull(orderdate), GreaterThanOrEqual(orderdate," in text


def test_date_scan_prunes_partitions(spark, sf001):
    text = plan(log_reports.bronze_date_scan(spark, sf001))
    assert "PartitionFilters: [" in text and "year" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    text = plan(silver_reports.latest_per_key(spark, sf001), mode="simple")
    assert text.index("Exchange hashpartitioning(OrderID") < text.index("partial_max_by")


def test_top_keys_limit_before_the_shuffle(spark, sf001):
    text = plan(feed_reports.busiest_keys(spark, sf001))
    assert "WindowGroupLimit" in text


def test_no_python_in_query_plans(spark, sf001):
    for df in [
        feed_reports.decode_order_images(spark, sf001),
        feed_reports.feed_quarantine(spark, sf001),
        silver_reports.conform_orders(spark, sf001),
        gold_reports.daily_sales_by_region(spark, sf001),
        log_reports.stock_change_log(spark, sf001),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(gold_reports.daily_sales_by_region(spark, sf001))
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "event_timestamp" not in schema and "customer_name" not in schema


def _exchanges(text: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", text))


def test_staged_upsert_and_ordered_merge_do_not_shuffle_the_table(spark, sf001, scratch):
    import datetime as dt

    from tributary.operators import silver as ops
    from tributary.sources.store import staged
    from tributary.sources.tables import bronze_log, silver

    run_ts = dt.datetime(2026, 5, 1)
    target = silver(spark, sf001, "orders")
    batch = ops.order_batch(bronze_log(spark, sf001, "orders"), silver(spark, sf001, "customers"), run_ts)
    upserted = ops.upsert(target, staged(batch, f"{scratch}/batch"), "orderid")
    text = plan(upserted, mode="simple")
    assert _exchanges(text) == 0 and "BroadcastHashJoin" in text and "LeftAnti" in text

    ordered = ops.order_batch(bronze_log(spark, sf001, "orders"), silver(spark, sf001, "customers"), run_ts, keep_order=True)
    merged = ops.merge_latest(target, ordered, "orderid", stage_dir=f"{scratch}/merge")
    assert _exchanges(plan(merged, mode="simple")) == 0


def test_key_metrics_push_the_longest_window_into_the_scan(spark, sf001):
    import datetime as dt

    from tributary.operators import gold
    from tributary.sources.tables import silver

    text = plan(gold.key_metrics(silver(spark, sf001, "orders"), dt.date(2026, 4, 30), dt.datetime(2026, 4, 30)))
    assert "GreaterThanOrEqual(orderdate,2026-01-30)" in text
