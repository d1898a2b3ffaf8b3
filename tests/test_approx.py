"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import pandas as pd

from compare import duckdb_result
from tributary.plans import feed_reports, gold_reports


def rank_within(values: list[float], estimate: float, q: float, tolerance: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    low = sum(1 for v in ordered if v < estimate)
    high = sum(1 for v in ordered if v <= estimate)
    target = q * n
    return low - tolerance * n - 1 <= target <= high + tolerance * n + 1


def test_order_value_quantiles(spark, sf001):
    exact = duckdb_result("SELECT customer_region AS region, totalamount FROM silver_orders", sf001)
    got = gold_reports.approx_order_value_quantiles(spark, sf001).collect()
    for row in got:
        group = exact[exact["region"].isna()] if row["region"] is None else exact[exact["region"] == row["region"]]
        values = group["totalamount"].tolist()
        assert row["orders"] == len(values)
        assert rank_within(values, row["p50"], 0.5, 0.01)
        assert rank_within(values, row["p95"], 0.95, 0.01)


def test_feed_lag_quantiles(spark, sf001):
    exact = duckdb_result(
        f"SELECT DISTINCT ON (seq) {feed_reports.TABLE_NAME_SQL} AS table_name, "
        "(epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS lag FROM change_records",
        sf001,
    )
    for row in feed_reports.approx_feed_lag_quantiles(spark, sf001).collect():
        values = exact[exact["table_name"] == row["table_name"]]["lag"].tolist()
        assert row["records"] == len(values)
        assert rank_within(values, row["p50_lag_s"], 0.5, 0.01)
        assert rank_within(values, row["p99_lag_s"], 0.99, 0.01)


def test_unique_customers_estimate(spark, sf001):
    sql = (
        "SELECT CAST(try_strptime(orderdate, '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date, customer_region AS region, "
        "count(*) AS n, count(DISTINCT customerid) AS exact FROM silver_orders "
        "WHERE try_strptime(orderdate, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND customer_region IS NOT NULL GROUP BY ALL"
    )
    exact = duckdb_result(sql, sf001)
    got = gold_reports.approx_unique_customers_daily(spark, sf001).toPandas()
    got["order_date"] = pd.to_datetime(got["order_date"])
    exact["order_date"] = pd.to_datetime(exact["order_date"])
    merged = pd.merge(got, exact, on=["order_date", "region"], how="outer")
    assert not merged.isna().any().any()
    for _, r in merged.iterrows():
        assert r["order_count"] == r["n"]
        assert r["approx_unique_customers"] <= r["order_count"]
        limit = 2 if r["exact"] < 40 else 0.05 * r["exact"]
        assert abs(r["approx_unique_customers"] - r["exact"]) <= limit


def test_dashboard_region_totals_match_brute_force(spark, sf001):
    from decimal import Decimal

    history = pd.read_parquet(f"{sf001}/daily_sales_history.parquet")
    got = {r["region"]: r for r in gold_reports.dashboard_queries(spark, sf001, "region_totals").collect()}
    assert set(got) == set(history["region"])
    for region, group in history.groupby("region"):
        row = got[region]
        revenue = float(sum(Decimal(str(v)).quantize(Decimal("0.01")) for v in group["total_revenue"]))
        assert row["days"] == len(group)
        assert row["orders"] == int(group["order_count"].sum())
        assert abs(row["revenue"] - revenue) < 1e-6
        assert row["last_day"] == max(group["order_date"])
