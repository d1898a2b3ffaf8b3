"""Every query with a SQL statement of its result matches DuckDB on the
same Parquet tables, at scale 0.01 and on the odd tables (nulls, repeats)."""

from __future__ import annotations

import importlib
import inspect

import pytest

from compare import compare, duckdb_result

MODULES = [
    "tributary.plans.feed_reports",
    "tributary.plans.log_reports",
    "tributary.plans.silver_reports",
    "tributary.plans.gold_reports",
    "tributary.plans.jobs",
    "tributary.plans.sales_reports",
    "tributary.plans.dashboards",
    "tributary.plans.erasure",
    "tributary.streaming.bronze",
    "tributary.streaming.current_state",
    "tributary.streaming.gold",
]
ORDERED = {"sales_report"}


def query_pairs():
    pairs = []
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            function = getattr(module, attr[: -len("_SQL")].lower(), None)
            if function is None or not callable(function):
                continue
            params = list(inspect.signature(function).parameters)
            if params[:2] != ["spark", "tables"]:
                continue
            pairs.append(pytest.param(function, getattr(module, attr), id=function.__name__))
    return pairs


PAIRS = query_pairs()


def test_every_query_module_has_sql_pairs():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_sql_at_sf001(spark, sf001, query, sql):
    problems = compare(query(spark, sf001), duckdb_result(sql, sf001), ordered=query.__name__ in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_sql_on_odd_tables(spark, odd_tables, query, sql):
    problems = compare(query(spark, odd_tables), duckdb_result(sql, odd_tables), ordered=query.__name__ in ORDERED)
    assert not problems, problems


ZONE_SENSITIVE = {
    "feed_lag_by_day", "feed_volume_by_hour", "late_feed_records", "order_fulfilment_times", "incremental_scan",
    "late_changes_outside_window", "key_metrics", "daily_sales_by_region", "bronze_ingest", "cdc_to_gold",
}


@pytest.mark.parametrize("query,sql", [p for p in PAIRS if p.id in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, query, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        problems = compare(query(spark, sf001), duckdb_result(sql, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert not problems, problems
