"""Reporting marts and dashboard reports over the current-state tables.

Each function takes a session and the folder holding the tables; clocks
(``as_of``, ``run_ts``) default to the newest event time of the current
orders (see :mod:`tributary.plans.clock`).  Functions that maintain a mart
write it as a new committed version under the session's work folder and
return the committed table read back.  The ``*_SQL`` constants state the
same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tributary import schemas
from tributary.operators import gold
from tributary.plans.clock import resolve_as_of, resolve_run_ts
from tributary.sources.store import VersionedTable, run_folder
from tributary.sources.tables import daily_sales_history, silver

# Order date of ``yyyy-MM-dd HH:mm:ss`` text in DuckDB SQL; null for other text.
ORDER_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END"
)
# Default clock of reports over the current orders.
ORDERS_CLOCK_SQL = "SELECT max(TRY_CAST(event_timestamp AS TIMESTAMP)) AS run_ts FROM silver_orders"
EXACT_SUM_SQL = "CAST(sum(CAST({c} AS DECIMAL(18, 2))) AS DOUBLE)"


def _orders_clock(spark, tables, as_of, run_ts):
    orders = silver(spark, tables, "orders")
    run_ts = resolve_run_ts(run_ts, orders, "event_timestamp")
    return orders, resolve_as_of(as_of, run_ts), run_ts


def daily_sales_by_region(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | None = None,
    refresh_days: int = gold.REFRESH_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Daily sales per region over the trailing window from ``as_of - refresh_days`` on."""
    orders, as_of, run_ts = _orders_clock(spark, tables, as_of, run_ts)
    return gold.daily_sales(orders, run_ts, gold.refresh_cutoff(as_of, refresh_days))


_DAILY_SALES_ROWS_SQL = f"""
  SELECT {ORDER_DATE_SQL.format(c="orderdate")} AS order_date, customer_region AS region,
         totalamount, customerid
  FROM silver_orders
"""

_DAILY_SALES_AGG_SQL = f"""
  SELECT order_date, region, count(*) AS order_count,
         {EXACT_SUM_SQL.format(c="totalamount")} AS total_revenue,
         {EXACT_SUM_SQL.format(c="totalamount")} / count(*) AS avg_order_value,
         count(DISTINCT customerid) AS unique_customers,
         any_value(p.run_ts) AS computed_at
  FROM o CROSS JOIN p
  WHERE order_date IS NOT NULL AND region IS NOT NULL {{where}}
  GROUP BY order_date, region
"""

DAILY_SALES_BY_REGION_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}),
o AS ({_DAILY_SALES_ROWS_SQL})
{_DAILY_SALES_AGG_SQL.format(where="AND order_date >= CAST(p.run_ts AS DATE) - 3")}
"""


def daily_sales_backfill(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the whole daily mart from all current orders and replace it."""
    orders, _, run_ts = _orders_clock(spark, tables, None, run_ts)
    mart = VersionedTable(spark, run_folder(spark, "daily_sales_backfill"), schemas.DAILY_SALES)
    return mart.commit_and_read(gold.daily_sales(orders, run_ts))


DAILY_SALES_BACKFILL_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}),
o AS ({_DAILY_SALES_ROWS_SQL})
{_DAILY_SALES_AGG_SQL.format(where="")}
"""


def refreshed_daily_mart(
    orders: DataFrame, history: DataFrame, as_of: dt.date, refresh_days: int, run_ts: dt.datetime
) -> DataFrame:
    """The stored mart with its trailing window replaced by fresh aggregates."""
    cutoff = gold.refresh_cutoff(as_of, refresh_days)
    return gold.replace_window(history, gold.daily_sales(orders, run_ts, cutoff), cutoff)


def window_refresh(
    spark: SparkSession,
    tables: str,
    as_of: dt.date | None = None,
    refresh_days: int = gold.REFRESH_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Replace the trailing window of the stored daily mart; older history is kept."""
    orders, as_of, run_ts = _orders_clock(spark, tables, as_of, run_ts)
    refreshed = refreshed_daily_mart(orders, daily_sales_history(spark, tables), as_of, refresh_days, run_ts)
    mart = VersionedTable(spark, run_folder(spark, "window_refresh"), schemas.DAILY_SALES)
    return mart.commit_and_read(refreshed)


WINDOW_REFRESH_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}),
o AS ({_DAILY_SALES_ROWS_SQL}),
fresh AS ({_DAILY_SALES_AGG_SQL.format(where="AND order_date >= CAST(p.run_ts AS DATE) - 3")})
SELECT h.* FROM daily_sales_history h CROSS JOIN p WHERE h.order_date < CAST(p.run_ts AS DATE) - 3
UNION ALL
SELECT * FROM fresh
"""


def gold_backfill_by_day(
    spark: SparkSession,
    tables: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    refresh_days: int = gold.REFRESH_DAYS,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run the trailing-window refresh once per day from ``first`` to ``last``,
    starting from the stored history, committing the mart after each day as
    the scheduled job would.  ``last`` defaults to the clock's date and
    ``first`` to six days before it."""
    orders, last, run_ts = _orders_clock(spark, tables, last, run_ts)
    first = first if first is not None else last - dt.timedelta(days=6)
    mart = VersionedTable(spark, run_folder(spark, "gold_backfill_by_day"), schemas.DAILY_SALES)
    current = daily_sales_history(spark, tables)
    day = first
    while day <= last:
        current = mart.commit_and_read(refreshed_daily_mart(orders, current, day, refresh_days, run_ts))
        day += dt.timedelta(days=1)
    return current


GOLD_BACKFILL_BY_DAY_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}),
o AS ({_DAILY_SALES_ROWS_SQL}),
fresh AS ({_DAILY_SALES_AGG_SQL.format(where="AND order_date >= CAST(p.run_ts AS DATE) - 9")})
SELECT h.* FROM daily_sales_history h CROSS JOIN p WHERE h.order_date < CAST(p.run_ts AS DATE) - 9
UNION ALL
SELECT * FROM fresh
"""


def key_metrics(
    spark: SparkSession, tables: str, as_of: dt.date | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """The five headline figures, replacing the key metrics table."""
    orders, as_of, run_ts = _orders_clock(spark, tables, as_of, run_ts)
    table = VersionedTable(spark, run_folder(spark, "key_metrics"), schemas.KEY_METRICS)
    return table.commit_and_read(gold.key_metrics(orders, as_of, run_ts))


def _metric_sql(name: str, condition: str, count: bool = False) -> str:
    if count:
        value = f"CAST(count(*) FILTER (WHERE {condition}) AS DOUBLE)"
    else:
        value = (
            f"coalesce(CAST(sum(CAST(totalamount AS DECIMAL(18, 2))) FILTER (WHERE {condition}) AS DOUBLE), 0)"
        )
    return f"SELECT '{name}' AS metric_name, {value} AS metric_value, any_value(p.run_ts) AS computed_at FROM o CROSS JOIN p"


KEY_METRICS_SQL = (
    f"WITH p AS ({ORDERS_CLOCK_SQL}),\n"
    f"o AS (SELECT {ORDER_DATE_SQL.format(c='orderdate')} AS d, totalamount FROM silver_orders)\n"
    + "\nUNION ALL\n".join(
        [
            _metric_sql("orders_today", "d = CAST(p.run_ts AS DATE)", count=True),
            _metric_sql("revenue_today", "d = CAST(p.run_ts AS DATE)"),
            _metric_sql("revenue_7d", "d >= CAST(p.run_ts AS DATE) - 7"),
            _metric_sql("revenue_30d", "d >= CAST(p.run_ts AS DATE) - 30"),
            _metric_sql("revenue_90d", "d >= CAST(p.run_ts AS DATE) - 90"),
        ]
    )
)


def product_performance(spark: SparkSession, tables: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Stock snapshot of every current product, replacing the product performance table."""
    products = silver(spark, tables, "products")
    run_ts = resolve_run_ts(run_ts, products, "event_timestamp")
    table = VersionedTable(spark, run_folder(spark, "product_performance"), schemas.PRODUCT_PERFORMANCE)
    return table.commit_and_read(gold.product_snapshot(products, run_ts))


STOCK_STATUS_SQL = "CASE WHEN stocklevel < 10 THEN 'Critical' WHEN stocklevel < 50 THEN 'Low' ELSE 'Good' END"

PRODUCT_PERFORMANCE_SQL = f"""
WITH p AS (SELECT max(TRY_CAST(event_timestamp AS TIMESTAMP)) AS run_ts FROM silver_products)
SELECT productid, name AS product_name, price AS current_price, stocklevel AS current_stock,
       {STOCK_STATUS_SQL} AS stock_status, p.run_ts AS computed_at
FROM silver_products CROSS JOIN p
"""


def stock_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Current products and total stock per stock status band."""
    return gold.stock_status_counts(silver(spark, tables, "products"))


STOCK_STATUS_COUNTS_SQL = f"""
WITH b(stock_status) AS (VALUES ('Critical'), ('Low'), ('Good')),
c AS (
  SELECT {STOCK_STATUS_SQL} AS stock_status, count(*) AS products, sum(stocklevel) AS total_stock
  FROM silver_products GROUP BY 1
)
SELECT b.stock_status, coalesce(c.products, 0) AS products,
       CAST(coalesce(c.total_stock, 0) AS BIGINT) AS total_stock
FROM b LEFT JOIN c USING (stock_status)
"""


def sales_report(spark: SparkSession, tables: str, limit: int = 30) -> DataFrame:
    """Dashboard report: the newest (date, region) rows of the daily mart, in report order."""
    return gold.sales_report(daily_sales_history(spark, tables), limit)


SALES_REPORT_SQL = gold.SALES_REPORT_SQL.format(mart="daily_sales_history", limit=30)


def approx_unique_customers_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct customers per order date and region over all current orders."""
    return gold.approx_unique_customers_daily(silver(spark, tables, "orders"))


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile order value per customer region."""
    return gold.approx_value_quantiles(silver(spark, tables, "orders"), (0.5, 0.95))


def future_dated_orders(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """Current orders dated after ``as_of``."""
    orders = silver(spark, tables, "orders")
    if as_of is None:
        as_of = resolve_as_of(None, resolve_run_ts(None, orders, "event_timestamp"))
    return gold.future_dated(orders, as_of)


FUTURE_DATED_ORDERS_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}),
o AS (SELECT orderid, {ORDER_DATE_SQL.format(c="orderdate")} AS order_date, totalamount FROM silver_orders)
SELECT orderid, order_date, totalamount,
       CAST(date_diff('day', CAST(p.run_ts AS DATE), order_date) AS INTEGER) AS days_ahead
FROM o CROSS JOIN p WHERE order_date > CAST(p.run_ts AS DATE)
"""


def register_marts(spark: SparkSession, tables: str) -> list[str]:
    """Register the product and key metrics marts as temporary views, so that
    dashboards query them with SQL like the stored tables."""
    marts = {"product_performance": product_performance, "key_metrics": key_metrics}
    for name, mart in marts.items():
        mart(spark, tables).createOrReplaceTempView(name)
    return list(marts)


# Dashboard panels over the daily mart registered as a view named {mart}.
DASHBOARD_PANELS = {
    "region_totals": """
        SELECT region,
               count(*) AS days,
               CAST(sum(order_count) AS BIGINT) AS orders,
               CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
               CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) / sum(order_count) AS avg_order_value,
               max(order_date) AS last_day
        FROM {mart}
        GROUP BY region
    """,
    "monthly_revenue": """
        SELECT date_trunc('month', order_date) AS month,
               CAST(sum(order_count) AS BIGINT) AS orders,
               CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
        FROM {mart}
        GROUP BY date_trunc('month', order_date)
    """,
}


def dashboard_queries(spark: SparkSession, tables: str, panel: str = "region_totals") -> DataFrame:
    """One dashboard panel, as SQL over the daily mart registered as a view."""
    daily_sales_history(spark, tables).createOrReplaceTempView("daily_sales_by_region")
    return spark.sql(DASHBOARD_PANELS[panel].format(mart="daily_sales_by_region"))


def customer_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    return gold.customer_retention(silver(spark, tables, "orders"))


CUSTOMER_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT customerid, CAST(date_trunc('month', {ORDER_DATE_SQL.format(c="orderdate")}) AS DATE) AS month
  FROM silver_orders WHERE customerid <> '' AND {ORDER_DATE_SQL.format(c="orderdate")} IS NOT NULL
), c AS (
  SELECT customerid, min(month) AS cohort FROM m GROUP BY customerid
), s AS (
  SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS customers,
       cohort_size, count(*) / cohort_size AS retention
FROM m JOIN c USING (customerid) JOIN s USING (cohort)
GROUP BY cohort, month, cohort_size
"""
