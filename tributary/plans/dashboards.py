"""Dashboards that read the refreshed marts through SQL, and nothing else."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.operators import gold
from tributary.plans.clock import newest, resolve_as_of
from tributary.plans.gold_reports import EXACT_SUM_SQL, KEY_METRICS_SQL, ORDER_DATE_SQL, ORDERS_CLOCK_SQL
from tributary.plans.jobs import refresh_gold
from tributary.sources.store import VersionedTable, run_folder
from tributary.sources.tables import daily_sales_history, silver

MARTS = {
    "daily_sales_by_region": schemas.DAILY_SALES,
    "product_performance": schemas.PRODUCT_PERFORMANCE,
    "key_metrics": schemas.KEY_METRICS,
}

#: One row for each figure of the dashboard.
DASHBOARD = """
SELECT 'metrics' AS panel, metric_name AS label, metric_value AS value FROM key_metrics
UNION ALL
SELECT 'stock', stock_status, CAST(SUM(CAST(current_price AS DECIMAL(18, 2)) * coalesce(current_stock, 0)) AS DOUBLE)
FROM product_performance GROUP BY stock_status
UNION ALL
SELECT 'sales', region, CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE)
FROM daily_sales_by_region WHERE region IS NOT NULL GROUP BY region
"""


def register_refreshed(spark: SparkSession, marts_folder: str) -> list[str]:
    """Make the newest version of each mart under ``marts_folder`` readable by its name in SQL."""
    for name, schema in MARTS.items():
        VersionedTable(spark, f"{marts_folder}/{name}", schema).read().createOrReplaceTempView(name)
    return list(MARTS)


def dashboard_all_marts(spark: SparkSession, tables: str, as_of: dt.date | None = None, marts_folder: str | None = None) -> DataFrame:
    """Refresh all three marts together and fill one dashboard from them: headline figures, stock value and revenue per region."""
    orders = silver(spark, tables, "orders")
    run_ts = newest(orders, F.col("event_timestamp").try_cast("timestamp_ntz")) or dt.datetime(1970, 1, 1)
    root = marts_folder or run_folder(spark, "marts")
    history = VersionedTable(spark, f"{root}/daily_sales_by_region", schemas.DAILY_SALES).read(daily_sales_history(spark, tables))
    refresh_gold(spark, orders, silver(spark, tables, "products"), history, root, resolve_as_of(as_of, run_ts), run_ts)
    register_refreshed(spark, root)
    return spark.sql(DASHBOARD)


DASHBOARD_ALL_MARTS_SQL = f"""
WITH p AS ({ORDERS_CLOCK_SQL}), c AS (SELECT CAST(run_ts AS DATE) - 3 AS cutoff FROM p),
s AS (
  SELECT region, total_revenue AS amount FROM daily_sales_history, c WHERE order_date < cutoff
  UNION ALL
  SELECT customer_region, totalamount FROM silver_orders, c WHERE {ORDER_DATE_SQL.format(c="orderdate")} >= cutoff
)
SELECT 'metrics' AS panel, metric_name AS label, metric_value AS value FROM ({KEY_METRICS_SQL})
UNION ALL
SELECT 'stock', CASE WHEN stocklevel < 10 THEN 'Critical' WHEN stocklevel < 50 THEN 'Low' ELSE 'Good' END,
       CAST(sum(CAST(price AS DECIMAL(18, 2)) * coalesce(stocklevel, 0)) AS DOUBLE) FROM silver_products GROUP BY 2
UNION ALL
SELECT 'sales', region, {EXACT_SUM_SQL.format(c="amount")} FROM s WHERE region IS NOT NULL GROUP BY region
"""


def customer_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers over trailing 7, 30 and 90 days, per region and overall, from a stored mart of daily sketches."""
    mart = VersionedTable(spark, f"{run_folder(spark, 'reach')}/daily_customers")
    return gold.customer_reach(mart.commit_and_read(gold.daily_customers(silver(spark, tables, "orders"))))
