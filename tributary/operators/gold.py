"""Reporting (gold) operators over the current-state tables.

* daily sales by order date and region, over a trailing window or everything;
* trailing-window replacement of a stored daily mart;
* five headline figures in one scan (one conditional aggregate, then unpivot);
* the product stock snapshot and its band counts;
* the dashboard report and approximate statistics for very large histories.

Order dates are parsed from ``yyyy-MM-dd HH:mm:ss`` text; other text has no
date.  A trailing-window filter is also applied as a text bound on the raw
column, which is valid for that fixed-width format and lets the Parquet scan
skip row groups before any parsing happens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.dates import date_literal, day_text_bound, order_date, ts_literal
from tributary.functions.money import exact_sum, exact_sum_or_zero
from tributary.functions.stock import STOCK_BANDS, stock_status
from tributary.sources.store import literal_rows

REFRESH_DAYS = 3
METRIC_WINDOWS = (7, 30, 90)


def dated_orders(orders: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Orders with a parsed ``order_date``, optionally from ``since`` on (no upper bound)."""
    rows = orders
    if since is not None:
        rows = rows.where(F.col("orderdate") >= day_text_bound(since))
    rows = rows.withColumn("order_date", order_date(F.col("orderdate"))).where(
        F.col("order_date").isNotNull()
    )
    if since is not None:
        rows = rows.where(F.col("order_date") >= date_literal(since))
    return rows


def daily_sales(orders: DataFrame, run_ts: dt.datetime, since: dt.date | None = None) -> DataFrame:
    """One row per (order date, region) with count, exact revenue, mean and
    distinct customers.  Orders without a date or with a null region are left
    out; ``''`` is a region of its own and regions compare exactly."""
    rows = dated_orders(orders, since).where(F.col("customer_region").isNotNull())
    return aggregate_daily(rows.withColumnRenamed("customer_region", "region"), run_ts)


def aggregate_daily(rows: DataFrame, run_ts: dt.datetime, amount: str = "totalamount") -> DataFrame:
    """Daily mart rows from rows with ``order_date``, ``region``, an amount and
    ``customerid``: count, exact revenue, mean and distinct customers.

    The distinct count is planned as a second aggregation level keyed on
    (date, region, customer), so a customer with very many orders is
    collapsed map-side before any shuffle.
    """
    grouped = rows.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact_sum(F.col(amount)).alias("total_revenue"),
        F.count_distinct("customerid").alias("unique_customers"),
    )
    return grouped.select(
        "order_date",
        "region",
        "order_count",
        "total_revenue",
        (F.col("total_revenue") / F.col("order_count")).alias("avg_order_value"),
        "unique_customers",
        ts_literal(run_ts).alias("computed_at"),
    )


def refresh_cutoff(as_of: dt.date, refresh_days: int = REFRESH_DAYS) -> dt.date:
    """First order date a refresh recomputes: ``refresh_days`` before ``as_of``."""
    return as_of - dt.timedelta(days=refresh_days)


def replace_window(history: DataFrame, fresh: DataFrame, cutoff: dt.date) -> DataFrame:
    """Stored mart rows before ``cutoff``, unchanged, plus ``fresh`` rows.

    Stored rows from the cutoff on are all dropped, also those of days or
    regions that no fresh row replaces.
    """
    kept = history.where(F.col("order_date") < date_literal(cutoff))
    return kept.unionByName(fresh.select(*history.columns))


def key_metrics(
    orders: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    windows: tuple[int, ...] = METRIC_WINDOWS,
    amount: str = "totalamount",
    date_text: str = "orderdate",
) -> DataFrame:
    """Five headline figures from one scan: orders and revenue on ``as_of`` and
    revenue over each trailing window (``as_of - n`` days on, no upper bound).

    Always one row per figure; empty sums are 0.  Regions play no part.
    No figure counts an order dated before ``as_of`` minus the longest
    window, so that bound is also applied to the raw date text, where the
    Parquet scan can use it.
    """
    earliest = as_of - dt.timedelta(days=max(windows, default=0))
    orders = orders.where(F.col(date_text) >= day_text_bound(earliest))
    day = order_date(F.col(date_text))
    today = day == date_literal(as_of)
    figures = [
        ("orders_today", F.count_if(today).cast("double")),
        ("revenue_today", exact_sum_or_zero(F.when(today, F.col(amount)))),
    ]
    for n in windows:
        since = date_literal(as_of - dt.timedelta(days=n))
        figures.append((f"revenue_{n}d", exact_sum_or_zero(F.when(day >= since, F.col(amount)))))
    wide = orders.agg(*[expr.alias(name) for name, expr in figures])
    stacked = wide.unpivot([], [name for name, _ in figures], "metric_name", "metric_value")
    return stacked.select(
        "metric_name", F.col("metric_value").cast("double"), ts_literal(run_ts).alias("computed_at")
    )


def product_snapshot(products: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every current product with price, stock and stock status band."""
    return products.select(
        "productid",
        F.col("name").alias("product_name"),
        F.col("price").alias("current_price"),
        F.col("stocklevel").alias("current_stock"),
        stock_status(F.col("stocklevel")).alias("stock_status"),
        ts_literal(run_ts).alias("computed_at"),
    )


def stock_status_counts(products: DataFrame) -> DataFrame:
    """Products and total non-null stock per band; always one row per band."""
    spark = products.sparkSession
    counts = products.groupBy(stock_status(F.col("stocklevel")).alias("stock_status")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("stocklevel").alias("total_stock")
    )
    bands = literal_rows(spark, "stock_status", STOCK_BANDS)
    # At most one aggregated row per band: a bounded broadcast.
    joined = bands.join(F.broadcast(counts), "stock_status", "left")
    return joined.select(
        "stock_status",
        F.coalesce("products", F.lit(0)).cast("long").alias("products"),
        F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"),
    )


# Dashboard report over the daily mart registered as a view named {mart}:
# the newest (date, region) rows first, regions ascending within a date.
SALES_REPORT_SQL = """
SELECT order_date,
       region,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18, 2))) AS DOUBLE) AS total_sales,
       CAST(SUM(order_count) AS BIGINT) AS order_count
FROM {mart}
GROUP BY order_date, region
ORDER BY order_date DESC, region ASC
LIMIT {limit}
"""


def sales_report(mart: DataFrame, limit: int = 30, view: str = "daily_sales_by_region") -> DataFrame:
    """The dashboard report as SQL over ``mart`` registered under ``view``.

    The limit counts rows, not days; the sort is a top-k, so only ``limit``
    rows per partition reach the final merge.
    """
    mart.createOrReplaceTempView(view)
    return mart.sparkSession.sql(SALES_REPORT_SQL.format(mart=view, limit=int(limit)))


def approx_unique_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog++ distinct customers per date and region.

    The sketch is fixed-size per group and merges across partitions, so
    histories of any length aggregate without a distinct shuffle.  An estimate
    is never allowed above the exact order count.
    """
    rows = dated_orders(orders).where(F.col("customer_region").isNotNull())
    grouped = rows.groupBy("order_date", F.col("customer_region").alias("region")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("customerid", rsd).alias("_estimate"),
    )
    return grouped.select(
        "order_date",
        "region",
        "order_count",
        F.least("_estimate", "order_count").alias("approx_unique_customers"),
    )


def approx_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Order count and approximate order-value quantiles per customer region
    (null is a group of its own)."""
    grouped = orders.groupBy(F.col("customer_region").alias("region")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("totalamount", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{q * 100:g}" for q in quantiles]
    return grouped.select(
        "region", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def future_dated(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders dated after ``as_of`` with how many days ahead they are."""
    rows = dated_orders(orders, as_of + dt.timedelta(days=1))
    return rows.select(
        "orderid",
        "order_date",
        "totalamount",
        F.date_diff("order_date", date_literal(as_of)).cast("int").alias("days_ahead"),
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in a month ordered again in each later month.

    A customer's months are gathered as a set, so a customer with very many
    orders is reduced to a few values before the shuffle.  Orders without a
    customer or a valid date are left out.
    """
    months = orders.where("customerid != ''").select("customerid", F.trunc(order_date(F.col("orderdate")), "month").alias("month"))
    customers = months.where("month is not null").groupBy("customerid").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months")
    )
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort"))  # all of a cohort order in its first month
    return active.select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "customers", size.alias("cohort_size"),
        (F.col("customers") / size).alias("retention"),
    )


#: Size of customer sketches: a standard error of 0.8 %.
SKETCH_SIZE = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """A mart of customer sketches per order date and region, null region included.

    Sketches of any days and regions can be merged, and a customer found in
    several of them counts once.
    """
    # An empty id is a customer too, but sketches pass over empty texts.
    customer = F.concat(F.lit("="), F.col("customerid"))
    rows = dated_orders(orders).select("order_date", F.col("customer_region").alias("region"), customer.alias("customer"))
    return rows.groupBy("order_date", "region").agg(F.hll_sketch_agg("customer", SKETCH_SIZE).alias("customers"))


def customer_reach(mart: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct customers over trailing windows per order date and region, from :func:`daily_customers`.

    Rows with a null region stand for all orders.  A window of n days also
    holds the row's own date.
    """
    regions = mart.where("region is not null").withColumn("overall", F.lit(False))
    whole = mart.groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))
    both = regions.unionByName(whole.withColumns({"region": F.lit(None).cast("string"), "overall": F.lit(True)}))
    by_day = Window.partitionBy("overall", "region").orderBy(F.unix_date("order_date"))
    reach = lambda n: F.hll_sketch_estimate(F.hll_union_agg("customers").over(by_day.rangeBetween(-n, 0)))
    return both.select("order_date", "region", *[reach(n).alias(f"customers_{n}d") for n in windows])
