"""Current-state (silver) operators: last change per key, conform, enrich, upsert.

Keys may be extremely skewed: one product can carry a third of all changes
and one guest customer a tenth of all orders.  The operators are planned so
that no single key's rows have to meet in one task:

* :func:`latest_per_key` is an aggregate (``max_by``), combined map-side
  before the shuffle, so a hot key arrives at its reducer as one row per
  input partition;
* :func:`enrich` is an equi-join against a one-row-per-key dimension, which
  AQE turns into a broadcast when the dimension is measured small at run time
  and otherwise splits skewed partitions of the fact side;
* :func:`upsert` is an anti-join plus a union, with no per-key state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import iso_text, ts_literal

# Ordering of raw-log rows of one key: later sequence, then later ingest
# time (a retried batch), then the larger file name.
LOG_ORDER = ("_seq", "_event_timestamp", "_file")


def latest_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str] = LOG_ORDER,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """The last row of every non-null ``key`` by the lexicographic ``order``.

    Exact ties can only be identical copies, so any of them may win.  With
    ``count_as`` the number of rows of the key is added under that name.
    """
    order = [c for c in order if c in rows.columns]
    payload = [c for c in (columns or rows.columns) if c != key]
    aggs: list[Column] = [
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order])).alias(
            "_last"
        )
    ]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [F.col(key)] + [F.col(f"_last.{c}").alias(c) for c in payload]
    if count_as:
        out.append(F.col(count_as))
    return latest.select(*out)


def stamp(run_ts: dt.datetime) -> Column:
    """``processing_timestamp`` text of a run."""
    return iso_text(ts_literal(run_ts))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Lookup side of the customer enrichment: one row per usable customer id.

    Null and empty ids can never be looked up, so they are excluded here.
    """
    return customers.where(F.col("customerid").isNotNull() & (F.col("customerid") != "")).select(
        F.col("customerid").alias("_cid"),
        F.col("name").alias("_cname"),
        F.col("region").alias("_cregion"),
    )


def enrich(orders: DataFrame, customers: DataFrame, key: str = "customerid") -> DataFrame:
    """Attach ``customer_name`` and ``customer_region`` by exact customer id.

    A null or empty id, a missing customer or a null value gives ``''``.  The
    join is left outer; ``customers`` must hold one row per id.
    """
    dim = customer_dimension(customers)
    joined = orders.join(dim, orders[key] == dim["_cid"], "left")
    return joined.withColumn("customer_name", F.coalesce("_cname", F.lit(""))).withColumn(
        "customer_region", F.coalesce("_cregion", F.lit(""))
    ).drop("_cid", "_cname", "_cregion")


def conform_orders(
    log: DataFrame, customers: DataFrame, run_ts: dt.datetime, extra: Sequence[str] = ()
) -> DataFrame:
    """Raw order rows as current-state order rows, enriched with the customer.

    ``extra`` log columns are carried through after the standard columns.
    """
    shaped = log.select(
        F.col("OrderID").alias("orderid"),
        F.col("CustomerID").alias("customerid"),
        F.col("OrderDate").alias("orderdate"),
        F.coalesce(F.col("TotalAmount"), F.lit(0.0)).alias("totalamount"),
        F.col("_event_timestamp").alias("event_timestamp"),
        *[F.col(c) for c in extra],
    )
    enriched = enrich(shaped, customers)
    return enriched.select(
        "orderid",
        "customerid",
        "orderdate",
        "totalamount",
        "customer_name",
        "customer_region",
        "event_timestamp",
        stamp(run_ts).alias("processing_timestamp"),
        *extra,
    )


def conform_products(log: DataFrame, run_ts: dt.datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Raw product rows as current-state rows: price 0 and stock 0 when null,
    stock truncated toward zero to an integer."""
    return log.select(
        F.col("ProductID").alias("productid"),
        F.col("Name").alias("name"),
        F.coalesce(F.col("Price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("StockLevel").try_cast("int"), F.lit(0)).alias("stocklevel"),
        F.col("_event_timestamp").alias("event_timestamp"),
        stamp(run_ts).alias("processing_timestamp"),
        *extra,
    )


def conform_customers(log: DataFrame, run_ts: dt.datetime, extra: Sequence[str] = ()) -> DataFrame:
    """Raw customer rows as current-state rows, values unchanged and without defaults."""
    return log.select(
        F.col("CustomerID").alias("customerid"),
        F.col("Name").alias("name"),
        F.col("Region").alias("region"),
        F.col("_event_timestamp").alias("event_timestamp"),
        stamp(run_ts).alias("processing_timestamp"),
        *extra,
    )


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: matches are replaced entirely
    (nulls included), other batch rows are inserted, nothing is deleted.

    Planned as an anti-join of the target against the batch keys plus a
    union.  When the batch is staged (written once, see
    :func:`tributary.sources.store.staged`), its key column is small next to
    the target and Spark broadcasts it by its measured size, so the target is
    scanned and filtered without any shuffle; otherwise both sides shuffle on
    the key and AQE splits skewed partitions.  A null key never matches, so
    target rows with a null key survive.  The batch must hold one row per key
    (see :func:`latest_per_key`).
    """
    keys = batch.select(key).where(F.col(key).isNotNull())
    survivors = target.join(keys, key, "left_anti")
    return survivors.unionByName(batch.select(*target.columns))


# Upsert as SQL over two registered views: the batch side wins per key.
UPSERT_VIEWS_SQL = """
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _side DESC) AS _rank
  FROM (SELECT *, 0 AS _side FROM {target} UNION ALL SELECT *, 1 AS _side FROM {batch})
  WHERE {key} IS NOT NULL
) WHERE _rank = 1
UNION ALL
SELECT {columns} FROM {target} WHERE {key} IS NULL
"""


def upsert_sql(target: DataFrame, batch: DataFrame, key: str, name: str = "merge") -> DataFrame:
    """:func:`upsert` written as SQL: the batch is staged as a temporary view,
    merged with the target view, and both views are dropped again.

    The result's plan is resolved when it is built, so dropping the views
    does not affect it.
    """
    spark = target.sparkSession
    target_view, batch_view = f"{name}_target", f"{name}_staged"
    target.createOrReplaceTempView(target_view)
    batch.select(*target.columns).createOrReplaceTempView(batch_view)
    try:
        return spark.sql(
            UPSERT_VIEWS_SQL.format(
                columns=", ".join(target.columns), key=key, target=target_view, batch=batch_view
            )
        )
    finally:
        spark.catalog.dropTempView(target_view)
        spark.catalog.dropTempView(batch_view)


def merge_counts(batch: DataFrame, target: DataFrame, batch_key: str, target_key: str) -> DataFrame:
    """How a merge would split: ``updated`` and ``inserted`` batch keys, ``unchanged``
    target keys.  One full outer join of the distinct key sets."""
    b = batch.where(F.col(batch_key).isNotNull()).select(F.col(batch_key).alias("_k")).distinct()
    t = target.where(F.col(target_key).isNotNull()).select(F.col(target_key).alias("_k")).distinct()
    joined = b.withColumn("_in_batch", F.lit(True)).join(
        t.withColumn("_in_target", F.lit(True)), "_k", "full_outer"
    )
    return joined.agg(
        F.count_if(F.col("_in_batch") & F.col("_in_target")).alias("updated"),
        F.count_if(F.col("_in_batch") & F.col("_in_target").isNull()).alias("inserted"),
        F.count_if(F.col("_in_target") & F.col("_in_batch").isNull()).alias("unchanged"),
    )


# Ordering kept beside current-state rows while changes are applied in
# several batches, so that a later batch holding an older change cannot
# overwrite a newer one.  Rows that predate tracking carry nulls and lose.
STATE_ORDER = ("_seq", "event_timestamp", "_file")


def merge_latest(
    state: DataFrame,
    batch: DataFrame,
    key: str,
    order: Sequence[str] = STATE_ORDER,
    stage_dir: str | None = None,
) -> DataFrame:
    """Upsert where, per key, the row with the larger ``order`` wins.

    Both sides carry the order columns (missing ones on the state side are
    added as nulls, which lose).  State rows with a null key never match and
    survive.  Merging the same batch twice gives the same table.

    With ``stage_dir`` the batch is staged there and merged without shuffling
    the state: the state is left-joined to the batch's keys and orders (small,
    so Spark broadcasts them by size), which tells per key whether the stored
    row or the batch row is newer; the few keys where the stored row wins are
    staged as well, and the result is the surviving state rows plus the
    winning batch rows.  The state is scanned twice and never shuffled.
    Without ``stage_dir`` it is one union and one keyed ``max_by`` aggregate.
    """
    for column in order:
        if column not in state.columns:
            state = state.withColumn(column, F.lit(None).cast(batch.schema[column].dataType))
    batch = batch.select(*state.columns)
    if stage_dir is None:
        merged = latest_per_key(state.unionByName(batch), key, order=order).select(*state.columns)
        return merged.unionByName(state.where(F.col(key).isNull()))

    from tributary.sources.store import staged

    batch = staged(batch, f"{stage_dir}/batch")
    batch_order = batch.select(
        F.col(key).alias("_bkey"), F.struct(*[F.col(c) for c in order]).alias("_border")
    )
    stored_order = F.struct(*[F.col(c) for c in order])
    joined = state.join(batch_order, state[key] == batch_order["_bkey"], "left")
    stored_wins = joined.where(F.col("_bkey").isNotNull() & (stored_order >= F.col("_border")))
    kept_keys = staged(stored_wins.select(F.col(key)), f"{stage_dir}/kept_keys")
    survivors = joined.where(F.col("_bkey").isNull() | (stored_order >= F.col("_border"))).select(*state.columns)
    winners = batch.join(kept_keys, key, "left_anti")
    return survivors.unionByName(winners)


ORDER_BATCH_COLUMNS = ("OrderID", "CustomerID", "OrderDate", "TotalAmount")
PRODUCT_BATCH_COLUMNS = ("ProductID", "Name", "Price", "StockLevel")
CUSTOMER_BATCH_COLUMNS = ("CustomerID", "Name", "Region")


def _needed(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The log reduced to the conformed columns and the ordering columns, so
    wide attributes (addresses, item lists) never enter the shuffle."""
    order = [c for c in LOG_ORDER if c in log.columns]
    return log.select(*columns, *order)


def order_batch(log: DataFrame, customers: DataFrame, run_ts: dt.datetime, keep_order: bool = False) -> DataFrame:
    """The last change per order, conformed and enriched: a merge batch.

    Reducing to one row per order happens before the customer join, so the
    join sees each order once.
    """
    latest = latest_per_key(_needed(log, ORDER_BATCH_COLUMNS), "OrderID")
    extra = ("_seq", "_file") if keep_order else ()
    return conform_orders(latest, customers, run_ts, extra=extra)


def product_batch(log: DataFrame, run_ts: dt.datetime, keep_order: bool = False) -> DataFrame:
    """The last change per product, conformed."""
    extra = ("_seq", "_file") if keep_order else ()
    latest = latest_per_key(_needed(log, PRODUCT_BATCH_COLUMNS), "ProductID")
    return conform_products(latest, run_ts, extra=extra)


def customer_batch(log: DataFrame, run_ts: dt.datetime, keep_order: bool = False) -> DataFrame:
    """The last change per customer, conformed."""
    extra = ("_seq", "_file") if keep_order else ()
    latest = latest_per_key(_needed(log, CUSTOMER_BATCH_COLUMNS), "CustomerID")
    return conform_customers(latest, run_ts, extra=extra)
