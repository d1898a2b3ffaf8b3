"""Change histories built from the raw logs and the feed.

The raw log of a table and the feed that continues it share one sequence
domain, so histories union both and count a sequence number once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.dates import order_date, parse_iso
from tributary.operators.feed import entity_changes, image_value
from tributary.operators.silver import latest_per_key

DEFAULT_BUCKETS = 4096
ROWS_PER_SLICE = 1_000_000


def previous_value(
    rows: DataFrame,
    key: str,
    order: str,
    value: str,
    buckets: int = DEFAULT_BUCKETS,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``previous_<value>``: ``value`` of the same key's row with the next
    smaller ``order`` (null for a key's first row).  Rows must be unique per
    (key, order).

    A plain ``lag`` over ``partitionBy(key)`` would sort all rows of a hot key
    in one task.  Here the order range is cut into ``buckets`` equal slices:
    the lag runs within (key, slice), and the first row of a slice takes the
    last value of the key's previous non-empty slice, found with a
    ``max_by`` aggregate and a lag over at most ``buckets`` rows per key.  No
    task ever holds more than one slice of one key.  The number of slices
    grows with the data (about ``rows_per_slice`` rows per slice over all
    keys), so a key holding a third of all rows is still cut into bounded
    pieces.
    """
    bounds = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    out_name = f"previous_{value}"
    if bounds is None or bounds["lo"] is None:
        return rows.withColumn(out_name, F.lit(None).cast(rows.schema[value].dataType))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    buckets = max(1, buckets, -(-int(bounds["n"]) // rows_per_slice))
    width = max(1, (hi - lo) // buckets + 1)
    sliced = rows.withColumn("_slice", F.expr(f"(`{order}` - {lo}L) div {width}L"))
    within = Window.partitionBy(key, "_slice").orderBy(order)
    sliced = sliced.withColumn("_prev", F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    tails = sliced.groupBy(key, "_slice").agg(F.max_by(value, order).alias("_tail"))
    across = Window.partitionBy(key).orderBy("_slice")
    carry = tails.select(key, "_slice", F.lag("_tail").over(across).alias("_carry"))
    joined = sliced.join(carry, [key, "_slice"], "left")
    previous = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.withColumn(out_name, previous).drop("_slice", "_prev", "_first", "_carry")


def stock_change_log(bronze_products: DataFrame, changes: DataFrame) -> DataFrame:
    """Stock level history per product over the raw log and the feed, with the
    stock of the product's previous change."""
    from_log = bronze_products.select(
        F.col("ProductID").alias("productid"), F.col("_seq").alias("seq"), F.col("StockLevel").alias("stock")
    )
    records = entity_changes(changes, "products").where(F.col("event_name").isin("INSERT", "MODIFY"))
    from_feed = records.select(
        F.coalesce(image_value(F.col("new_image"), "ProductID"), image_value(F.col("keys"), "ProductID")).alias(
            "productid"
        ),
        "seq",
        image_value(F.col("new_image"), "StockLevel", "N").try_cast("double").alias("stock"),
    )
    rows = (
        from_log.unionByName(from_feed)
        .where(F.col("productid").isNotNull())
        .groupBy("productid", "seq")
        .agg(F.max("stock").alias("stock"))
    )
    return previous_value(rows, "productid", "seq", "stock")


def order_status_current(bronze_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Current status of every order over the raw log and the feed, with the
    sequence of its last change and the number of change rows."""
    from_log = bronze_orders.select(
        F.col("OrderID").alias("orderid"), F.col("_seq").alias("seq"), F.col("Status").alias("status")
    )
    records = entity_changes(changes, "orders").where(F.col("event_name").isin("INSERT", "MODIFY"))
    from_feed = records.select(
        image_value(F.col("new_image"), "OrderID").alias("orderid"),
        "seq",
        image_value(F.col("new_image"), "Status").alias("status"),
    )
    rows = from_log.unionByName(from_feed).where(F.col("orderid").isNotNull())
    return rows.groupBy("orderid").agg(
        F.max_by("status", "seq").alias("status"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("changes"),
    )


def product_order_counts(bronze_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct current orders per product from the latest item list of each
    order, with the product's current stock."""
    latest = latest_per_key(bronze_orders, "OrderID", columns=["OrderID", "ProductIDs"])
    items = latest.select(
        "OrderID",
        F.explode(F.array_distinct(F.filter("ProductIDs", lambda p: p.isNotNull()))).alias("productid"),
    )
    counts = items.groupBy("productid").agg(F.count(F.lit(1)).alias("orders"))
    stock = products.select("productid", F.col("stocklevel").alias("current_stock"))
    return counts.join(stock, "productid", "left").select("productid", "orders", "current_stock")


def late_changes(bronze_orders: DataFrame, refresh_days: int = 3) -> DataFrame:
    """Order changes ingested after their order day left the refresh window,
    per order date and ingest date."""
    rows = bronze_orders.select(
        order_date(F.col("OrderDate")).alias("order_date"),
        F.to_date(parse_iso(F.col("_event_timestamp"))).alias("ingest_date"),
        "OrderID",
    ).where(F.col("order_date") < F.date_sub(F.col("ingest_date"), refresh_days))
    return rows.groupBy("order_date", "ingest_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("OrderID").alias("orders")
    )


def state_cutoff(rows: DataFrame, upto: int, order: str = "_seq") -> DataFrame:
    """Raw-log rows up to and including sequence point ``upto``."""
    return rows.where(F.col(order) <= F.lit(upto))


def attribute_history(
    log_rows: DataFrame, changes: DataFrame, entity: str, key: str, attribute: str, tag: str = "S"
) -> DataFrame:
    """History of one attribute per item over the raw log and the feed: one
    row per (item, sequence) with the value and the item's previous value.

    ``log_rows`` carries ``key``, ``_seq`` and ``attribute`` decoded; feed
    records of ``entity`` contribute the ``tag`` value of their new image.
    A sequence number seen in both counts once.
    """
    value_type = log_rows.schema[attribute].dataType
    out_key, out_value = key.lower(), attribute.lower()
    from_log = log_rows.select(
        F.col(key).alias(out_key), F.col("_seq").alias("seq"), F.col(attribute).alias(out_value)
    )
    records = entity_changes(changes, entity).where(F.col("event_name").isin("INSERT", "MODIFY"))
    from_feed = records.select(
        F.coalesce(image_value(F.col("new_image"), key), image_value(F.col("keys"), key)).alias(out_key),
        "seq",
        image_value(F.col("new_image"), attribute, tag).try_cast(value_type).alias(out_value),
    )
    rows = (
        from_log.unionByName(from_feed)
        .where(F.col(out_key).isNotNull())
        .groupBy(out_key, "seq")
        .agg(F.max(out_value).alias(out_value))
    )
    return previous_value(rows, out_key, "seq", out_value)


def revenue_by_status(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """Current orders and their exact revenue per current order status."""
    from tributary.functions.money import exact_sum

    joined = orders.select("orderid", "totalamount").join(statuses.select("orderid", "status"), "orderid", "left")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("totalamount")).alias("revenue")
    )


def category_orders_by_day(bronze_orders: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Distinct orders and ordered items per order date and product category.

    Each order counts in its latest version (its item list and order date);
    each distinct product of the list counts once as an item, under the
    product's latest category (null when the product or its category is
    unknown).  An order with products of several categories counts once in
    each.  Orders without a valid order date are left out.

    The item-to-category join is against one row per product; a best-seller
    in very many orders is a hot key on the item side, which the broadcast
    of the small product side (or AQE's skew split) absorbs.
    """
    latest_orders = latest_per_key(bronze_orders, "OrderID", columns=["OrderID", "OrderDate", "ProductIDs"])
    items = latest_orders.select(
        "OrderID",
        order_date(F.col("OrderDate")).alias("order_date"),
        F.explode(F.array_distinct(F.filter("ProductIDs", lambda p: p.isNotNull()))).alias("productid"),
    ).where(F.col("order_date").isNotNull())
    categories = latest_per_key(bronze_products, "ProductID", columns=["ProductID", "Category"]).select(
        F.col("ProductID").alias("productid"), F.col("Category").alias("category")
    )
    joined = items.join(categories, "productid", "left")
    return joined.groupBy("order_date", "category").agg(
        F.count_distinct("OrderID").alias("orders"), F.count(F.lit(1)).alias("items")
    )
