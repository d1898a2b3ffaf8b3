"""Data-quality audits of the current-state tables and the raw order log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.dates import order_time
from tributary.functions.money import exact_sum
from tributary.operators.feed import removed_keys


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is null, empty or unknown, grouped by that id.

    Orders are summed up per customer before the join, so a customer with very
    many orders is one row there.
    """
    known = customers.where(F.col("customerid").isNotNull() & (F.col("customerid") != "")).select(
        "customerid"
    )
    totals = orders.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("totalamount")).alias("revenue")
    )
    return totals.join(known, "customerid", "left_anti")


def stale_regions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose stored region differs from their customer's current region.

    Enrichment copies the region at merge time and is never restated; null
    differs from any text and two nulls are equal.
    """
    current = customers.select("customerid", F.col("region").alias("current_region"))
    joined = orders.join(current, "customerid", "inner")
    return joined.where(~F.col("customer_region").eqNullSafe(F.col("current_region"))).select(
        "orderid", "customerid", F.col("customer_region").alias("stored_region"), "current_region"
    )


def removed_still_present(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders deleted at the source that the current table still holds."""
    removed = removed_keys(changes, "orders", "OrderID").withColumnRenamed("key", "orderid")
    return removed.join(orders.select("orderid", "totalamount"), "orderid", "inner").select(
        "orderid", "removed_seq", "totalamount"
    )


ORDER_CHECKS = ("bad_date", "no_amount", "no_customer", "bad_items")


def order_failures() -> F.Column:
    """Array of the checks a raw order row fails; empty when it passes."""
    return F.array_compact(
        F.array(
            F.when(order_time(F.col("OrderDate")).isNull(), F.lit("bad_date")),
            F.when(F.col("TotalAmount").isNull(), F.lit("no_amount")),
            F.when(
                F.col("CustomerID").isNull() | (F.col("CustomerID") == ""), F.lit("no_customer")
            ),
            F.when(
                F.col("ProductIDs").isNull() | (F.size("ProductIDs") == 0), F.lit("bad_items")
            ),
        )
    )


def split_bad_orders(bronze_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows (one per failed check, with ``reason``) and the clean rows.

    Checks run once per row in one projection; the clean side is the input
    rows unchanged.
    """
    flagged = bronze_orders.withColumn("_reasons", order_failures())
    clean = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    bad = flagged.where(F.size("_reasons") > 0).select(
        "_seq", "OrderID", "_file", F.explode("_reasons").alias("reason")
    )
    return bad, clean
