"""Erase customers on request from everything the pipeline stores, while orders and revenue stay."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.functions.naming import table_name
from tributary.operators.erasure import holding, texts_in, without_person
from tributary.operators.feed import image_value
from tributary.plans.feed_reports import TABLE_NAME_SQL
from tributary.plans.jobs import together
from tributary.sources.store import VersionedTable, run_folder, staged
from tributary.sources.tables import bronze_log, change_records, silver


def _orders_of(erased: Column, logged: DataFrame, current: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders (order_id) that some record ties to an erased customer."""
    of_orders = changes.where(F.lower(table_name("source_arn")).contains("orders"))
    order = F.coalesce(image_value(F.col("keys"), "OrderID"), image_value(F.col("new_image"), "OrderID"), image_value(F.col("old_image"), "OrderID"))
    images = of_orders.select(order.alias("order_id"), F.explode(F.array("old_image", "new_image")).alias("image"))
    named = [
        logged.select(F.col("OrderID").alias("order_id"), F.col("CustomerID").alias("customer")),
        current.select(F.col("orderid").alias("order_id"), F.col("customerid").alias("customer")),
        images.select("order_id", image_value(F.col("image"), "CustomerID").alias("customer")),
    ]
    whole = named[0].unionByName(named[1]).unionByName(named[2])
    return whole.where(F.array_contains(erased, F.col("customer")) & F.col("order_id").isNotNull()).select("order_id").distinct()


def erase(spark: SparkSession, tables: dict[str, DataFrame], customer_ids: Iterable[str], root: str) -> dict[str, VersionedTable]:
    """Write cleaned versions of the ``tables`` under ``root`` and return them by name.

    ``tables`` holds bronze_orders, bronze_customers, silver_orders,
    silver_customers and change_records.  Customers leave the two customer
    tables; orders lose their id, name and address but keep region and amount;
    feed records lose whatever names the person.  An order without a customer is
    cleaned too if another record ties it to an erased one.  Fails if a written
    table still holds an erased id.
    """
    ids = sorted(set(customer_ids))
    erased = F.array(*[F.lit(i) for i in ids]).cast("array<string>")
    orders = staged(_orders_of(erased, tables["bronze_orders"], tables["silver_orders"], tables["change_records"]), f"{root}/_orders")

    def marked(table: DataFrame, order: Column, customer: Column) -> DataFrame:
        """``table`` with ``_erase``: whether the row is an order of an erased customer."""
        nameless = F.coalesce(customer, F.lit("")) == ""
        found = table.withColumn("_order", F.when(nameless, order)).join(orders.withColumn("_tied", F.lit(True)), F.col("_order") == F.col("order_id"), "left")
        hit = F.coalesce(F.array_contains(erased, customer), F.lit(False)) | F.col("_tied").isNotNull()
        return found.withColumn("_erase", hit).drop("_order", "order_id", "_tied")

    def cleared(table: DataFrame, *columns: str) -> DataFrame:
        return table.withColumns({c: F.when(~F.col("_erase"), F.col(c)) for c in columns}).drop("_erase")

    feed = tables["change_records"]
    images = ("keys", "new_image", "old_image")
    customer = F.coalesce(*[F.when(F.array_contains(erased, image_value(F.col(c), "CustomerID")), image_value(F.col(c), "CustomerID")) for c in images],
                          *[F.nullif(image_value(F.col(c), "CustomerID"), F.lit("")) for c in images])
    order = F.when(F.lower(table_name("source_arn")).contains("orders"), image_value(F.col("keys"), "OrderID"))
    feed = marked(feed, order, customer)
    feed = feed.withColumn("_erase", F.col("_erase") | F.arrays_overlap(F.flatten(F.array(*[texts_in(F.col(c)) for c in images])), erased))
    clean = {
        "bronze_orders": cleared(marked(tables["bronze_orders"], F.col("OrderID"), F.col("CustomerID")), "CustomerID", "ShippingAddress"),
        "bronze_customers": tables["bronze_customers"].where(~F.coalesce(F.array_contains(erased, F.col("CustomerID")), F.lit(False))),
        "silver_orders": cleared(marked(tables["silver_orders"], F.col("orderid"), F.col("customerid")), "customerid", "customer_name"),
        "silver_customers": tables["silver_customers"].where(~F.coalesce(F.array_contains(erased, F.col("customerid")), F.lit(False))),
        "change_records": feed.withColumns({c: F.when(F.col("_erase"), without_person(F.col(c), erased)).otherwise(F.col(c)) for c in images}).drop("_erase"),
    }
    written = {name: VersionedTable(spark, f"{root}/{name}", tables[name].schema) for name in clean}
    together(*[lambda name=name: written[name].commit(clean[name].select(*tables[name].columns)) for name in clean])
    if ids:
        left = together(*[lambda name=name: None if holding(written[name].read(), erased).isEmpty() else name for name in written])
        if any(left):
            raise RuntimeError(f"erased ids are still in {', '.join(filter(None, left))}")
    return written


def erase_customers(spark: SparkSession, tables: str, customer_ids: Iterable[str] | None = None) -> DataFrame:
    """Erase customers from the feed, raw logs and current tables, and return the raw orders log after that.

    ``customer_ids`` defaults to the first and the last id of the customers table.
    """
    customers = silver(spark, tables, "customers")
    if customer_ids is None:
        customer_ids = [i for i in customers.where("customerid != ''").agg(F.min("customerid"), F.max("customerid")).first() if i]
    stored = {
        "bronze_orders": bronze_log(spark, tables, "orders"), "bronze_customers": bronze_log(spark, tables, "customers"),
        "silver_orders": silver(spark, tables, "orders"), "silver_customers": customers, "change_records": change_records(spark, tables),
    }
    log = erase(spark, stored, customer_ids, run_folder(spark, "erased"))["bronze_orders"].read()
    return log.select(*schemas.LOG_METADATA.names, *schemas.ORDER_ATTRIBUTES, *schemas.PARTITION_COLUMNS)


ERASE_CUSTOMERS_SQL = f"""
WITH ids AS (SELECT unnest([min(customerid), max(customerid)]) AS id FROM silver_customers WHERE customerid <> ''),
named AS (
  SELECT OrderID AS o, CustomerID AS c FROM bronze_orders
  UNION ALL SELECT orderid, customerid FROM silver_orders
  UNION ALL SELECT json_extract_string(keys, '$.OrderID.S'), json_extract_string(unnest([old_image, new_image]), '$.CustomerID.S')
  FROM change_records WHERE contains(lower({TABLE_NAME_SQL}), 'orders')
), tied AS (SELECT DISTINCT o FROM named WHERE c IN (SELECT id FROM ids)),
m AS (
  SELECT *, coalesce(CustomerID IN (SELECT id FROM ids), false)
         OR (coalesce(CustomerID, '') = '' AND OrderID IN (SELECT o FROM tied WHERE o IS NOT NULL)) AS erased
  FROM bronze_orders
)
SELECT _seq, _event_name, _event_timestamp, _table_name, OrderID, CASE WHEN NOT erased THEN CustomerID END AS CustomerID, OrderDate, Status,
       TotalAmount, ItemCount, ProductIDs, CASE WHEN NOT erased THEN ShippingAddress END AS ShippingAddress, IsGift, year, month, day
FROM m
"""
