"""Erasing customers.  All persons and ids are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fixtures import change, feed, image
from tributary import schemas
from tributary.operators.erasure import without_person
from tributary.plans.erasure import erase

STAMP = "2024-01-01T00:00:00.000000"


def stored(spark):
    order = lambda seq, key, who: (seq, "INSERT", STAMP, "orders", key, who, "2024-01-01 10:00:00", "new", 5.0, 1.0, ["P"], "1 Street", None, "f", None, "2024", "01", "01")
    orders = [order(1, "O1", "C1"), order(2, "O1", None), order(3, "O2", "C2"), order(4, "O3", ""), order(5, "O1", "C2"), order(6, "O4", None), order(1, "O1", "C1")]
    customer = lambda key: (1, "INSERT", STAMP, "customers", key, "Ann", "a@example.org", "East", None, None, "1 Street", "f", None, "2024", "01", "01")
    changes = [
        change(1, "MODIFY", "customers", "CustomerID", "C1", image(CustomerID="C1", Name='A "n" é', Region="East"), image(CustomerID="C1")),
        change(2, "MODIFY", "orders", "OrderID", "O3", image(OrderID="O3", TotalAmount=5), image(OrderID="O3", CustomerID="C1", ShippingAddress="x")),
        change(3, "INSERT", "carts", "CartID", "K", image(CartID="K", Owner="C1", Items=2)),
        change(4, "INSERT", "orders", "OrderID", "O2", image(OrderID="O2", CustomerID="C2")),
        change(5, "REMOVE", "carts", "CustomerID", "C1"),
    ]
    return {
        "bronze_orders": spark.createDataFrame(orders, schemas.log_schema(schemas.ORDER_ATTRIBUTES, provenance=True)),
        "bronze_customers": spark.createDataFrame([customer("C1"), customer("C2")], schemas.log_schema(schemas.CUSTOMER_ATTRIBUTES, provenance=True)),
        "silver_orders": spark.createDataFrame([(k, c, "", 5.0, "Ann", "East", STAMP, STAMP) for k, c in (("O1", "C1"), ("O2", "C2"))], schemas.SILVER_ORDERS),
        "silver_customers": spark.createDataFrame([(c, "Ann", "East", STAMP, STAMP) for c in ("C1", "C2")], schemas.SILVER_CUSTOMERS),
        "change_records": feed(spark, changes),
    }


def rows(tables, name):
    return sorted(map(str, tables[name].collect()))


def test_a_customer_leaves_every_table(spark, scratch):
    tables = stored(spark)
    clean = {name: table.read() for name, table in erase(spark, tables, ["C1", "nobody"], f"{scratch}/a").items()}
    log = {(r._seq, r.CustomerID, r.ShippingAddress) for r in clean["bronze_orders"].collect()}
    # O3 has no customer in the log, but an old image names the erased one; O1's row of another customer stays.
    assert log == {(1, None, None), (2, None, None), (3, "C2", "1 Street"), (4, None, None), (5, "C2", "1 Street"), (6, None, "1 Street")}
    assert clean["bronze_orders"].count() == 7
    assert [r.customerid for r in clean["silver_customers"].collect()] == ["C2"] == [r.CustomerID for r in clean["bronze_customers"].collect()]
    orders = {r.orderid: (r.customerid, r.customer_name, r.customer_region, r.totalamount) for r in clean["silver_orders"].collect()}
    assert orders == {"O1": (None, None, "East", 5.0), "O2": ("C2", "Ann", "East", 5.0)}
    feed_rows = {r.seq: r for r in clean["change_records"].collect()}
    assert json.loads(feed_rows[1].new_image) == {"Region": {"S": "East"}} and feed_rows[1].keys == "{}"
    assert json.loads(feed_rows[2].old_image) == {"OrderID": {"S": "O3"}}
    assert json.loads(feed_rows[3].new_image) == {"CartID": {"S": "K"}, "Items": {"N": "2"}}
    assert feed_rows[4].new_image == image(OrderID="O2", CustomerID="C2")
    again = {name: table.read() for name, table in erase(spark, clean, ["C1"], f"{scratch}/b").items()}
    assert all(rows(again, name) == rows(clean, name) for name in clean)


def test_no_customers_change_nothing(spark, scratch):
    tables = stored(spark)
    clean = {name: table.read() for name, table in erase(spark, tables, [], scratch).items()}
    assert all(rows(clean, name) == rows(tables, name) for name in tables)


def test_an_id_left_anywhere_is_an_error(spark, scratch):
    tables = stored(spark)
    tables["silver_orders"] = tables["silver_orders"].withColumn("customer_name", F.lit("C1"))
    with pytest.raises(RuntimeError, match="silver_orders"):
        erase(spark, tables, ["C1"], scratch)


def test_what_stays_of_an_image_keeps_its_text(spark):
    text = '{"A \\"b\\"": {"S": "x \\\\ \\"C1"}, "M": {"M": {"k": {"N": "1.0"}}}, "Name": {"S": "C1"}, "Z": {"NULL": true}}'
    cleaned = spark.range(1).select(without_person(F.lit(text), F.array(F.lit("C1"))).alias("x")).first().x
    expected = json.loads(text)
    del expected["Name"]
    assert {k: v for k, v in json.loads(cleaned).items()} == {k: v for k, v in expected.items() if k in json.loads(cleaned)}
    assert {"M", "Z"} <= set(json.loads(cleaned))
