"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions.dates import partition_parts, ts_literal
from tributary.functions.images import number_is_valid
from tributary.functions.naming import entity_of


def test_number_text_validation(spark):
    texts = ["12", "-3.5", "+0.25", ".5", "1e3", " 7 ", "abc", "1.2.3", "", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_is_valid(F.col("t"))).collect()]
    assert got == [True, True, True, True, True, True, False, False, False, False]


def test_routing_order_and_case(spark):
    names = ["shop-orders", "Shop-ORDERS-archive", "orders-products", "PRODUCTS", "shop-customers", "returns", None]
    df = spark.createDataFrame([(n,) for n in names], "t string")
    got = [r[0] for r in df.select(entity_of(F.col("t"))).collect()]
    assert got == ["orders", "orders", "orders", "products", "customers", None, None]


def test_partition_parts_are_zero_padded(spark):
    row = spark.range(1).select(*partition_parts(ts_literal(dt.datetime(2026, 6, 5, 1, 2, 3)))).first()
    assert (row["year"], row["month"], row["day"]) == ("2026", "06", "05")
