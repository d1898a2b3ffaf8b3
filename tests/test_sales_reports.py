"""As-of joins, product pairs, split totals, returns and reach, against values written by hand.
All ids, names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from fixtures import change, feed, image
from tributary.operators import baskets, gold

T = lambda text: dt.datetime.fromisoformat(text) if text else None


def test_pairs_and_lift(spark):
    orders = [(["x", "y", "x", None],), (["y", "x"],), (["y"],), (["z", "y"],), ([],), (None,), ([None],)]
    pairs = baskets.pair_counts(spark.createDataFrame(orders, "items array<string>"), "items")
    assert {tuple(r) for r in baskets.with_lift(pairs).collect()} == {("x", "y", 2, 2, 4, 2 * 4 / 8), ("y", "z", 1, 4, 1, 1 * 4 / 4)}


def test_an_orders_total_is_split_by_price(spark):
    orders = [(1, 100.0, ["p", "q", "q"]), (2, 90.0, ["p", "free"]), (3, 5.0, []), (4, 7.0, None), (5, 8.0, ["p", "unknown"]), (6, 0.0, ["q"])]
    orders = spark.createDataFrame(orders, "order_id int, amount double, items array<string>").selectExpr("*", "date'2024-01-01' as order_date")
    products = spark.createDataFrame([("p", "toys", 20.0), ("q", "food", 40.0), ("free", "toys", 0.0)], "item string, category string, price double")
    shares = {(r.order_id, r.category): round(r.share, 9) for r in baskets.split_over_items(orders, products).collect()}
    assert shares == {
        (1, "toys"): 20.0, (1, "food"): 80.0, (2, "toys"): 90.0, (3, None): 5.0, (4, None): 7.0, (5, "toys"): 4.0, (5, None): 4.0, (6, "food"): 0.0,
    }


def returned(seq, key, order, amount, **more):
    return change(seq, "INSERT", "shop-Returns", "ReturnID", key, image(ReturnID=key, OrderID=order, Amount=amount, Reason="too small", **more))


def test_a_customer_counts_once_in_any_window(spark):
    orders = [("2024-01-01 10:00:00", "E", "a"), ("2024-01-08 10:00:00", "E", "a"), ("2024-01-08 10:00:00", "W", "a"), ("2024-01-08 11:00:00", None, "b"),
              ("2024-01-09 10:00:00", "E", ""), ("2024-01-09 10:00:00", "E", None), ("not a date", "E", "c")]
    mart = gold.daily_customers(spark.createDataFrame(orders, "orderdate string, customer_region string, customerid string"))
    found = {(r.order_date.day, r.region): (r.customers_7d, r.customers_30d) for r in gold.customer_reach(mart, (7, 30)).collect()}
    assert found == {
        (1, "E"): (1, 1), (8, "E"): (1, 1), (9, "E"): (2, 2), (8, "W"): (1, 1), (1, None): (1, 1), (8, None): (2, 2), (9, None): (3, 3),
    }
