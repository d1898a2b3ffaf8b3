"""Small change feeds built by the tests.  Every id, name and amount here is
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tributary import schemas

ARRIVED = dt.datetime(2024, 3, 10, 12, 0, 0)


def arn(table: str) -> str:
    return f"arn:test:table/{table}/stream/1"


def tagged(value):
    if value is None:
        return {"NULL": True}
    if isinstance(value, bool):
        return {"BOOL": value}
    if isinstance(value, (int, float)):
        return {"N": str(value)}
    if isinstance(value, list):
        return {"L": [tagged(v) for v in value]}
    return {"S": value}


def image(**attributes) -> str:
    return json.dumps({name: tagged(value) for name, value in attributes.items() if value is not ...})


def change(seq, event, table, key_name, key, new_image=None, old_image=None, arrived=ARRIVED):
    return (
        seq,
        f"{seq:032x}",
        event,
        arn(table),
        arrived - dt.timedelta(seconds=1),
        arrived,
        json.dumps({key_name: {"S": key}}),
        new_image,
        old_image,
    )


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANGE_RECORD)


def order(seq, event, order_id, customer=None, date=None, amount=None, table="shop-orders"):
    body = None
    if event != "REMOVE":
        body = image(OrderID=order_id, CustomerID=customer, OrderDate=date, TotalAmount=amount, ProductIDs=["P1"])
    return change(seq, event, table, "OrderID", order_id, body)


# The edge-case order feed: superseded rows, a lookup miss, a customer without
# region, future and boundary dates, a delete that must be ignored.
EDGE_ORDERS = [
    order(1, "INSERT", "O1", "C1", "2024-03-10 09:00:00", 100),
    order(2, "MODIFY", "O1", "C1", "2024-03-10 09:00:00", 120),
    order(3, "INSERT", "O2", "C1", "2024-03-10 23:59:59", 30),
    order(4, "INSERT", "O3", "C2", "2024-03-07 00:00:00", 50),
    order(5, "INSERT", "O4", "C2", "2024-03-06 23:59:59", 70),
    order(6, "INSERT", "O5", "C9", "2024-03-09 12:00:00", 10),
    order(7, "INSERT", "O6", "C3", "2024-03-09 12:00:00", 5),
    order(8, "INSERT", "O7", "C1", "2024-03-11 08:00:00", 8),
    order(9, "INSERT", "O8", "C2", "2024-02-09 10:00:00", 200),
    order(10, "INSERT", "O9", "C2", "2023-12-11 10:00:00", 400),
    order(11, "INSERT", "O10", "C2", "2023-12-10 10:00:00", 800),
    order(12, "REMOVE", "O2"),
]

EDGE_CUSTOMERS = [
    ("C1", "Ann", "East", "2024-01-01T00:00:00.000000", "2024-01-01T00:00:00.000000"),
    ("C2", "Bo", "West", "2024-01-01T00:00:00.000000", "2024-01-01T00:00:00.000000"),
    ("C3", "Cy", None, "2024-01-01T00:00:00.000000", "2024-01-01T00:00:00.000000"),
]
