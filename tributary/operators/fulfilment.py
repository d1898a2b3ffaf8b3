"""Delivery times of orders, from the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.naming import table_name
from tributary.operators.feed import image_value, lag_micros

MICROS_PER_HOUR = 3_600_000_000


def fulfilment_times(changes: DataFrame) -> DataFrame:
    """One row per order: its insert, its first delivered status, and the hours between.

    Orders that lack either, or were delivered no later than inserted (imported
    as delivered, say), have no time.  Earliest times are taken, so repeated
    and late records change nothing.
    """
    orders = changes.where(F.lower(table_name("source_arn")).contains("orders")).select(
        image_value(F.col("keys"), "OrderID").alias("orderid"),
        F.when(F.col("event_name") == "INSERT", F.col("created_at")).alias("inserted"),
        F.when(image_value(F.col("new_image"), "Status") == "delivered", F.col("created_at")).alias("delivered"),
    )
    earliest = (
        orders.where("orderid is not null")
        .groupBy("orderid")
        .agg(F.min("inserted").alias("inserted"), F.min("delivered").alias("delivered"))
        .where("delivered > inserted")
    )
    return earliest.withColumn("hours", lag_micros("delivered", "inserted") / F.lit(MICROS_PER_HOUR))


def daily_percentiles(times: DataFrame, percents: Sequence[int] = (50, 95)) -> DataFrame:
    """Per day of delivery: orders, exact percentiles of ``hours``, and the largest.

    A percentile is the smallest time that so many percent of the day's times
    do not exceed.  Times are counted per minute first; only the minutes that
    hold a percentile are sorted, so no task sorts all orders of a day.
    """
    dated = times.select(F.to_date("delivered").alias("delivered_date"), "hours", F.floor(F.col("hours") * 60).alias("minute"))
    minutes = dated.groupBy("delivered_date", "minute").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("delivered_date")
    reached = minutes.withColumns({
        "upto": F.sum("n").over(day.orderBy("minute")),
        "orders": F.sum("n").over(day),
    })
    wanted = reached.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents]))).select(
        "delivered_date", "minute", "percent", (F.ceil(F.col("percent") * F.col("orders") / 100) - F.col("upto") + F.col("n")).alias("place"), "n"
    ).where("place between 1 and n")
    ranked = dated.join(wanted.select("delivered_date", "minute").distinct(), ["delivered_date", "minute"], "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy("delivered_date", "minute").orderBy("hours"))
    )
    found = ranked.join(wanted, ["delivered_date", "minute", "place"]).groupBy("delivered_date").agg(
        *[F.max(F.when(F.col("percent") == p, F.col("hours"))).alias(f"p{p}_hours") for p in percents]
    )
    whole = dated.groupBy("delivered_date").agg(F.count(F.lit(1)).alias("orders"), F.max("hours").alias("max_hours"))
    return whole.join(found, "delivered_date").select("delivered_date", "orders", *[f"p{p}_hours" for p in percents], "max_hours")
