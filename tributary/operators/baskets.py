"""Orders as baskets: products that are bought together, and an order's total split over its items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame, items: str) -> DataFrame:
    """(item_a, item_b, baskets) for every pair of items that share a basket.

    ``item_a`` is the smaller text.  Pairs of an item with itself count the
    baskets that hold it, and the pair of two nulls counts all baskets with an
    item, so one pass over the baskets gives everything that lift needs.  Pairs
    are summed up within each task first: a very frequent pair leaves it as one row.
    """
    sets = baskets.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("items")).where("size(items) > 0")
    from_here = lambda item, i: F.transform(F.slice("items", i + 1, F.size("items")), lambda other: F.struct(item.alias("a"), other.alias("b")))
    none = F.lit(None).cast("string")
    pairs = F.concat(F.array(F.struct(none.alias("a"), none.alias("b"))), F.flatten(F.transform("items", from_here)))
    exploded = sets.select(F.explode(pairs).alias("pair")).select(F.col("pair.a").alias("item_a"), F.col("pair.b").alias("item_b"))
    return exploded.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))


def with_lift(pairs: DataFrame) -> DataFrame:
    """Pairs of different items with each item's baskets and the lift: how much more often
    than by chance they are together.  ``pairs`` comes from :func:`pair_counts`, written once."""
    alone = pairs.where("item_a = item_b")
    first = alone.select("item_a", F.col("baskets").alias("baskets_a"))
    second = alone.select("item_b", F.col("baskets").alias("baskets_b"))
    total = pairs.where("item_a is null").agg(F.max("baskets")).first()[0] or 0
    joined = pairs.where("item_a < item_b").join(first, "item_a").join(second, "item_b")
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return joined.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def split_over_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders (order_id, order_date, amount, items) split over the categories of ``products`` (item, category, price).

    An order's amount is shared in proportion to the prices of its items, each
    as often as it is listed, or equally if an item has no price above 0.  An
    order without items goes whole to the null category, as do unknown items.
    Returns (order_id, order_date, category, share), one row per order and category.
    """
    with_items = orders.where(F.coalesce(F.size("items"), F.lit(0)) > 0)
    counted = with_items.select("order_id", "order_date", "amount", F.explode("items").alias("item"))
    counted = counted.groupBy("order_id", "order_date", "amount", "item").agg(F.count(F.lit(1)).alias("times"))
    priced = counted.join(products, "item", "left")
    one = F.struct("category", "times", F.when(F.col("price") > 0, F.col("price")).alias("price"))
    gathered = priced.groupBy("order_id", "order_date", "amount").agg(F.collect_list(one).alias("items"))
    weighted = gathered.withColumn("equal", F.exists("items", lambda i: i["price"].isNull()))
    weight = lambda i: i["times"] * F.when(F.col("equal"), F.lit(1.0)).otherwise(i["price"])
    weighted = weighted.withColumn("whole", F.aggregate("items", F.lit(0.0), lambda s, i: s + weight(i)))
    shares = weighted.select(
        "order_id", "order_date", F.explode(F.transform("items", lambda i: F.struct(i["category"].alias("category"), (F.col("amount") * (weight(i) / F.col("whole"))).alias("share")))).alias("part")
    ).groupBy("order_id", "order_date", F.col("part.category").alias("category")).agg(F.sum("part.share").alias("share"))
    empty = orders.where(F.coalesce(F.size("items"), F.lit(0)) <= 0)
    return shares.unionByName(empty.select("order_id", "order_date", F.lit(None).cast("string").alias("category"), F.col("amount").alias("share")))
