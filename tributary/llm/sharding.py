"""Cut a corpus into shards of equal bytes with a k-d tree over its metadata.

The tree splits the corpus in two at the median of the dimension that spreads
widest, weighted by bytes, and goes on in both halves until the leaves reach
the target size.  Neighbouring documents (in length or script, say) share a
shard, so readers can skip shards by metadata.

Medians are found by summing bytes in a fixed number of bins and looking
closer at the bin that holds the median.  The driver sees only those sums.
Assigning a document to its leaf is a plain expression of its own columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import saved, text_of

BINS = 1024
#: Ranges of the two hashes that break ties within a dimension.
TIE_RANGE = 1 << 20
#: A cut this near to the median (as a part of a leaf) is good enough.
CLOSE = 0.002
#: Equal texts stay together unless they outweigh this part of a leaf.
HEAVY_GROUP = 0.05
#: Numbering groups per shard.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Cut:
    """Rows of a node whose (dimension, text hash, row hash) reach ``at`` go right."""

    dimension: str
    at: tuple[int, int, int]


def _key(dimension: str) -> Column:
    return F.struct(F.col(dimension), F.col("_text_tie"), F.col("_row_tie"))


def leaf(cuts: dict[int, Cut], node: int = 1) -> Column:
    """The node that a row reaches; nodes are numbered 1, then 2n and 2n + 1 below n."""
    if node not in cuts:
        return F.lit(node)
    cut = cuts[node]
    reached = _key(cut.dimension) >= F.struct(*[F.lit(x).cast("long") for x in cut.at])
    return F.when(reached, leaf(cuts, 2 * node + 1)).otherwise(leaf(cuts, 2 * node))


def medians(rows: DataFrame, widest: dict[int, str], ranges: dict[int, tuple[int, int]], leaf_bytes: float) -> dict[int, Cut]:
    """The weighted median cut of every node of one level, all nodes together.

    A node's search goes through the dimension, then the text hash, then the
    row hash, each time into the bin that holds the median.
    """
    search = {n: {"fixed": (), "range": ranges[n], "before": 0, "half": None} for n in widest}
    cuts: dict[int, Cut] = {}
    while search:
        conditions, places = [], None
        for n, s in search.items():
            parts = [F.col(widest[n]), F.col("_text_tie"), F.col("_row_tie")]
            low, high = s["range"]
            s["width"] = max(1, -(-(high - low + 1) // BINS))
            value = parts[len(s["fixed"])]
            here = (F.col("_node") == n) & value.between(low, high)
            for part, fixed in zip(parts, s["fixed"]):
                here &= part == fixed
            conditions.append(here)
            place = F.floor((value - low) / s["width"])
            places = F.when(here, place) if places is None else places.when(here, place)
        found = rows.select("_node", places.alias("bin"), "size").where("bin is not null")
        sums: dict[int, list] = {}
        for r in found.groupBy("_node", "bin").agg(F.sum("size").alias("size")).collect():
            sums.setdefault(r["_node"], []).append((r["bin"], r["size"]))
        for n, s in list(search.items()):
            bins = sorted(sums[n])
            if s["half"] is None:
                s["half"] = sum(size for _, size in bins) / 2
            for place, size in bins:
                if s["before"] + size >= s["half"]:
                    break
                s["before"] += size
            low = s["range"][0] + place * s["width"]
            depth = len(s["fixed"])
            single = s["width"] == 1
            last = single and (depth == 2 or depth == 1 and size <= HEAVY_GROUP * leaf_bytes)
            if size <= CLOSE * leaf_bytes or last:
                after = s["before"] + size - s["half"] < s["half"] - s["before"]  # the nearer edge
                at = (*s["fixed"], low + after * s["width"], 0, 0)[:3]
                cuts[n] = Cut(widest[n], at)
                del search[n]
            elif single:
                s |= {"fixed": (*s["fixed"], low), "range": (0, TIE_RANGE - 1)}
            else:
                s["range"] = (low, min(low + s["width"] - 1, s["range"][1]))
    return cuts


def tree(rows: DataFrame, dimensions: Sequence[str], target_bytes: int | None = None, shards: int = 16) -> dict[int, Cut]:
    """Cuts that divide ``rows`` (dimensions, size and ties) into leaves of
    ``target_bytes``, by default into ``shards`` leaves (a power of two)."""
    spread = [f(d).alias(f"{d}_{name}") for d in dimensions for name, f in (("low", F.min), ("high", F.max))]
    root = rows.agg(F.sum("size").alias("size"), *spread).first()
    if not root["size"]:
        return {}
    levels = (shards - 1).bit_length() if target_bytes is None else max(0, -(-root["size"] // target_bytes) - 1).bit_length()
    cuts: dict[int, Cut] = {}
    for _ in range(levels):
        nodes = rows.withColumn("_node", leaf(cuts))
        widest, ranges = {}, {}
        for r in nodes.groupBy("_node").agg(*spread).collect():
            wide = lambda d: (r[f"{d}_high"] - r[f"{d}_low"]) / max(1, root[f"{d}_high"] - root[f"{d}_low"])
            widest[r["_node"]] = best = max(dimensions, key=wide)
            ranges[r["_node"]] = (r[f"{best}_low"], r[f"{best}_high"])
        cuts |= medians(nodes, widest, ranges, root["size"] / 2**levels)
    return cuts


def shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` shards (a power of two) of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard
    and slot, the document's place in its shard, gapless from 0.  The
    dimensions are the text's length in bytes and the number of bytes beyond
    one per character, which tells scripts apart.  Equal texts stay together
    unless they are too heavy for that.  A null text has no bytes.
    """
    text = text_of()
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            (F.octet_length(text) - F.length(text)).cast("long").alias("beyond_ascii"),
            F.pmod(F.xxhash64(text), F.lit(TIE_RANGE)).alias("_text_tie"),
            F.pmod(F.xxhash64("doc_id", F.lit("row")), F.lit(TIE_RANGE)).alias("_row_tie"),
        ),
        "shard-metadata",
    )
    cuts = tree(rows, ["size", "beyond_ascii"], shards=shards)
    placed = rows.withColumns({"shard": leaf(cuts) - (shards if cuts else 1), "_group": F.col("_row_tie") % SLOT_GROUPS})
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_group")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_row_tie", "doc_id", "size"))
    return placed.join(F.broadcast(offsets), ["shard", "_group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_offset") + number - 1).cast("long").alias("slot")
    )
