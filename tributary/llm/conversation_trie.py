"""The tree of common beginnings of conversations.

Conversations that start with the same turns share a path from the root; a
node stands for one beginning.  Turns are compared by 128-bit hashes, so texts
are read once and never shuffled.

Conversations are sorted by their turns and cut into ranges, a task each.  A
task sorts its rows as a padded matrix of turn ids.  Where a row first differs
from the one before, new nodes begin; from that one number per row every count
of a node is a sum over its rows.  Each range also sees the row before and the
row after it, so the sums of a node that several ranges share just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import map_batches, prepare_workers, saved

#: A range has so many turns on average, or fewer where that would leave cores idle.
RANGE_TURNS, LEAST_TURNS = 1_000_000, 10_000
#: Columns of the matrix at a time; later ones only have rows for longer conversations.
COLUMNS = 16
PAD = np.iinfo(np.int64).min
PART = T.StructType([
    T.StructField("node", T.BinaryType()),
    T.StructField("parent_node", T.BinaryType()),
    T.StructField("depth", T.LongType()),
    *[T.StructField(name, T.LongType()) for name in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")],
    T.StructField("ends", T.ArrayType(T.LongType())),
])


@dataclass
class Trie:
    """``nodes`` has a row for each node:

    * ``conv_id``, the smallest conversation through it, and ``depth``, its
      number of turns: the node's last turn is that turn of that conversation;
    * ``parent_conv_id``: the parent's conv_id, null for the root;
    * ``n_convs`` conversations through it, ``n_children``, ``n_leaves`` below it
      (itself included), and ``saved_bytes``: text that a cache of every
      beginning saves in its subtree;
    * ``ends``: the conversations that end here, ascending.  It is null where
      ``node`` is set: their list may be long and is in ``pieces``.

    ``pieces`` (node, ends) has these lists in parts; no id of one part lies
    between two of another.
    """

    nodes: DataFrame
    pieces: DataFrame


def _block(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, first: int) -> np.ndarray:
    """Turns ``first`` to ``first + COLUMNS`` of ``rows`` as a padded matrix, two hashes a turn."""
    width = min(COLUMNS, int(lengths[rows].max()) - first)
    turn = np.arange(2 * width)
    inside = turn < 2 * (lengths[rows] - first)[:, None]
    at = 2 * (starts[rows] + first)[:, None] + turn
    return np.where(inside, flat[np.where(inside, at, 0)], PAD)


def _sorted(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Rows by their turns, then by conv_id: last columns first, each sort keeping what the ones before it did."""
    order = np.lexsort((conv_ids, side))
    for first in reversed(range(0, int(lengths.max()), COLUMNS)):
        longer = lengths[order] > first
        rows = order[longer]
        order = np.concatenate([order[~longer], rows[np.lexsort(_block(flat, starts, lengths, rows, first).T[::-1])]])
    return order


def _shared(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each row has in common with the row before; -1 for the first."""
    shared, changed = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), bool)
    for first in range(0, int(lengths.max()), COLUMNS):
        rows = np.flatnonzero(lengths > first)
        turns = _block(flat, starts, lengths, rows, first)
        turns = turns.reshape(len(rows), turns.shape[1] // 2, 2)
        differs = np.ones(turns.shape[:2], bool)
        differs[1:] = (turns[1:] != turns[:-1]).any(axis=2)
        differs[:, 0] |= changed[rows] | (np.diff(rows, prepend=-2) != 1)
        differs = np.logical_or.accumulate(differs, axis=1)  # from here on a row has nodes of its own
        inside = np.arange(differs.shape[1]) < (lengths[rows] - first)[:, None]
        shared[rows] += (~differs & inside).sum(axis=1)
        changed[rows] = differs[:, -1]
    shared[0] = -1
    return shared


def _keys(turns: np.ndarray, depth: int) -> list[bytes]:
    """Names of the beginnings of a conversation, up to ``depth`` turns."""
    name = hashlib.blake2b(digest_size=16)
    keys = [name.digest()]
    for turn in range(depth):
        name.update(turns[2 * turn : 2 * turn + 2].tobytes())
        keys.append(name.digest())
    return keys


def _range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range; those that go on in another range have a name in ``node``."""
    side, conv_ids = (table.column(c).to_numpy() for c in ("side", "conv_id"))
    paths, sizes = (table.column(c).combine_chunks() for c in ("path", "sizes"))
    flat, starts = paths.flatten().to_numpy(), np.append(0, np.cumsum(sizes.value_lengths().to_numpy()))
    text = np.append(0, np.cumsum(sizes.flatten().to_numpy()))
    lengths, starts = np.diff(starts), starts[:-1]
    order = _sorted(flat, starts, lengths, conv_ids, side)
    lengths, starts, conv_ids, side = lengths[order], starts[order], conv_ids[order], side[order]
    shared = _shared(flat, starts, lengths)
    leaf = np.append(shared[1:], -1) < lengths  # the last row of a node without children
    first, last = np.flatnonzero(side == 0)[[0, -1]]
    before = int(shared[first])  # turns in common with the range before; -1 if there is none
    after = int(shared[last + 1]) if last + 1 < len(side) else -1
    opening = _keys(flat[2 * starts[first] :], before) if before >= 0 else []
    closing = _keys(flat[2 * starts[last] :], after) if after >= 0 else []

    out = []
    rows = np.arange(first, last + 1)
    above, above_name = np.zeros(len(side), np.int64), np.full(len(side), None, object)
    for depth in range(int(lengths[rows].max()) + 1):
        rows = rows[lengths[rows] >= depth]
        begins = shared[rows] < depth
        begins[0] = True
        begin = np.flatnonzero(begins)
        members = np.diff(begin, append=len(rows))
        smallest = np.minimum.reduceat(conv_ids[rows], begin)
        names = np.full(len(begin), None, object)
        if depth <= before:
            names[0] = opening[depth]
        if depth <= after:
            names[-1] = closing[depth]
        cached = np.maximum(shared[rows], depth - (depth > 0))
        ended = lengths[rows] == depth
        n_ended = np.add.reduceat(ended, begin, dtype=np.int64)
        out.append(pa.table({
            "node": pa.array(names, pa.binary()),
            "parent_node": pa.array(above_name[rows[begin]], pa.binary()),
            "depth": np.full(len(begin), depth),
            "conv_id": smallest,
            "parent_conv_id": pa.array(above[rows[begin]], mask=np.full(len(begin), depth == 0)),
            "n_convs": members,
            "n_children": np.add.reduceat((shared[rows] <= depth) & (lengths[rows] > depth), begin, dtype=np.int64),
            "n_leaves": np.add.reduceat(leaf[rows], begin, dtype=np.int64),
            "saved_bytes": np.add.reduceat(text[starts[rows] + cached] - text[starts[rows] + max(depth - 1, 0)], begin),
            "ends": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_ended)), pa.int32()), pa.array(conv_ids[rows][ended])),
        }))
        above[rows], above_name[rows] = np.repeat(smallest, members), np.repeat(names, members)
    return pa.concat_tables(out)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its turns in order, as two hashes each, and their texts' bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.octet_length(text).cast("long").alias("size")
    )
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal numbers by a hash of role
    and text.  A null role or text is an empty one.  Rows without a conv_id
    belong to no conversation and are left out.  ``conversations`` (conv_id)
    names conversations that count even if they have no turns: they end at the
    root.  Without conversations there is no node at all.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    rows = saved(paths(turns, conversations), "turn-hashes")
    total = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(total // RANGE_TURNS, min(total // LEAST_TURNS, int(spark.conf.get("spark.sql.shuffle.partitions")))) + 1
    placed = rows.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id())
    placed = saved(placed, "turn-ranges")

    # One row per range meets here: its first and its last conversation.
    row = F.struct("path", "conv_id", "sizes")
    ends = placed.groupBy("range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    by_range = Window.orderBy("range")
    around = ends.select("range", F.lag("last").over(by_range).alias("before"), F.lead("first").over(by_range).alias("after"))
    guards = around.select("range", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("row")), F.struct(F.lit(1).alias("side"), F.col("after").alias("row")))).alias("guard"))
    guards = guards.where("guard.row is not null").select("range", "guard.side", "guard.row.*")
    parts = placed.withColumn("side", F.lit(0)).unionByName(guards).groupBy("range").applyInArrow(_range_nodes, PART)
    parts = saved(parts, "trie-parts")

    open_parts = parts.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    spread = saved(open_parts.groupBy("node").agg(F.max("parent_node").alias("parent_node"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums), "shared-nodes")
    whole = parts.where("node is null").unionByName(spread, allowMissingColumns=True)
    parents = spread.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("_parent"))
    nodes = whole.join(parents, "parent_node", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    return Trie(nodes.drop("_parent", "parent_node"), open_parts.where("size(ends) > 0").select("node", "ends"))


def with_end_digests(tree: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: SHA-256 of the conversations that end there, joined by commas.

    A list in pieces is hashed piece by piece, so no task holds all of it.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        emit = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], ["node", "sha"])
        for batch in batches:
            for name, ends in zip(batch.column(0), batch.column(1)):
                if name.as_py() != node:
                    if sha:
                        yield emit()
                    node, sha = name.as_py(), hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(",".join(map(str, ends.as_py())).encode())
        if sha:
            yield emit()

    pieces = tree.pieces.repartition("node").sortWithinPartitions("node", F.col("ends")[0])
    digests = saved(map_batches(pieces, digest, "node binary, sha string"), "end-digests")
    own = F.sha2(F.array_join(F.coalesce("ends", F.array().cast("array<long>")).cast("array<string>"), ","), 256)
    return tree.nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("sha", own)).drop("sha")
