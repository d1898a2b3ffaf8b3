"""Token sequences in training order: fixed-length records, shuffled for good.

Documents are packed into sequences of one length, and a keyed permutation
gives every sequence its slot in the training order.  The permutation is a
Feistel cipher over the next power of four; numbers that fall outside are
enciphered again until they fall inside.  It needs no shuffled list and no
state: any slot can be computed from the key alone.

Ranges of slots form shards.  All records are equally long, so slot s stands
at byte (s mod slots per shard) * stride of its shard, and a reader that
stopped at any slot goes on from there with one seek.  Beside each shard stands
an index with the documents and the number of real tokens of its records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import map_batches, prepare_workers, saved
from tributary.sources.store import run_folder

SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 4096
#: Records are read from a shard so many at a time.
READ_SLOTS = 512
ROUNDS = 4
#: Numbers outside the count are enciphered so many times in one go; few need more.
WALK = 64
PACKED = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("place", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("n_tokens", T.IntegerType()),
    T.StructField("tokens", T.BinaryType()),
])
RECORD = T.StructType([
    T.StructField("slot", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("byte_offset", T.LongType()),
    *PACKED.fields[2:],
])


def packed(documents: DataFrame, end_id: int, length: int = SEQUENCE_TOKENS, vocabulary: int | None = None) -> DataFrame:
    """Sequences of ``length`` tokens from ``documents`` (doc_id, ids).

    Each document ends with ``end_id``.  Documents follow one another within a
    partition, and the partition's last sequence is filled up with ``end_id``.
    ``tokens`` holds unsigned 16-bit little-endian numbers, 32-bit ones if there
    are ids from 65,536.  ``vocabulary``, the number of ids that can occur, saves
    a pass over the documents for the largest.  ``n_tokens`` leaves out the filling.
    """
    largest = vocabulary - 1 if vocabulary else documents.agg(F.max(F.array_max("ids"))).first()[0] or 0
    kind = np.dtype("<u2" if max(end_id, largest) < 1 << 16 else "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, place = TaskContext.get().partitionId(), 0
        tokens, owners = np.zeros(0, kind), np.zeros(0, np.int64)  # owners: places in ``names``
        names: list = []

        def cut(whole: int) -> pa.RecordBatch:
            nonlocal tokens, owners, names, place
            rows = []
            for i in range(whole):
                span = slice(i * length, (i + 1) * length)
                body = np.full(length, end_id, kind)
                body[: len(tokens[span])] = tokens[span]
                inside = owners[span]
                rows.append((part, place + i, [names[j] for j in range(inside[0], inside[-1] + 1)], len(inside), body.tobytes()))
            tokens, owners, place = tokens[whole * length :], owners[whole * length :], place + whole
            first = int(owners[0]) if len(owners) else len(names)
            names, owners = names[first:], owners - first
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PACKED.names)

        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            doc_ids = batch.column(batch.schema.get_field_index("doc_id")).to_pylist()
            for first in range(0, len(doc_ids), 256):
                lists = ids.slice(first, 256)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = np.full(counts.sum() + len(counts), end_id, kind)
                real = np.ones(len(flat), bool)
                real[np.cumsum(counts + 1) - 1] = False
                flat[real] = lists.flatten().to_numpy(zero_copy_only=False)
                tokens = np.concatenate([tokens, flat])
                owners = np.concatenate([owners, len(names) + np.repeat(np.arange(len(counts)), counts + 1)])
                names += doc_ids[first : first + 256]
                yield cut(len(tokens) // length)
        if len(tokens):
            yield cut(1)

    return map_batches(documents.select("doc_id", "ids"), pack, PACKED)


def cipher(x: Column, bits: int, key: int) -> Column:
    """A keyed permutation of the numbers of 2 * ``bits`` bits: a Feistel network over their halves."""
    mask = (1 << bits) - 1
    pair = F.struct(F.shiftright(x, bits).alias("left"), x.bitwiseAND(F.lit(mask)).alias("right"))
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    step = lambda p, t: F.struct(
        p["right"].alias("left"),
        p["left"].bitwiseXOR(F.xxhash64(p["right"], F.lit(key), t).bitwiseAND(F.lit(mask))).alias("right"),
    )
    return F.aggregate(turns, pair, step, lambda p: F.shiftleft(p["left"], bits).bitwiseOR(p["right"]))


def permuted(numbers: DataFrame, index: Column, count: int, key: int, steps: int = WALK) -> Column:
    """The slot of each ``index`` of ``numbers`` in a keyed permutation of 0 to ``count`` - 1.

    The cipher's domain is less than four times ``count``.  A number that it
    takes outside is enciphered again until it is inside, which it started out
    as: four times on average.  After ``steps`` times the few that are still
    outside are looked for, and all go on until there are none.
    """
    bits = max(1, ((count - 1).bit_length() + 1) // 2)
    inside = lambda x, _: F.when(x < count, x).otherwise(cipher(x, bits, key))
    walked = lambda x: F.aggregate(F.sequence(F.lit(1), F.lit(steps)), x, inside)
    slot = walked(cipher(index, bits, key))
    while not numbers.where(slot >= count).isEmpty():
        slot = walked(slot)
    return slot


def ordered(sequences: DataFrame, key: int = 1, shard_slots: int = SHARD_SLOTS, steps: int = WALK) -> DataFrame:
    """Give packed sequences their slot, shard and byte offset, sorted by slot.

    Every sequence gets one slot, from 0 without gaps.  Partitions are ranges
    of whole shards.  An empty table stays empty.
    """
    rows = saved(sequences, "sequences", "zstd")
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    count = rows.count()
    numbered = rows.join(F.broadcast(offsets), "part")
    placed = numbered.withColumn("slot", permuted(numbered, F.col("_before") + F.col("place"), max(count, 1), key, steps))
    placed = placed.select(
        "slot",
        F.floor(F.col("slot") / shard_slots).cast("int").alias("shard"),
        (F.col("slot") % shard_slots * F.octet_length("tokens")).alias("byte_offset"),
        "doc_ids",
        "n_tokens",
        "tokens",
    )
    return placed.repartitionByRange("shard").sortWithinPartitions("shard", "slot")


def _store(folder: str):
    """The file system of ``folder`` and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_shards(rows: DataFrame, folder: str) -> DataFrame:
    """Write the records of :func:`ordered` as ``shard-<number>.bin`` files; returns (shard, records, bytes).

    ``folder`` is an address that all executors reach, such as ``s3://`` or
    ``hdfs://``, or a shared path.  A file gets its name only once it is whole,
    so lost and repeated tasks leave no broken shard.  ``shard-<number>.parquet``
    holds slot, doc_ids and n_tokens of the shard's records in the same order.
    """
    prepare_workers(rows.sparkSession)

    def write(key: tuple, table: pa.Table) -> pa.Table:
        store, path = _store(folder)
        name, records, size = f"{path}/shard-{key[0].as_py():06d}", 0, 0
        store.create_dir(path, recursive=True)
        table = table.sort_by("slot")
        with store.open_output_stream(index := f"{name}.parquet.{uuid.uuid4().hex}") as out:
            pq.write_table(table.select(["slot", "doc_ids", "n_tokens"]), out)
        store.move(index, f"{name}.parquet")
        with store.open_output_stream(part := f"{name}.bin.{uuid.uuid4().hex}") as out:
            for record in table.column("tokens"):
                out.write(record.as_buffer())
                records, size = records + 1, size + len(record.as_buffer())
        store.move(part, f"{name}.bin")
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "records": [records], "bytes": [size]})

    kept = rows.select("shard", "slot", "doc_ids", "n_tokens", "tokens")
    return kept.groupBy("shard").applyInArrow(write, "shard int, records long, bytes long")


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """The records in the files of ``shards`` (shard, records, bytes), as :func:`ordered` gives them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            name, stride, at = f"{path}/shard-{shard['shard']:06d}", shard["bytes"] // shard["records"], 0
            with store.open_input_file(f"{name}.parquet") as index, store.open_input_stream(f"{name}.bin") as records:
                for rows in pq.ParquetFile(index).iter_batches(READ_SLOTS):
                    places = range(at, at := at + len(rows))
                    columns = {
                        "slot": rows.column("slot"),
                        "shard": pa.array([shard["shard"]] * len(rows), pa.int32()),
                        "byte_offset": pa.array([place * stride for place in places], pa.int64()),
                        "doc_ids": rows.column("doc_ids"),
                        "n_tokens": rows.column("n_tokens"),
                        "tokens": pa.array([records.read(stride) for _ in places], pa.binary()),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    spread = shards.repartitionByRange(max(1, shards.count()), "shard").sortWithinPartitions("shard")
    return map_batches(spread, read, RECORD)


def in_shards(sequences: DataFrame, key: int = 1, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write packed sequences in training order to a new folder of shard files, and return the records in them."""
    folder = run_folder(sequences.sparkSession, "shards")
    return read_shards(saved(write_shards(ordered(sequences, key, shard_slots), folder), "shard-list"), folder)
