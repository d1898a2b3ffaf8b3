"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (words with their leading space, numbers,
signs, white space and English contractions) and each piece is merged on its
own, pair by pair, lowest rank first.

Pieces are found without a regular expression.  Every character gets a class
from a table; a scan over the batch then carries the start of each run of one
class forward.  A character either resets that state or keeps it, and such
steps combine in any grouping, so the scan is one array operation over all
texts of a batch.  Pieces merged before are taken from a cache; new ones are
merged together as the rows of a matrix.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tributary.llm.common import column_of, map_batches, with_column
from tributary.llm.hashing import Table, mixed, span_hashes

OTHER, LETTER, NUMBER, SPACE, END = range(5)
#: Characters worked on at once; a longer text is a batch of its own.
BATCH_CHARS = 250_000
#: Pieces that each Python worker remembers before it starts afresh.
CACHE_PIECES = 500_000
#: Longer pieces (in bytes) are merged one by one with a heap.
MATRIX_BYTES = 48
NO_PAIR = np.iinfo(np.int32).max
#: White space of Unicode, as the split rule understands it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache
def character_classes() -> np.ndarray:
    """The class of every code point.  Letters and numbers lie in the first four planes of Unicode alone."""
    kinds, planes = {"L": LETTER, "N": NUMBER}, 4 << 16
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[:planes] = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(planes)), np.uint8, planes)
    classes[WHITE_SPACE] = SPACE
    return classes


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end; ``ends`` are the places of the separators."""
    kind = np.append(character_classes()[codes], [END] * 3).astype(np.uint8)
    kind[ends] = END
    codes = np.append(codes, [0, 0, 0])
    place = np.arange(len(kind))
    starts = np.ones(len(kind), bool)
    starts[1:] = kind[1:] != kind[:-1]
    starts[ends] = True
    run = np.maximum.accumulate(np.where(starts, place, 0))

    # Of white space before other text, the last character stands alone, or
    # leads the next piece if it is a plain space.
    after = np.flatnonzero(starts[1:] & (kind[:-1] == SPACE) & (kind[1:] != END)) + 1
    starts[after - 1] = True
    joined = after[codes[after - 1] == 0x20]
    starts[joined] = False

    # 's 't 'm 'd 're 've 'll at the start of a piece are pieces themselves.
    quote = np.flatnonzero(starts & (codes == 0x27) & (run == place) & (kind == OTHER))
    one, two = codes[quote + 1], codes[np.minimum(quote + 2, len(codes) - 1)]
    inside = kind[quote + 1] == LETTER
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for first, second in ("re", "ve", "ll"):
        long |= inside & (kind[np.minimum(quote + 2, len(codes) - 1)] == LETTER) & (one == ord(first)) & (two == ord(second))
    starts[quote[short | long] + 1] = False
    starts[quote[short] + 2] = True
    starts[quote[long] + 3] = True
    return np.flatnonzero(starts[: len(kind) - 3])


def ragged(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged table laid end to end, and their lengths."""
    lengths = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(lengths)
    take = np.repeat(offsets[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    return flat[take], lengths


class Vocabulary:
    """Token bytes and the ranks of their pairs, from a rank file's lines (base64 token, rank)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = tokens
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.append(0, np.cumsum([len(t) for t in tokens]))
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        left, right, ranks = [], [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                first, second = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if first is not None and second is not None:
                    left.append(first)
                    right.append(second)
                    ranks.append(rank)
        self.pairs = Table(self._pair(np.array(left), np.array(right)), np.array(ranks, np.int32), NO_PAIR)
        self.reset()

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mixed((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))

    def reset(self) -> None:
        """Forget the pieces seen so far."""
        self.known = Table(np.zeros(0, np.uint64), np.zeros(0, np.int32), -1)
        self.flat, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece: the pairs wait in a heap, by rank and then by place."""
        ids: list = [int(self.single[b]) for b in piece]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                rank = self.ranks.get(self.tokens[ids[at]] + self.tokens[ids[after[at]]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, at, ids[at], ids[after[at]]))

        for at in range(len(ids)):
            offer(at)
        while waiting:
            rank, at, left, right = heapq.heappop(waiting)
            next_ = after[at]
            if ids[at] != left or next_ < 0 or ids[next_] != right:
                continue
            ids[at], ids[next_] = rank, None
            after[at] = after[next_]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i is not None]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece.

        Pieces of like length are the rows of a matrix.  Each step merges the
        lowest-ranked pair of every row, the leftmost of equals, and looks up
        the two pairs that this makes.
        """
        done: list = [None] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for r in np.flatnonzero(lengths > MATRIX_BYTES):
            known = self.ranks.get(pieces[r])
            done[r] = np.array([known] if known is not None else self.merge_long(pieces[r]), np.int32)
        for low, width in ((0, 8), (8, 16), (16, MATRIX_BYTES)):
            rows = np.flatnonzero((lengths > low) & (lengths <= width))
            if not len(rows):
                continue
            data = np.frombuffer(b"".join([pieces[r].ljust(width, b"\0") for r in rows]), np.uint8).reshape(-1, width)
            size = lengths[rows]
            ids = np.where(np.arange(width) < size[:, None], self.single[data], len(self.tokens))
            ranks = np.full(ids.shape, NO_PAIR, np.int32)
            ranks[:, :-1] = self.pairs.find(self._pair(ids[:, :-1], ids[:, 1:]).ravel()).reshape(-1, width - 1)
            while len(rows):
                best = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), best]
                over = lowest == NO_PAIR
                for r, row, n in zip(rows[over].tolist(), ids[over], size[over].tolist()):
                    done[r] = row[:n]
                going = ~over
                rows, ids, ranks, size = rows[going], ids[going], ranks[going], size[going] - 1
                best, lowest = best[going], lowest[going]
                every, columns = np.arange(len(rows)), np.arange(width)
                ids[every, best] = lowest
                source = np.minimum(columns + (columns > best[:, None]), width - 1)
                ids = np.take_along_axis(ids, source, axis=1)
                ids[:, -1] = len(self.tokens)
                ranks = np.take_along_axis(ranks, source, axis=1)
                ranks[:, -1] = NO_PAIR
                for at in (best - 1, best):
                    inside = np.flatnonzero((at >= 0) & (at < width - 1))
                    at = at[inside]
                    ranks[inside, at] = self.pairs.find(self._pair(ids[inside, at], ids[inside, at + 1]))
        return done

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the number of ids of each text."""
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        separators = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(codes, separators)
        ends = np.append(starts[1:], len(codes))
        real = np.ones(len(starts), bool)
        last = np.searchsorted(starts, separators)
        real[last] = False
        text = np.repeat(np.arange(len(texts)), np.diff(last, prepend=-1))[real]
        starts, ends = starts[real], ends[real]

        hashes = span_hashes(codes, starts, ends)
        if self.known.size > CACHE_PIECES:
            self.reset()
        rows = self.known.find(hashes)
        unseen = np.flatnonzero(rows < 0)
        if len(unseen):
            new, first, which = np.unique(hashes[unseen], return_index=True, return_inverse=True)
            spans = zip(starts[unseen[first]].tolist(), ends[unseen[first]].tolist())
            merged = self.merge([joined[a:b].encode() for a, b in spans])
            rows[unseen] = self.known.size + which
            self.known.add(new, np.arange(self.known.size, self.known.size + len(new), dtype=np.int32))
            self.flat = np.concatenate([self.flat, *merged])
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(m) for m in merged]))
        ids, lengths = ragged(self.flat, self.bounds, rows)
        return ids, np.bincount(text, weights=lengths, minlength=len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids end to end, and the number of bytes of each id."""
        return ragged(self.bytes, self.offsets, ids.astype(np.int64))


@lru_cache(maxsize=2)
def vocabulary_of(rank_file: bytes) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(rank_file)


def batches(sizes: np.ndarray) -> Iterator[slice]:
    """Neighbouring rows of ``BATCH_CHARS`` in all, or one row that is longer."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > BATCH_CHARS:
            yield slice(first, i)
            first, total = i, 0
        total += int(size) + 1
    if first < len(sizes):
        yield slice(first, len(sizes))


def read_ranks(path: str) -> bytes:
    """The rank file, read where the job is started; executors get its content (below 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


def _with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name.lower() != name.lower()] + [T.StructField(name, kind)])


def _with_ids(schema: T.StructType) -> T.StructType:
    return _with_column(schema, "ids", T.ArrayType(T.IntegerType()))


def _with_decoded(schema: T.StructType) -> T.StructType:
    return _with_column(schema, "decoded", T.BinaryType())


def _encode(rows: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = vocabulary_of(rank_file)
    for batch in rows:
        texts = [t or "" for t in column_of(batch, "text").to_pylist()]
        for part in batches(np.fromiter(map(len, texts), np.int64, len(texts))):
            ids, counts = vocabulary.encode(texts[part])
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
            yield with_column(batch.slice(part.start, part.stop - part.start), "ids", column)


def _decode(rows: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary = vocabulary_of(rank_file)
    for batch in rows:
        lists = column_of(batch, "ids")
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for part in batches(counts):
            ids = lists.slice(part.start, part.stop - part.start).flatten().to_numpy(zero_copy_only=False)
            data, lengths = vocabulary.decode(ids)
            byte_ends = np.append(0, np.cumsum(lengths))
            offsets = byte_ends[np.append(0, np.cumsum(counts[part]))].astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield with_column(batch.slice(part.start, part.stop - part.start), "decoded", column)


def encoded(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``ids``, the token ids of each whole text.  A null or empty text has none."""
    return map_batches(docs, lambda rows: _encode(rows, rank_file), _with_ids(docs.schema))


def decoded(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that each row's ``ids`` stand for; null ids give no bytes."""
    return map_batches(docs, lambda rows: _decode(rows, rank_file), _with_decoded(docs.schema))


def round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``ids`` and ``decoded``: what ``decoded(encoded(docs))`` gives, with one Python worker per task, not two."""
    return map_batches(docs, lambda rows: _decode(_encode(rows, rank_file), rank_file), _with_decoded(_with_ids(docs.schema)))
