"""Slots of the training order against a plain Feistel network."""

from __future__ import annotations

import xxhash
from pyspark.sql import functions as F

from tributary.llm import training_order


def plain_slot(index, count, key):
    """The network in plain numbers; its hash takes the half, the key and the turn one after the other."""
    bits = max(1, ((count - 1).bit_length() + 1) // 2)
    while True:
        left, right = index >> bits, index & ((1 << bits) - 1)
        for turn in range(1, training_order.ROUNDS + 1):
            mixed = 42
            for number, size in ((right, 8), (key, 4), (turn, 4)):
                mixed = xxhash.xxh64_intdigest(number.to_bytes(size, "little"), mixed)
            left, right = right, left ^ (mixed & ((1 << bits) - 1))
        index = left << bits | right
        if index < count:
            return index


def test_every_slot_once_with_any_walk_limit(spark):
    for count, steps in ((1, 64), (65, 1), (257, 2), (1000, 64)):
        numbers = spark.range(count)
        slot = training_order.permuted(numbers, F.col("id"), count, 7, steps)
        found = {r.id: r.slot for r in numbers.withColumn("slot", slot).collect()}
        assert found == {i: plain_slot(i, count, 7) for i in range(count)}
        assert sorted(found.values()) == list(range(count))
