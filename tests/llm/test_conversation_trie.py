"""The conversation trie against one that is built turn by turn.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tributary.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, conversations=()):
    """Every node of the trie, from dictionaries."""
    convs = {c: [] for c in conversations}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2])) for c, turns in convs.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    nodes = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in inside if paths[c] == node))
        parent = min(members[node[:-1]]) if node else None
        nodes.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def nodes(spark, rows, conversations=None):
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if conversations is not None else None
    found = conversation_trie.with_end_digests(conversation_trie.trie(spark.createDataFrame(rows, TURNS), known))
    found = found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def random_turns(seed, count, longest):
    """Conversations of few different turns, so that beginnings, whole conversations and ends coincide."""
    draw = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(draw.choice([0, 1, 2, 3, longest])):
            rows.append((conv, turn, draw.choice(["user", "bot"]), draw.choice(["a", "bé", ""])))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("turns_in_a_range", [10, 10_000])
def test_every_count_equals_the_plain_trie(spark, monkeypatch, turns_in_a_range):
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", turns_in_a_range)
    monkeypatch.setattr(conversation_trie, "COLUMNS", 4)
    rows = random_turns(1, 60, 11)
    assert nodes(spark, rows, range(60)) == plain_trie(rows, range(60))


def test_one_conversation_repeated_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RANGE_TURNS", 10)
    rows = [(c, t, "user", f"turn {t}") for c in range(40) for t in range(3)] + [(99, 0, "user", "turn 0"), (98, 7, "user", "turn 9")]
    assert nodes(spark, rows) == plain_trie(rows)


def test_one_conversation_is_much_longer_than_the_others(spark):
    rows = [(1, t, "user", f"{t}") for t in range(100)] + [(2, 0, "user", "0"), (3, 0, "user", "1")]
    assert nodes(spark, rows) == plain_trie(rows)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "x"), (2, None, "", ""), (2, 5, "user", "x"), (3, 1, "user", "x" * 100_000),
        (4, 1, "user", "x"), (4, 1, "user", "x"), (None, 1, "user", "belongs to no conversation"), (-5, 0, "a", "b"), (6, 0, "ab", ""),
    ]
    assert nodes(spark, rows) == plain_trie(rows)


def test_empty_tables(spark):
    assert nodes(spark, []) == set()
    assert nodes(spark, [], [7, 3]) == plain_trie([], [7, 3])


def test_other_columns_do_no_harm(spark):
    rows = [(1, 0, "user", "x"), (2, 0, "user", "x")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as node", "2 as Path", "3 as side", "4 as `range`")
    assert conversation_trie.trie(turns).nodes.count() == 2
