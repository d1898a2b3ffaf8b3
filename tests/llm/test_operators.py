"""Each corpus operator against a plain computation over a few rows, odd ones included."""

from __future__ import annotations

import base64
import glob
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from tributary.llm import bpe, exact_dedup, licenses, mixing, page_text, quality, queries, sharding, toxicity, training_order
from tributary.llm.license_wordings import SENTENCES, TITLES

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, copies string, node string, score string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up_rows() -> list[tuple]:
    """Invented documents: copies, near copies, repeated passages, nulls, and very long and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvwäé") for _ in range(rng.randint(1, 9))) for _ in range(4000)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [text(rng.randint(1, 300)) for _ in range(60)]
    for original in texts[:12]:
        words = original.split()
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(changed[:9]), " ".join(changed[9:])]))
    passage = text(40)
    texts += [f"{text(60)} {passage}\n{text(20)}" for _ in range(8)] + [f"{passage} {passage}", text(15_000), "", " \t", "\n", None, None]
    texts += [texts[3], texts[3].replace(" ", "  "), texts[3].upper(), "x", "x", "İstanbul 's don't  \r\n\n 12½", "a\x1cb  c"]
    rows = [(i, t, "en", rng.choice(["a", "b", "c", "é", "", None]), None, 7, "copies", "n", "s") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[7], None, None, None, None, None, None, None)]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_mixing_meets_the_targets(docs, nothing):
    rows = mixing.with_copies(docs).collect()
    sizes = Counter()
    for doc in ROWS:
        sizes[doc[3]] += len(words(doc[1]))
    total = sum(sizes.values())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weights = dict(zip(order, [5, 2, 1] * 9))
    target, full = {}, set()
    while True:  # fill up sources that cannot take their share, then share out the rest again
        rest = total - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else rest * weights[s] / sum(weights[x] for x in order if x not in full) for s in order}
        more = {s for s in order if target[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    taken = Counter()
    for r in rows:
        assert r["size"] == len(words(r["text"])) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    largest = defaultdict(int)
    for r in rows:
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    key = lambda r: (str(r["doc_id"]), r["text"] or "", r["copies"])
    assert sorted(map(key, rows)) == sorted(map(key, mixing.with_copies(docs).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.with_copies(nothing).count() == mixing.mix(nothing).count() == 0


def test_exact_dedup_keeps_one_of_each_text(docs, nothing):
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", "", text or "")
    groups = defaultdict(list)
    for doc in ROWS:
        groups[plain(doc[1])].append((-len(doc[1] or ""), doc[0] is None, doc[0] or 0))
    found = exact_dedup.copies(docs).collect()
    assert len(found) == len(ROWS)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): g for t, g in groups.items()}
    kept = Counter()
    for r in found:
        group = by_hash[r["text_sha256"]]
        best = min(group)
        assert (r["keep_id"], r["group_size"]) == (None if best[1] else best[2], len(group))
        kept[r["text_sha256"]] += r["kept"]
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert set(kept.values()) == {1}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(plain(r["text"]) for r in left.collect()) == Counter(groups.keys())
    assert exact_dedup.copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def test_shards_are_balanced_and_numbered(docs, nothing):
    found = sharding.shards(docs, shards=4).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == sorted(
        (str(d[0]), len((d[1] or "").encode()) + 1, zlib.crc32((d[1] or "").encode())) for d in ROWS
    )
    slots, weight = defaultdict(list), Counter()
    for r in found:
        slots[r["shard"]].append(r["slot"])
        weight[r["shard"]] += r["size"]
    assert set(slots) <= set(range(4))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shards(nothing).count() == 0


def test_shards_of_many_documents_have_equal_bytes(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy " * 40).otherwise(F.repeat(F.col("id").cast("string"), (F.col("id") % 97).cast("int") + 1)).alias("text"))
    weight = [r["w"] for r in sharding.shards(docs).groupBy("shard").agg(F.sum("size").alias("w")).collect()]
    assert len(weight) == 16 and max(weight) < 1.1 * min(weight)


def measures(text):
    found = words(text)
    windows = defaultdict(list)
    for i in range(len(found) - 7):
        windows[tuple(found[i : i + 8])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdict(docs, nothing):
    rows = quality.judged(docs).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        expected = measures(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r["kept"] == (not r["base_failed"] and not r["text"].isupper())
    assert quality.judged(nothing).count() == 0


def test_cascade_asks_the_best_rule_first(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(200)).alias("text"))
    slow = F.length(F.regexp_replace("text", "(w)(o)(r)(d)", "$4$3$2$1")) < 0
    rules = [quality.Rule("never", slow), quality.Rule("half", F.col("doc_id") % 2 == 0)]
    assert quality.ordered(rows, rules)[0].name == "half"


def test_license_notices(spark, nothing):
    rows = [
        (1, "Released under the MIT License."), (2, "MIT\nlicense, mit-license"), (3, "GNU Lesser General Public License, version 3 or later"),
        (4, "permit license"), (5, None), (6, ""), (7, "Licensed under the Apache License, Version 2.0. All rights reserved."),
        (8, "CC BY-NC 4.0"), (9, "Mit einer Übung, mit"), (10, "mit license " * 3000),
    ]
    found = {r["doc_id"]: r for r in licenses.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base = {i: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in found.items()}
    assert base == {
        1: (1, 3, 3, "mit"), 2: (2, 0, 2, "mit"), 3: (1, 2, 2, "gpl"), 4: (0, None, None, ""), 5: (0, None, None, ""),
        6: (0, None, None, ""), 7: (1, 3, 3, "apache"), 8: (0, None, None, ""), 9: (0, None, None, ""), 10: (3000, 0, 5998, "mit"),
    }
    assert {i: r["labels"] for i, r in found.items()} == {
        1: "mit", 2: "mit", 3: "gpl,lgpl-3-or-later", 4: "", 5: "", 6: "", 7: "all-rights-reserved,apache,apache-2.0",
        8: "cc-by-nc-4.0", 9: "", 10: "mit",
    }
    for i, text in rows:
        assert found[i]["n_words"] == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))
        assert 0 <= found[i]["score"] <= 1
    assert licenses.scanned(nothing).count() == 0


def test_standard_wordings_of_licenses(spark):
    fsf = "as published by the Free Software Foundation; either version"
    grant = "Permission is hereby granted, free of charge, to any person"
    use = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    docs = "Permission to use, copy, modify, and distribute this software and its documentation for any purpose"
    binary = (
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution."
    )
    neither = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
    shown = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by X."
    wordings = [
        ("gpl-2-or-later", f"the GNU General Public License {fsf} 2 of the License, or (at your option) any later version."),
        ("gpl-3-or-later", f"the GNU General Public License {fsf} 3 of the License, or (at your option) any later version."),
        ("lgpl-2.1-or-later", f"the GNU Lesser General Public\n * License {fsf} 2.1 of the License, or (at your option) any later version."),
        ("agpl-3-or-later", f"the GNU Affero General Public License {fsf} 3 of the License, or any later version."),
        ("gpl-2", "the GNU General Public License as published by the Free Software Foundation; version 2."),
        ("gpl-2", "under the terms of version 2 of the GNU General Public License"),
        ("gpl-3", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
        ("mit", f"{grant} obtaining a copy of this software and associated documentation files"),
        ("boost", f"{grant} or organization obtaining a copy of the software and accompanying documentation"),
        ("ofl", f"{grant} obtaining a copy of the Font Software"),
        ("isc", f"{use}, provided that the above copyright notice"), ("0bsd", f'{use}.\n\nTHE SOFTWARE IS PROVIDED "AS IS"'),
        ("hpnd", f"{docs} and without fee is hereby granted"), ("ntp", f"{docs} with or without fee is hereby granted"),
        ("postgresql", f"{docs}, without fee, and without a written agreement is hereby granted"),
        ("tcl", "The authors hereby grant permission to use, copy, modify, distribute, and license this software"),
        ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications"),
        ("zlib", "The origin of this software must not be misrepresented"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
        ("bsd-2-clause", f"{binary}\n\nTHIS SOFTWARE IS PROVIDED BY"), ("bsd-3-clause", neither), ("bsd-4-clause", f"3. {shown}\n4. {neither}"),
        ("0bsd", "Zero clause BSD"), ("apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"), ("mpl-2.0", "the Mozilla Public License, v. 2.0."),
        ("epl-2.0", "the Eclipse Public License v2.0"), ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("wtfpl", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"), ("beerware", "you can buy me a beer in return"),
        ("perl", "under the same terms as Perl itself"), ("json", "The Software shall be used for Good, not Evil."),
        ("cc-by-sa-4.0", "https://creativecommons.org/licenses/by-sa/4.0/"), ("cc0", "https://creativecommons.org/publicdomain/zero/1.0/"),
        ("sleepycat", "Redistributions in any form must be accompanied by information on how to obtain complete source code"),
        ("ijg", "this software is based in part on the work of the Independent JPEG Group"), ("mit", "SPDX-License-Identifier: MIT"),
    ]
    plain = re.compile(r"[a-z0-9 ]+")  # titles and sentences without alternatives are their own wording
    wordings += [(label, regex) for label, _, regex in [*SENTENCES, *TITLES] if plain.fullmatch(regex)]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wordings)], "doc_id long, text string")
    found = {r["doc_id"]: r["notices"] for r in licenses.scanned(table).collect()}
    assert [(label, text, found[i]) for i, (label, text) in enumerate(wordings) if label not in found[i]] == []
    assert "bsd-3-clause" not in found[[label for label, _ in wordings].index("bsd-4-clause")]


def test_license_phrases_joined_by_underscores(spark):
    rows = [(1, "see GENERAL_PUBLIC_LICENSE"), (2, "the_mit_license.txt"), (3, "_apache_license_"), (4, "per_mit_licenses"), (5, "permit_license")]
    found = licenses.scanned(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found] == [
        (1, 1, 1, "gpl"), (1, 1, 1, "mit"), (1, 0, 0, "apache"), (0, None, None, ""), (0, None, None, "")
    ]


def rank_file() -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_token_ids_equal_the_library_and_decode(docs, nothing):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file().splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decoded(bpe.encoded(docs, rank_file()), rank_file()).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
    assert bpe.encoded(nothing, rank_file()).count() == 0


def test_round_trip_equals_both_steps(docs):
    both = bpe.round_trip(docs, rank_file())
    steps = bpe.decoded(bpe.encoded(docs, rank_file()), rank_file())
    assert both.schema == steps.schema
    assert sorted(map(repr, both.collect())) == sorted(map(repr, steps.collect()))


def test_pieces_of_random_characters():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file().splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    parts = ["'", "s", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "　", "É", "9", "½", "!", "👍", "中", "'S", "_", "\x1c", "\x85"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + ["ab" * 500, " " * 90 + "a"]
    ids, counts = bpe.vocabulary_of(rank_file()).encode(texts)
    at = 0
    for text, count in zip(texts, counts):
        assert library.encode_ordinary(text) == ids[at : at + count].tolist()
        at += count


def test_sequences_have_every_slot_once_and_hold_all_tokens(spark, docs, tmp_path):
    tokens = bpe.encoded(docs, rank_file())
    rows = training_order.ordered(training_order.packed(tokens, end_id=50256, length=64), key=9, shard_slots=100)
    found = rows.collect()
    assert [r["slot"] for r in found] == list(range(len(found)))
    assert all(r["shard"] == r["slot"] // 100 and r["byte_offset"] == r["slot"] % 100 * 128 for r in found)
    held = Counter(t for r in found for t in memoryview(bytes(r["tokens"])).cast("H")[: r["n_tokens"]])
    ends = held.pop(50256)
    assert ends == len(ROWS)
    assert held == Counter(t for r in tokens.select("ids").collect() for t in r["ids"])
    files = training_order.write_shards(rows, str(tmp_path)).collect()
    assert sum(f["records"] for f in files) == len(found)
    for r in found[::37]:
        with open(tmp_path / f"shard-{r['shard']:06d}.bin", "rb") as file:
            file.seek(r["byte_offset"])
            assert file.read(128) == bytes(r["tokens"])


def test_training_sequences_are_read_from_shard_files(spark, sf001):
    rows = queries.training_sequences(spark, sf001)
    found = rows.collect()
    assert [r["slot"] for r in found] == list(range(len(found))) and found
    root = spark.conf.get("spark.checkpoint.dir")
    written = max(glob.glob(f"{root}/tributary/shards-*"), key=os.path.getmtime)
    for r in found:
        with open(f"{written}/shard-{r['shard']:06d}.bin", "rb") as file:
            file.seek(r["byte_offset"])
            assert file.read(4096) == bytes(r["tokens"])
    held = {i for r in found for i in r["doc_ids"]}
    assert held == {r["doc_id"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}


def test_large_token_ids_are_kept_whole(spark):
    tokens = spark.createDataFrame([(1, [5, 70_000, 9])], "doc_id long, ids array<int>")
    for vocabulary in (None, 100_000):
        row = training_order.packed(tokens, end_id=0, length=4, vocabulary=vocabulary).first()
        assert memoryview(bytes(row["tokens"])).cast("I").tolist() == [5, 70_000, 9, 0]


def test_records_of_several_shards_come_back_in_order(spark, nothing):
    tokens = spark.range(500).selectExpr("id as doc_id", "transform(sequence(0, cast(id % 40 as int)), i -> cast(i + id as int)) as ids")
    sequences = training_order.packed(tokens, end_id=50256, length=16)
    plain = training_order.ordered(sequences, shard_slots=64).collect()
    assert training_order.in_shards(sequences, shard_slots=64).collect() == plain and len(plain) > 5 * 64
    assert training_order.in_shards(sequences.limit(0)).count() == 0


def test_toxic_passages(spark, nothing):
    """The insults are invented test text."""
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(300):
        text = [rng.choice(plain) for _ in range(80)]
        for _ in range(4 * (i % 5 == 0)):
            text.insert(rng.randrange(80), rng.choice(["blorg", "snarfish", "grumple"]))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    model = toxicity.fit(table.drop("toxic"), labels.where("doc_id % 3 != 1"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(table, model).collect()}
    held_out = [(scores[i] >= 0.7, bool(toxic)) for i, _, toxic in rows if i % 3 == 1]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "blorg " * 9)], "doc_id long, text string")
    low, also_low, high = (r["score"] for r in toxicity.scored(odd, model).orderBy("doc_id").collect())
    assert low == also_low < 0.5 < high
    assert toxicity.scored(nothing, toxicity.fit(nothing, labels)).count() == 0


def test_passages_are_the_best_in_their_surroundings():
    assert toxicity.passages([(0, 3.0), (1, 2.0)], gap=1) == [5.0]
    assert toxicity.passages([(0, 3.0), (9, 2.0)], gap=1) == [3.0, 2.0]
    assert toxicity.passages([(0, 3.0), (3, 4.0), (50, 1.0)], gap=1) == [5.0, 1.0]
    assert toxicity.passages([]) == []


def test_page_text(spark):
    """Pages made up for the test: some mark their main text, and one only names its parts."""
    around = '<header>Shop</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>'
    body = "<h1>A &amp; B</h1><p><b>One  two\nthree<br>four<p>Of.</p><script>var t='</p>';</script>"
    end = "<footer>&copy; us</footer></body></html>"
    pages = [(i, f"<html><head><title>T</title></head><body>{around}<article>{body}<p>Page {i}</p></article>{end}") for i in range(40)]
    inner = '<div class="comments"><p>First!</p></div><form><p>Mail</p></form><aside>See also</aside>'
    pages += [(40, f"<body>{around}<article>{body}{inner}</article>{end}"), (41, None), (42, ""), (43, "<p>unclosed <a"), (44, "plain & simple")]
    table = spark.createDataFrame(pages, "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extracted(table, page_text.fit(table)).collect()}
    assert all(found[i] == f"A & B\n\nOne two three four\n\nOf.\n\nPage {i}" for i in range(40))
    assert found[40] == "A & B\n\nOne two three four\n\nOf."
    assert found[41] == found[42] == ""
    assert page_text.extracted(table.limit(0), page_text.fit(table.limit(0))).count() == 0


def test_lists_within_a_main_text_belong_to_it(spark):
    """Pages made up for the test; lists and links stand only in the menus of those that the model learns from."""
    item = lambda i: f"<li>Item {i}</li>"
    link = lambda i: f'<li><a href="/{i}">Source {i}</a></li>'
    menu = f"<nav><ul>{''.join(map(link, range(90, 96)))}</ul></nav><div><ul>{''.join(map(link, range(80, 86)))}</ul></div>"
    page = lambda inner: f"<html><body>{menu}<article><h1>Title</h1><p>{'Some words of prose. ' * 20}</p>{inner}</article></body></html>"
    model = page_text.fit(spark.createDataFrame([(i, page(f"<p>Page {i}</p>")) for i in range(60)], "page_id long, html string"))
    assert model.weights["tag li"] == model.weights["tag a"] == -1
    for entry, count, name in ((item, 8, "Item"), (link, 1, "Source"), (link, 3, "Source"), (link, 60, "Source")):
        blocks = model.text(page(f"<ul>{''.join(map(entry, range(count)))}</ul>")).split("\n\n")
        assert blocks[0] == "Title" and blocks[2:] == [f"{name} {i}" for i in range(count)]
