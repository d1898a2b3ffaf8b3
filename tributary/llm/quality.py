"""Reject low-quality documents with a cascade of rules.

All rules must pass, so their order changes the cost, not the verdict.  The
cascade measures each rule on a small sample, what it costs and how much it
rejects, and asks the rule with the most rejections per cost first.  A document
is spared the rules after the first one that rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import SPACE, WORD, saved, sets_aside, text_of

#: Rows that rules are measured on; they set the order of the rules, never the verdict.
SAMPLE_ROWS = 2000
#: Words in a window that counts as repeated when it occurs twice; windows are hashed by doubling.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def text_rules() -> list[Rule]:
    """Signs of text that no reader would miss.  Each is far from what prose reaches."""
    text = text_of()
    only = lambda others: F.length(F.regexp_replace(text, others, ""))  # whole runs of the others go at once
    letters, solid = only(r"\P{L}+"), only(SPACE)
    return [
        Rule("few_letters", letters * 2 < solid),
        Rule("shouting", only(r"\P{Lu}+") * 2 > letters),
        Rule("many_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")) * 10 > solid),
        Rule("endless_words", solid > 30 * (F.length(text) - solid + 1)),
        Rule("one_character_run", text.rlike(r"([^\x20\x09-\x0D_=*.-])\1{49}")),
    ]


def ordered(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on the first ``sample_rows`` rows, best first."""
    sample = saved(docs.limit(sample_rows), "rule-sample")
    gain = {}
    for rule in rules:
        begun = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
        gain[rule.name] = share / (time.perf_counter() - begun)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def rejected(rules: Sequence[Rule]) -> Column:
    """True where a rule rejects; later rules are not computed then."""
    cascade = F.when(F.coalesce(rules[0].rejects, F.lit(False)), True)
    for rule in rules[1:]:
        cascade = cascade.when(F.coalesce(rule.rejects, F.lit(False)), True)
    return cascade.otherwise(False)


def _joined(step: int) -> Column:
    return F.transform("_hashes", lambda h, i: F.xxhash64(h, F.get("_hashes", i + step)))


@sets_aside
def with_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    ``n_repeat_words`` counts the words inside 8-word windows that occur more
    than once in the text.  Windows are compared by hash; equal ones lie side
    by side once sorted, so the work grows with the length of the text and not
    with its square.  A null text has no words.
    """
    text = text_of()
    split = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "_lines": lines,
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    windows = counted.drop("_words", "_lines")
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words, each from two of the last
        windows = windows.withColumn("_hashes", _joined(step))
    windows = windows.withColumn("_windows", F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = windows.drop("_hashes").withColumn(
        "_by_hash",
        F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))),
    )
    beside = lambda window, i: (window["hash"] == F.get("_by_hash", i)["hash"])
    again = F.filter("_by_hash", lambda w, i: F.coalesce(beside(w, i - 1), F.lit(False)) | F.coalesce(beside(w, i + 1), F.lit(False)))
    found = by_hash.drop("_windows").withColumn("_again", F.sort_array(F.transform(again, lambda w: w["start"])))
    covered = F.aggregate(
        "_again",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda seen, start: F.struct(
            (start + WINDOW).alias("end"), (seen["words"] + start + WINDOW - F.greatest(start, seen["end"])).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_by_hash", "_again")


@sets_aside
def judged(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each document.

    Documents of fewer than 20 words, or with more than 30 % of their words in
    repeated windows, fail at once; the cascade of ``rules`` decides on the
    others.  Columns of those names are replaced; an empty table stays empty.
    """
    rules = ordered(docs, rules or text_rules())
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        with_measures(docs)
        .withColumn("base_failed", base)
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(rules)))
    )
