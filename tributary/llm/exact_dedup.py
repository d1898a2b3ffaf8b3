"""Exact deduplication that shuffles only rows whose hash may repeat.

A first pass over the hashes counts them in the slots of a Bloom filter and
keeps the bits of those slots that were hit at least twice.  A second pass
holds every row against that filter.  Most rows miss it: no other row can
equal them, and they pass straight through.  Only the rest is shuffled and
grouped by the full SHA-256 hash, which settles the filter's false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import SPACE, saved, text_of

#: The filter has 2**20 words of 64 bits: 16 MB of rows at most when broadcast,
#: however large the corpus.  When it fills up, more rows are shuffled.
FILTER_WORDS = 1 << 20


def text_sha256(text: Column) -> Column:
    """Hash of the text without white space; texts that differ only there are equal."""
    return F.sha2(F.regexp_replace(text, SPACE, ""), 256)


def _slots(df: DataFrame) -> DataFrame:
    """Each hash's word in the filter and the two bits it sets there."""
    slot = F.xxhash64("text_sha256")
    bits = "shiftleft(1L, cast(shiftright(_slot, 40) & 63 as int)) | shiftleft(1L, cast(shiftright(_slot, 50) & 63 as int))"
    return (
        df.withColumn("_slot", slot)
        .withColumns({"_word": F.col("_slot").bitwiseAND(F.lit(FILTER_WORDS - 1)), "_bits": F.expr(bits)})
        .drop("_slot")
    )


def repeat_filter(hashes: DataFrame) -> DataFrame:
    """First pass: a filter (word, bits) of the hashes that may occur more than once."""
    return (
        _slots(hashes)
        .groupBy("_word", "_bits")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where("_hits > 1")
        .groupBy(F.col("_word").alias("_filter_word"))
        .agg(F.bit_or("_bits").alias("_filter_bits"))
    )


def may_repeat(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Second pass: add ``_maybe``, false where no other row can have the same hash."""
    hit = F.col("_filter_bits").bitwiseAND(F.col("_bits")) == F.col("_bits")
    return (
        _slots(rows)
        .join(F.broadcast(found), F.col("_word") == F.col("_filter_word"), "left")
        .withColumn("_maybe", F.coalesce(hit, F.lit(False)))
        .drop("_word", "_bits", "_filter_word", "_filter_bits")
    )


def _order(*tie: str) -> Column:
    """Sorts first the row that stays: the longest original text, then the smallest doc_id; null ids last."""
    return F.struct(-F.col("_chars"), F.col("doc_id").isNull(), "doc_id", *tie)


def copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Null counts as
    the empty text, and all empty texts are equal.  Of rows that repeat
    exactly, one stays.  An empty table gives no rows.
    """
    text = text_of()
    hashed = docs.select("doc_id", text_sha256(text).alias("text_sha256"), F.length(text).alias("_chars"))
    rows = saved(hashed.withColumn("_row", F.monotonically_increasing_id()), "text-hashes")
    marked = may_repeat(rows, saved(repeat_filter(rows), "repeat-filter"))
    alone = marked.where(~F.col("_maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    shared = marked.where("_maybe")
    groups = saved(
        shared.groupBy("text_sha256").agg(
            F.min_by(F.struct("doc_id", "_row"), _order("_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")
        ),
        "copy-groups",
    )
    grouped = shared.join(groups, "text_sha256").select(
        "doc_id", F.col("_keep.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_keep._row")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in :func:`copies`.

    Copies meet in a partial aggregate on each executor first, so a group that
    holds a large part of the corpus shrinks before it is shuffled.
    """
    text = text_of()
    rows = docs.select(
        F.struct(*docs.columns).alias("_doc"), "doc_id", F.length(text).alias("_chars"), text_sha256(text).alias("text_sha256")
    )
    found = saved(repeat_filter(rows.select("text_sha256")), "repeat-filter")
    marked = may_repeat(rows, found)
    kept = marked.where("_maybe").groupBy("text_sha256").agg(F.min_by("_doc", _order()).alias("_doc"))
    return marked.where(~F.col("_maybe")).select("_doc.*").unionByName(kept.select("_doc.*"))
