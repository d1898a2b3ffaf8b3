"""Mix document sources to target weights by repeating or thinning them.

Each source gets a share of the corpus by weight.  Its repetition rate is the
target divided by its present size: every document is taken floor(rate) times,
and once more with a probability equal to the fraction that is left.  The draw
is a hash of the document's id, so reruns take the same documents.

Texts never move between executors: only sizes per source and hash bin are
shuffled, and the small table of rates comes to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import saved, sets_aside, text_of, with_totals_before, word_count

#: The draw is uniform over this many bins.
DRAW_BINS = 1024
#: Up to so many sources, the table of rates is broadcast (some 100 bytes a source).
BROADCAST_SOURCES = 200_000


def draw_bin(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(DRAW_BINS)).cast("int")


def targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn.  Targets
    add up to the corpus size; none exceeds ``max_repeats`` times its source,
    and what such a source leaves goes to the others by weight.  The common
    level is the largest one that any source sees once all sources that fill
    up earlier are served, so one ordered pass finds it.
    """
    one = sources.withColumns({"_null": F.col("source").isNull(), "_one": F.lit(1)})
    ranked = with_totals_before(one, ["_null", "source"], ["_one"], "mix-rank")
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    capped = ranked.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.col("_one_before") % len(weights) + 1).cast("int")).cast("long").alias("_weight"),
        (F.col("source_size") * max_repeats).alias("_cap"),
    ).withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    filled = saved(with_totals_before(capped, ["_full_at", "source"], ["_cap", "_weight"], "mix-fill"), "mix-levels")
    whole = filled.agg(F.sum("source_size").alias("size"), F.sum("_weight").alias("weight")).first()
    level = filled.agg(
        F.max((F.lit(whole["size"] or 0) - F.col("_cap_before")) / (F.lit(whole["weight"] or 1) - F.col("_weight_before")))
    ).first()[0]
    target = F.least(F.col("_cap").cast("double"), F.lit(float(level or 0)) * F.col("_weight"))
    return filled.select("source", "source_size", target.alias("target"))


def rates(docs: DataFrame, size: Column, weights: Sequence[int], max_repeats: int, seed: int) -> DataFrame:
    """Per source: size, target, whole copies, and the draw below which one more is taken.

    Where a source has few or very uneven documents, a draw against the bare
    fraction can miss the target widely.  The bound is therefore the bin edge
    at which the sizes drawn come nearest to the fraction of the source.
    """
    bins = saved(
        docs.select("source", draw_bin(seed).alias("_bin"), size.alias("_size"))
        .groupBy("source", "_bin")
        .agg(F.sum("_size").alias("_size")),
        "mix-bins",
    )
    plan = targets(bins.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_repeats)
    plan = plan.withColumn("_rate", F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(0.0)))
    plan = plan.withColumns({
        "_copies": F.floor("_rate"),
        "_wanted": (F.col("_rate") - F.floor("_rate")) * F.col("source_size"),
    })
    drawn = F.sum("_size").over(Window.partitionBy("source").orderBy("_bin"))
    edges = bins.withColumn("_drawn", drawn).alias("b").join(
        plan.select(F.col("source").alias("_source"), "_wanted"), F.col("source").eqNullSafe(F.col("_source"))
    )
    miss = F.abs(F.col("_drawn") - F.col("_wanted"))
    best = edges.groupBy("_source").agg(
        F.when(F.min(miss) < F.first("_wanted"), F.min_by(F.col("_bin") + 1, F.struct(miss, "_bin")))
        .otherwise(0)
        .alias("_below")
    )
    return saved(
        plan.join(best, F.col("source").eqNullSafe(F.col("_source"))).select(
            F.col("source").alias("_source"), "source_size", "target", "_copies", "_below"
        ),
        "mix-rates",
    )


@sets_aside
def with_copies(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[int] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``size`` defaults to the number of words.  A null source is a source of its
    own; documents without words count for nothing; repeated rows draw alike.
    Columns of those names are replaced.  An empty table stays empty.
    """
    size = word_count(text_of()) if size is None else size
    plan = rates(docs, size, weights, max_repeats, seed)
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    sized = docs.withColumn("size", size).drop("source_size", "target", "copies")
    copies = F.col("_copies") + (draw_bin(seed) < F.col("_below")).cast("long")
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies)
        .drop("_source", "_copies", "_below")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it is taken."""
    taken = with_copies(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text", "source"), **options)
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
