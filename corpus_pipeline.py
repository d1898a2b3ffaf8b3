"""From raw documents to training tokens, stage by stage.

Each stage reads what the one before it has kept.  ``run`` writes every stage's
result to the shared checkpoint folder, so a failed run loses one stage at most
and no stage is computed twice.

    PYTHONPATH=. python -c "import corpus_pipeline as p; from tributary.session import build_session as b; p.run(b(), 'tables').show()"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import bpe, exact_dedup, mixing, near_copies, toxicity
from tributary.llm.common import saved
from tributary.llm.queries import HELD_OUT
from tributary.sources.tables import read_table

#: Documents are toxic from this probability on.
TOXIC = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = read_table(spark, tables, "labels").where(f"not {HELD_OUT}")
    model = toxicity.fit(docs, labels)
    score = max(docs.columns, key=len) + "_score"  # longer than any name there is
    return toxicity.scored(docs, model, score).where(F.col(score) < TOXIC).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sources in their target shares; documents are repeated or left out for that."""
    return mixing.mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.round_trip(docs, ranks)
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
