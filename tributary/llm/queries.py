"""Each corpus operator over the whole table it is made for, with its usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    bpe, clustering, exact_dedup, language, licenses, mixing, page_text, quality, sharding, toxicity, training_order,
)
from tributary.llm.common import saved
from tributary.sources.tables import read_table


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix takes each document, in words."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(read_table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", taken)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality.judged(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def equal_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copies(read_table(spark, tables, "documents"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of near-equal bytes."""
    placed = sharding.shards(read_table(spark, tables, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scanned(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, tables, "pages")
    texts = page_text.extracted(pages, page_text.fit(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Labels of this third of the documents are kept for testing.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit(docs, read_table(spark, tables, "labels").where(f"not {HELD_OUT}"))
    scores = toxicity.scored(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    tokens = bpe.decoded(bpe.encoded(docs, ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token sequences in training order, written as shard files and read from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = bpe.encoded(read_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return training_order.in_shards(training_order.packed(tokens, end_id=50256, vocabulary=50257))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(f"not {HELD_OUT}"))
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return language.identified(docs.drop("lang"), model).select("doc_id", held_out, "lang_pred", "score", "doubtful")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each vector after five rounds from forty of the vectors."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    centroids = clustering.fit(vectors)
    members = saved(clustering.assigned(vectors, centroids).drop("embedding"), "clustered-vectors")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return clustering.with_inertia(members, centroids).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
