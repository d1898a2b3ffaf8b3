"""Score texts by their toxic passages.

Every word has a log-odds weight: how much likelier it is in toxic documents.
A linear scan adds weights up along the text, pays a little for each word
without weight, and so finds every passage that scores highest in its
surroundings.  High scores also arise by chance, the more so in long texts;
extreme-value statistics say how often, and a passage counts by how far it
beats that.  Two parameters fitted to the labels turn the logarithm of that sum
into a probability; the sum itself would let a few very long texts decide both.

Inflected and compound words share the weight of their longest known
beginning, so the model also covers words that the labelled texts lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import column_of, map_batches, prepare_workers, saved, with_column

#: The model is fitted on at most so many labelled documents.
LABELLED_DOCUMENTS = 10_000
#: Weight of the Dirichlet prior: pseudo-documents per document with the word.
PRIOR = 0.1
#: A beginning needs so many documents to have a weight of its own.
LEAST_DOCUMENTS = 3
#: Standard errors and log-odds from which a word counts as toxic.  Of the hundreds of
#: thousands of forms tested, chance alone takes thousands past two errors.
LEAST_Z, LEAST_WEIGHT = 3.0, 1.0
#: What a word without weight costs inside a passage.
GAP = 0.05
#: Lengths of the beginnings of words that get weights.
BEGINNINGS = range(9, 3, -1)
#: Added to the evidence before its logarithm is taken.
LEAST_EVIDENCE = 0.01
WORDS = re.compile(r"[^\W_]+")


def forms(word: str) -> list[str]:
    """The whole word and its beginnings, the most specific first."""
    return [word + "$", *[word[:n] for n in BEGINNINGS if n <= len(word)]]


def passages(weights: list[tuple[int, float]], gap: float = GAP) -> list[float]:
    """Scores of all maximal passages, given (place, weight) of the weighted words.

    Each run of words without weight between two weighted ones costs ``gap`` a
    word.  A new word joins earlier passages as long as that makes both better
    than they are alone.
    """
    found: list[tuple[float, float, int]] = []  # the running sum before and after each passage, and the last one that starts lower
    total, last = 0.0, None
    for place, weight in weights:
        if last is not None:
            total -= gap * (place - last - 1)
        last = place
        left, right = total, total + weight
        total = right
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][0] >= left:  # whatever stands between starts no lower than found[at]
                at = found[at][2]
            if at < 0 or found[at][1] >= right:
                found.append((left, right, at))
                break
            left = found[at][0]
            del found[at:]
    return [right - left for left, right, _ in found]


@dataclass
class Model:
    """Weights of toxic word forms; forms with weight 0 shield words from their beginnings' weights."""

    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = -1.0

    def evidence(self, text: str | None) -> float:
        """Sum over passages of log(1 + exp(score) / words).

        A passage of score s arises by chance about words * exp(-s) times.
        """
        words = WORDS.findall((text or "").lower())
        known: dict[str, float] = {}
        places = []
        for place, word in enumerate(words):
            weight = known.get(word)
            if weight is None:
                weight = known[word] = next((self.weights[f] for f in forms(word) if f in self.weights), 0.0)
            if weight:
                places.append((place, weight))
        return sum(float(np.logaddexp(0.0, s - math.log(len(words)))) for s in passages(places))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log(evidence + LEAST_EVIDENCE) + self.intercept, -30, 30)))


def _count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 500):  # bounds the counters
            counts = (Counter(), Counter())
            for text, toxic in batch[["text", "toxic"]].iloc[first : first + 500].itertuples(index=False):
                words = set(WORDS.findall((text or "").lower()))
                counts[int(toxic)].update({form for word in words for form in forms(word)})
            every = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"form": every, "clean": [counts[0][f] for f in every], "toxic": [counts[1][f] for f in every]})


def _weights(labelled: DataFrame, clean: int, toxic: int) -> dict[str, float]:
    """Log-odds with a Dirichlet prior in proportion to each form's documents."""
    share = toxic / (clean + toxic)
    counted = labelled.mapInPandas(_count_forms, "form string, clean long, toxic long")
    counted = counted.groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = saved(counted.where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS), "word-forms")
    prior = PRIOR * (F.col("clean") + F.col("toxic"))
    in_toxic, in_clean = F.col("toxic") + prior * share, F.col("clean") + prior * (1 - share)
    rest_toxic = F.lit(toxic * (1 + PRIOR)) - in_toxic + 1
    rest_clean = F.lit(clean * (1 + PRIOR)) - in_clean + 1
    weight = F.log(in_toxic / rest_toxic) - F.log(in_clean / rest_clean)
    scored = counted.select("form", weight.alias("weight"), (weight / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"))
    signal = (F.col("z") > LEAST_Z) & (F.col("weight") > LEAST_WEIGHT)
    found = {r["form"]: r["weight"] for r in scored.where(signal).collect()}
    if not found:
        return {}
    starts = F.explode(F.array_distinct(F.array(*[F.left("form", F.lit(n)) for n in BEGINNINGS])))
    toxic_forms = scored.where(signal).select(F.col("form").alias("start"))
    shields = scored.where(~signal).select("form", starts.alias("start")).join(toxic_forms, "start").select("form").distinct()
    return {r["form"]: 0.0 for r in shields.collect()} | found


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> Model:
    """Fit a model on documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``most`` labelled ids are used, chosen by hash.  Without labels of
    both kinds the model knows no toxic words and scores every text alike.
    """
    prepare_workers(docs.sparkSession)
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Model({})
    model = Model(_weights(labelled, sizes[0], sizes[1]))
    seen = labelled.mapInPandas(
        lambda batches: (pd.DataFrame({"evidence": b["text"].map(model.evidence), "toxic": b["toxic"]}) for b in batches),
        "evidence double, toxic int",
    ).toPandas()
    x, y = np.log(seen["evidence"].to_numpy(float) + LEAST_EVIDENCE), seen["toxic"].to_numpy(float)
    design, theta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):  # Newton steps; a small penalty keeps separable labels finite
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * theta)
        theta += np.clip(step, -2, 2)
    model.slope, model.intercept = float(max(theta[0], 1e-6)), float(theta[1])
    return model


def scored(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add ``column``, the probability from 0 to 1 that the text is toxic.

    Only the text is used.  Null and empty texts score lowest.
    """
    schema = docs.drop(column).withColumn(column, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_of(batch, "text")
            evidence = np.array([model.evidence(text.as_py()) for text in texts], float)
            yield with_column(batch, column, pa.array(model.probability(evidence)))

    return map_batches(docs, score, schema)
