"""The language of a text, by the nearest of several centroids per language.

A text becomes a vector of its one- to three-letter sequences, weighted by how
rare they are among the labelled texts (TF-IDF).  The labelled texts of each
language are clustered, as news, chat and lists in one language differ, and a
new text gets the language of the centroid with the smallest angle.  Texts
farther from it than the labelled ones ever were are marked as doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.bpe import LETTER, character_classes
from tributary.llm.common import column_of, map_batches, prepare_workers, saved, with_column
from tributary.llm.hashing import mixed

#: The model is fitted on at most so many labelled texts per language.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
#: Letter sequences share so many places of a vector, by hash.
PLACES = 1 << 13
#: Characters and texts worked on at once; longer texts are read in several steps.
STEP_CHARS, STEP_TEXTS = 250_000, 256
UNKNOWN = "und"


def _steps(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """(text, part) in steps of bounded size; each part starts with the two characters before it."""
    step, size = [], 0
    for i, text in enumerate(texts):
        text = "  " + text.lower()
        for first in range(0, len(text) - 2, STEP_CHARS):
            part = text[first : first + STEP_CHARS + 2]
            step.append((i, part))
            size += len(part)
            if size >= STEP_CHARS:
                yield step
                step, size = [], 0
    if step:
        yield step


def letter_sequences(texts: list[str]) -> np.ndarray:
    """Counts of one- to three-letter sequences, a row for each text.

    A sequence may start or end with a gap, which stands for whatever is no
    letter.  Texts without letters have an empty row.
    """
    counts = np.zeros(len(texts) * PLACES, np.float32)
    for step in _steps(texts):
        codes = np.frombuffer("".join(part for _, part in step).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(part) for _, part in step])
        owner = np.repeat([i for i, _ in step], lengths)
        context = np.cumsum(lengths)[:-1]
        counted = np.ones(len(codes), bool)
        for lead in (0, 1):  # the characters before each part only give context
            counted[np.append(0, context) + lead] = False
        codes = np.where(character_classes()[codes] == LETTER, codes, 0).astype(np.uint64)
        one, two = codes[1:-1], codes[:-2]
        last, owner, counted = codes[2:], owner[2:], counted[2:]
        pairs = last | one << np.uint64(21)
        for code, some in ((last, last > 0), (pairs | np.uint64(1 << 63), pairs > 0), (pairs | two << np.uint64(42), (one > 0) & (last + two > 0))):
            some = some & counted
            places = (mixed(code[some]) & np.uint64(PLACES - 1)).astype(np.int64) + owner[some] * PLACES
            low = int(owner[0]) * PLACES
            found = np.bincount(places - low)
            counts[low : low + len(found)] += found
    return counts.reshape(-1, PLACES)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _centroids(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of clusters by angle; each new one starts at the vector farthest from those before."""
    found = _unit(vectors.mean(axis=0, keepdims=True))
    while len(found) < min(count, len(vectors)):
        found = np.concatenate([found, vectors[(vectors @ found.T).max(axis=1).argmin()][None]])
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(axis=1)
        found = _unit(np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(found)]))
    return found


@dataclass
class Model:
    """Centroids with their languages; ``farthest`` is the smallest cosine that a labelled text had to each."""

    languages: list[str] = field(default_factory=list)
    centroids: np.ndarray = field(default_factory=lambda: np.zeros((0, PLACES), np.float32))
    farthest: np.ndarray = field(default_factory=lambda: np.zeros(0))
    rarity: np.ndarray = field(default_factory=lambda: np.ones(PLACES, np.float32))

    def vectors(self, texts: list[str]) -> np.ndarray:
        return _unit(np.log1p(letter_sequences(texts)) * self.rarity)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine from 0 to 1, and whether the text lies within reach of the labelled ones."""
        vectors = self.vectors(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines.max(axis=1).astype(float), 0, 1)
        letters = vectors.any(axis=1)
        languages = [self.languages[i] if known else UNKNOWN for i, known in zip(best, letters)]
        return languages, score, letters & (score >= self.farthest[best])


def fit(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE, clusters: int = CENTROIDS_PER_LANGUAGE) -> Model:
    """Fit a model on the texts of ``docs`` (text, lang); rows without either are left out.

    At most ``most`` texts per language are used, chosen by hash.  The tasks
    count and cluster; the driver gets one row of counts and the centroids.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Hashes are spread evenly: the lowest of them hold twice the texts needed, and only these are sorted.
    share = F.col("texts") / (2 * most)
    counts = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    lowest = texts.join(counts, "lang").where((share <= 1) | (F.col("hash") < -(2.0**63) + 2.0**64 / share))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = saved(lowest.withColumn("place", place).where(F.col("place") <= most).select("lang", "text"), "labelled-languages")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, having = 0, np.zeros(PLACES)
        for batch in batches:
            for first in range(0, len(batch), STEP_TEXTS):
                found = letter_sequences(list(batch["text"].iloc[first : first + STEP_TEXTS])) > 0
                total, having = total + len(found), having + found.sum(axis=0)
        yield pd.DataFrame({"place": np.arange(-1, PLACES), "texts": np.append(total, having).astype(np.int64)})

    sums = {r["place"]: r["texts"] for r in chosen.mapInPandas(count, "place int, texts long").groupBy("place").agg(F.sum("texts").alias("texts")).collect()}
    if not sums.get(-1):
        return Model()
    model = Model(rarity=np.log((1 + sums[-1]) / (1 + np.array([sums[i] for i in range(PLACES)]))).astype(np.float32) + 1)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [model.vectors(list(rows["text"].iloc[i : i + STEP_TEXTS])) for i in range(0, len(rows), STEP_TEXTS)]
        vectors = np.concatenate(parts)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "farthest": []})
        found = _centroids(vectors, clusters)
        cosines = vectors @ found.T
        nearest = cosines.argmax(axis=1)
        farthest = [float(cosines[nearest == i, i].min()) if (nearest == i).any() else 1.0 for i in range(len(found))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype("<f4").tobytes() for c in found], "farthest": farthest})

    found = chosen.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary, farthest double").orderBy("lang", "centroid").collect()
    if found:
        model.languages = [r["lang"] for r in found]
        model.centroids = np.stack([np.frombuffer(r["centroid"], "<f4") for r in found])
        model.farthest = np.array([r["farthest"] for r in found])
    return model


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``doubtful``, in place of columns of these names.

    Only the text is used, all of it.  Texts that are null or have no letter
    get ``und`` and score 0.  Doubtful texts lie farther from their language's
    centroid than any labelled text did.
    """
    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "doubtful": F.lit(True)}
    schema = docs.drop(*[c for c in docs.columns if c.lower() in added]).withColumns(added).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), STEP_TEXTS):
                part = batch.slice(first, STEP_TEXTS)
                languages, score, near = model.predict([t or "" for t in column_of(part, "text").to_pylist()])
                for name, column in (("lang_pred", pa.array(languages)), ("score", pa.array(score)), ("doubtful", pa.array(~near))):
                    part = with_column(part, name, column)
                yield part

    return map_batches(docs, predict, schema)
