"""Toxic passages against their plain definition, and the score on stored labels that the model hasn't seen."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from tributary.llm import queries, toxicity
from tributary.sources.tables import read_table


def plain_passages(scores):
    """The best run of scores, then the best ones left and right of it, and so on."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    return [*plain_passages(scores[: best[2]]), best[0], *plain_passages(scores[best[3] :])]


def test_passages_equal_their_definition():
    draw = random.Random(4)
    for _ in range(200):
        places = sorted(draw.sample(range(30), draw.randint(0, 12)))
        weights = [(place, draw.uniform(0.1, 3)) for place in places]
        scores = [-0.5] * 30
        for place, weight in weights:
            scores[place] = weight
        found = toxicity.passages(weights, gap=0.5)
        assert len(found) == len(plain_passages(scores))
        assert all(abs(a - b) < 1e-9 for a, b in zip(found, plain_passages(scores)))


def test_time_grows_with_the_number_of_passages():
    apart = lambda n: [(100 * i, 1.0) for i in range(n)]
    begun = time.perf_counter()
    assert len(toxicity.passages(apart(200_000))) == 200_000
    assert time.perf_counter() - begun < 10


def test_held_out_labels(spark, sf01):
    labels = read_table(spark, sf01, "labels").where("toxic is not null").select("doc_id", "toxic")
    found = queries.toxicity_scores(spark, sf01).join(labels, "doc_id").where("held_out")
    hits, predicted, toxic = found.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert toxic > 50 and hits / toxic >= 0.8 and hits / predicted >= 0.9
