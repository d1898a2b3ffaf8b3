"""Probabilities of page elements against full enumeration, and pages with misleading names.  All pages are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import time

import pytest

from tributary.llm import page_text

PROSE = "A paragraph of ordinary prose that goes on for a while, as an article does. " * 3


def plain_marginals(page, model):
    """Each element's probability, summed over all labellings of the tree."""
    own = [math.exp(sum(model.weights.get(s, 0.0) for s in found)) for found in page_text.signs(page)]
    main = page_text.parts(page)[1]
    total, content = 0.0, [0.0] * len(own)
    for labels in itertools.product((0, 1), repeat=len(own)):
        weight = own[0] if labels[0] else 1.0
        for node in range(1, len(own)):
            below = model.below[labels[page.parents[node]], main[node]]
            weight *= below * own[node] if labels[node] else 1 - below
        total += weight
        content = [c + weight * label for c, label in zip(content, labels)]
    return [c / total for c in content]


def test_messages_give_the_marginals():
    draw = random.Random(6)
    for _ in range(30):
        html = "".join(draw.choice(["<div>", "<section>", "<b>", "</div>", "</b>", "word "]) for _ in range(14))
        page = page_text.read_page(html)
        weights = {sign: draw.uniform(0, 1) for found in page_text.signs(page) for sign in found}  # no sign against content, so no limit applies
        model = page_text.Model(weights, {(0, False): 0.1, (1, False): 0.8, (0, True): 0.5, (1, True): 0.9})
        assert model.content(page) == pytest.approx(plain_marginals(page, model))


@pytest.fixture(scope="module")
def model(spark, sf001):
    return page_text.fit(spark.read.parquet(f"{sf001}/pages.parquet"))


@pytest.mark.parametrize("opening,closing", [
    ('<main class="layout has-sidebar">', "</main>"),
    ('<article class="post comments-open">', "</article>"),
    ('<article id="how-to-share-files">', "</article>"),
    ('<body class="page no-sidebar"><article>', "</article></body>"),
])
def test_a_name_does_not_overrule_a_main_text(model, opening, closing):
    page = f'{opening}<header><h1>Title</h1></header><p>{PROSE}</p><div class="share-buttons">Share this</div>{closing}'
    comments = f'<div class="comments"><article class="comment">{PROSE}</article></div><nav class="site-menu"><a href="/">Home</a></nav>'
    assert model.text(page + comments) == f"Title\n\n{PROSE.strip()}"


def test_time_grows_with_the_page(model):
    begun = time.perf_counter()
    assert model.text("<span>" * 40_000 + "</i>" * 40_000 + "<p>x</p>" * 10_000) is not None
    assert time.perf_counter() - begun < 10
