"""Language identification: held-out accuracy on stored documents, and odd texts made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.llm import language, queries
from tributary.sources.tables import read_table

DOCS = "doc_id long, text string, lang string"
WORDS = {"ab": "nabo taki mero sulo", "cd": "xyrr vwekk qhhz zjjy", "Ω": "λόγος καιρός νόμος"}


def model(spark):
    rows = [(i, f"{words} {words.split()[i % 3]}", lang) for lang, words in WORDS.items() for i in range(30)]
    return language.fit(spark.createDataFrame([*rows, (1, None, "ab"), (2, "nabo", None), (3, "...", "ab")], DOCS))


def test_held_out_documents(spark, sf001):
    lang = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = queries.languages(spark, sf001).join(lang, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, doubtful, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("doubtful").cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.98 and doubtful < 0.2


def test_odd_texts(spark):
    long = "taki " * 200_000
    texts = [None, "", "12 !? \n", "nabo", "NABO TAKI", "λόγος", "vwekk", "漢字漢字", long, long]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], DOCS).selectExpr("*", "1 as Score", "'x' as LANG_PRED")
    found = language.identified(docs, model(spark))
    assert sorted(found.columns) == ["doc_id", "doubtful", "lang", "lang_pred", "score", "text"]
    rows = found.orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows if r.doc_id != 7] == ["und", "und", "und", "ab", "ab", "Ω", "cd", "ab", "ab"]
    assert all(0 <= r.score <= 1 for r in rows) and [r.score for r in rows[:3]] == [0, 0, 0]
    assert rows[7].doubtful and rows[7].lang_pred in WORDS


def test_long_texts_are_counted_whole():
    text = "abc déf " * 100_000
    counts = language.letter_sequences([text, "abc déf "])
    assert (counts[0] == counts[1] * 100_000).all()


def test_without_labelled_texts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert language.identified(empty, language.fit(empty)).count() == 0
    some = spark.createDataFrame([(1, "abc", None)], DOCS)
    assert [tuple(r) for r in language.identified(some, language.fit(some)).select("lang_pred", "score").collect()] == [("und", 0.0)]
