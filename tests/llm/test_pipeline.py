"""The whole pipeline over a small folder of tables."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_pipeline_stages(spark, odd_tables):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.saved(stage(spark, docs, odd_tables), "stage")
        assert left.columns == columns, name
        assert 0 < left.count(), name
        assert left.join(docs, "doc_id", "left_anti").where("doc_id is not null").isEmpty(), name
        docs = left
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_tables)
    assert tokens.agg(F.min("decodes")).first()[0] and tokens.count() == docs.count()


def test_tokens_take_one_python_worker_per_task(spark, odd_tables, capsys):
    import corpus_pipeline

    corpus_pipeline.tokenized(spark, spark.read.parquet(f"{odd_tables}/documents.parquet"), odd_tables).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
