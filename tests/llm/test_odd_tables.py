"""Every text operator and pipeline stage on a table without rows, and on one with nulls in every column."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from editsurge.llm import  quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up rows: all null, repeated, empty and blank.
ODD = [(None, None, None, None, None), (None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0), (2, " \n", "xx", "s", 2)]


def learned_toxicity(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "nulls"])
def test_stages_keep_the_columns(spark, tmp_path, rows):
    spark.createDataFrame([(0, "an item of the benchmark to look for")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, os.fspath(tmp_path))
        assert out.columns == docs.columns and out.count() <= len(rows), name
    packed = corpus_pipeline.pack_windows(spark, docs, os.fspath(tmp_path)).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    assert packed >= len(rows) and (packed > 0) == bool(rows)  # an empty text is its end id
