"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.session import written
from tests.conftest import data_root


def test_stages_keep_columns_and_rows(spark):
    base = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({"score": F.lit("own"), "row": F.lit(1)})
    for name, stage in corpus_pipeline.STAGES:
        out = written(stage(spark, docs, base), name)
        assert out.select(docs.columns).exceptAll(docs).count() == 0
        assert 0.7 * docs.count() < out.count() <= docs.count()
        docs = out
    assert docs.filter("text is not null and pieces is null").count() == 0


def test_stages_accept_no_rows(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf_small), name)
        assert docs.count() == 0
