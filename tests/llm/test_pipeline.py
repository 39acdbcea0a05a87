"""The stages of the corpus pipeline on corpora with few or odd labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .texts import documents


@pytest.mark.parametrize("label", [None, "und"])
def test_language_stage_keeps_every_text_with_a_letter(spark, label):
    docs = documents(spark).withColumn("lang", F.lit(label).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    want = [r for r in docs.collect() if any(c.isalpha() for c in r["text"] or "")]
    assert kept.columns == docs.columns and sorted(map(repr, kept.collect())) == sorted(map(repr, want))
