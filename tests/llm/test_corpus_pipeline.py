"""The stages one after the other, on the small documents table."""

import os
import sys
from pathlib import Path

from compare import data_dir

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_last_packs(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, docs, folder), "test-stage")
        assert after.columns == docs.columns
        docs = after
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.where("piece = 0").count() == counts[-1]
    assert packed.where("size(ids) <> length or offset + length > 2048").count() == 0


def test_stages_take_odd_and_empty_tables(spark):
    odd = spark.createDataFrame(
        [(1, None, None, None, None, "x"), (None, "only text", "en", "s", 9, None),
         (2, "", "en", None, 0, "x"), (2, "", "en", None, 0, "x"), (3, "a word", None, "s", 6, "x")],
        "doc_id long, text string, lang string, source string, n_chars long, size string")
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, data_dir("sf0.001")), "test-stage")
    assert docs.count() == 0
