"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns what it
keeps of ``docs`` with the same columns; the last returns the packed sequences. ``data_dir``
holds the labelled ``documents`` that the quality classifier learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.mixing import mixed_documents
from shoplens.llm.near_duplicates import drop_near_duplicates
from shoplens.llm.packing import pack_sequences
from shoplens.llm.pseudonyms import pseudonymised
from shoplens.llm.queries import judged_documents, pseudonym_key, table
from shoplens.llm.work import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return judged_documents(spark, data_dir, docs).where("kept").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonymised(docs, pseudonym_key(spark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions; a document may be taken twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return pack_sequences(docs, with_ids=True)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_copy),
          ("personal_data", hide_personal_data), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, writing the result of each."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
