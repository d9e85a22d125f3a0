"""The document operators applied to a folder of tables.

Each function takes ``(spark, data_dir)``, reads ``documents`` (doc_id, text, lang, source)
whole and returns the lazy result of one operator with its production settings.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm import language_id, quality
from shoplens.llm.line_cleaning import clean_documents
from shoplens.llm.mixing import mix_sources
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack_sequences
from shoplens.llm.phrase_index import build_index, find_passages
from shoplens.llm.pseudonyms import pseudonymised
from shoplens.llm.resampling import resample
from shoplens.llm.secret_scan import KINDS, scan_secrets, span_list
from shoplens.llm.sharding import contiguous_shards
from shoplens.session import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judged_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` judged by a classifier learned from the folder's labelled documents.

    A source is the host of a document, and its edition in a language is the path.
    """
    model = quality.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return quality.classify(docs, model, host=docs["source"], path=docs["lang"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from its text and its site, and whether it stays."""
    return judged_documents(spark, data_dir, table(spark, data_dir, "documents")).select(
        "doc.doc_id", "evidence", "site_share", "quality", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near copies and whether it is the one to keep."""
    return near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of 1.5 times the corpus takes of each document."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", "taken", "shards")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 24 shards of near-equal bytes."""
    return contiguous_shards(table(spark, data_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece of each document with its place in the sequences of 2048 tokens."""
    return pack_sequences(table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether line-first cleaning keeps it."""
    return clean_documents(table(spark, data_dir, "documents"), with_text=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those that are not held out.

    A quarter of the documents, chosen by a checksum of the id, is held out of the training.
    """
    docs = table(spark, data_dir, "documents")

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out), language_id.read_vocabulary())
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, and how many of them its owner alone has.

    A source is the owner; each of its editions in a language is a repository.
    """
    found = scan_secrets(table(spark, data_dir, "documents"), owner=F.col("source"),
                         repository=F.concat_ws("/", "source", "lang"))

    def of_kind(kind: str) -> Column:
        found = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(found).cast("long").alias(f"n_{kind}")

    general = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(span_list(general), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"),
                        "n_shared", "n_live", "most_repositories")


#: The setting that holds the secret key of the pseudonyms.
KEY_SETTING = "spark.shoplens.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the setting, or one that is drawn once and kept in the shared work folder.

    With the kept key, equal values stay linked from run to run, and only who can read that folder
    can reverse the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key:
        return key
    path = f"{shared_dir(spark)}/shoplens/pseudonym-key"
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.mode(
        "ignore").text(path)
    return spark.read.text(path).first()[0]


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymised(table(spark, data_dir, "documents"), pseudonym_key(spark))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark, and all weights."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that stand in a benchmark passage, and the items concerned."""
    found = find_passages(build_index(table(spark, data_dir, "documents")),
                          table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
