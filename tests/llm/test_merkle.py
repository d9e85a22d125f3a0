"""Fingerprints: equal for equal texts only, and different where a text was edited."""

import random

from pyspark.sql import functions as F

from shoplens.llm.merkle import changed_paragraphs, fingerprint, likeness


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    rng = random.Random(9)
    texts = {"".join(rng.choices("ab\n", k=rng.choice([1, 2, 3, 4, 70, 200]))) for _ in range(400)}
    texts |= {"", "\n", "\n\n", "\n\n\n", " ", "é" * 64, "é" * 65, "x" * 300_000, "/,", ",/"}
    rows = [(t,) for t in texts] * 2 + [(None,)]
    prints = spark.createDataFrame(rows, "text string").select("text", fingerprint(F.col("text")).alias("p"))
    counts = prints.groupBy("p").agg(F.count_distinct("text").alias("n"), F.count("*").alias("rows")).collect()
    assert len(counts) == len(texts)
    assert sorted(r["rows"] for r in counts) == [2] * (len(texts) - 1) + [3]


def test_edits_are_found_where_they_are(spark):
    old = "\n\n".join("\n".join(f"Section {s} has a line {p} of its own." for p in range(4)) for s in range(3))
    new = old.replace("Section 1 has a line 2", "Section one has a line 2") + "\nAdded at the end."
    row = spark.createDataFrame([(old, new)], "old string, new string").select(
        fingerprint(F.col("old")).alias("a"), fingerprint(F.col("new")).alias("b")).select(
        likeness(F.col("a"), F.col("b")).alias("near"), likeness(F.col("a"), F.col("a")).alias("same"),
        changed_paragraphs(F.col("a"), F.col("b")).alias("changed")).first()
    assert row.same == 1 and 0.8 < row.near < 1
    assert [tuple(place) for place in row.changed] == [(1, 2), (2, 4)]


def test_short_texts_and_insertions_keep_most_leaves(spark):
    long = " ".join(f"Sentence number {i} tells of a different thing." for i in range(100))
    short = "The harbour was quiet that morning, and nobody saw the boat leave."
    unspaced = "".join(f"第{i}文は、それぞれ違うことを述べている。" for i in range(100))
    pairs = [(unspaced, "新" + unspaced, 0.95), (long, "X" + long, 0.98), (long, "One more word " + long, 0.98),
             (short, short[:len(short) // 2] + "something else entirely follows", 0.3)]
    found = spark.createDataFrame(pairs, "a string, b string, least double").select(
        "least", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).select(
        "least", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert all(r.least <= r.near < 1 for r in found), found


def test_likeness_is_the_share_of_common_leaves(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["harbour", "silent", "morning", "of", "a", "boat"]) for _ in range(rng.randrange(40)))
             for _ in range(60)]
    rows = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string").select(
        fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b")).select(
        "a", "b", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    for row in rows:
        one, other = ({p[i:i + 8] for p in [row[k][64:].replace("/", "").replace(",", "")]
                       for i in range(0, len(p), 8)} for k in ("a", "b"))
        want = 2 * len(one & other) / max(1, len(one) + len(other))
        assert row.near == (1 if row.a == row.b else want)


def test_likeness_of_empty_and_other_texts(spark):
    pairs = [("", "", 1.0), (None, "", 1.0), ("", "a", 0.0), ("a", "b", 0.0), ("\n", "\n\n", 0.0)]
    found = spark.createDataFrame(pairs, "a string, b string, near double").select(
        "near", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect()
    assert [r.found for r in found] == [r.near for r in found]
