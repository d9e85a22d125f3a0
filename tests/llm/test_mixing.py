"""Source mixes against their targets."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from shoplens.llm import mixing
from shoplens.llm.mixing import mix_sources, mixed_documents, source_targets, split_quotas

SCHEMA = "doc_id long, text string, source string, size long, target string"


def share_out(total, sizes, weights, most):
    """Split ``total`` by weight; what a share can't take goes to the others until none is above."""
    limits = [most * size for size in sizes]
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= limits[i] * weight}
        for i in full or open_:
            shares[i] = limits[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ -= full
    return shares


def _documents(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 90)), source, 1, "x")
            for i, source in enumerate(["a"] * 300 + ["b"] * 60 + ["c"] * 10 + [None] * 40)]
    rows += [(None, "no id", "a", 1, "x"), (5, None, "b", 1, "x"), (6, "", None, 1, "x"),
             (7, "same row", "c", 1, "x"), (7, "same row", "c", 1, "x"), (8, None, "empty", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_every_source_ends_as_near_its_target_as_whole_documents_allow(spark):
    docs, rows = _documents(spark)
    mix = mix_sources(docs, shards=8).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "taken", "shards").collect()
    assert len(mix) == len(rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for row in mix:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        longest[row.source] = max(longest[row.source], row["size"])
        assert row.taken == len(row.shards) * row["size"] and len(row.shards) <= 2
        assert all(0 <= shard < 8 for shard in row.shards)
    for row in mix:
        assert row.source_size == sizes[row.source]
        assert 2 * abs(taken[row.source] - round(row.target)) <= longest[row.source]
    names = ["a", "b", "c", "empty", None]
    expected = share_out(1.5 * sum(sizes.values()), [sizes[n] for n in names], [3, 1, 2, 3, 1], 2)
    assert {r.source: r.target for r in mix} == pytest.approx(dict(zip(names, expected)))
    again = mix_sources(docs, shards=8).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "taken", "shards").collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))


def test_the_mix_repeats_rows_and_keeps_columns(spark):
    docs, _ = _documents(spark)
    taken = defaultdict(int)
    for row in mix_sources(docs, shards=4).collect():
        taken[row.doc.doc_id, row.doc.source] += row.taken
    mixed = mixed_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for row in mixed.collect():
        words[row.doc_id, row.source] += len((row.text or "").split())
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in taken.items() if v}


def test_no_text_is_cut(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(1 + i * 37 % 400)) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "abc"[i % 3], 1, "x") for i, t in enumerate(texts)], SCHEMA)
    mixed = mixed_documents(docs, shards=4).collect()
    assert len(mixed) > 120 and all(row.text == texts[row.doc_id] for row in mixed)


@pytest.mark.parametrize("size, times", [(300, 1), (500, 2)])
def test_the_last_document_is_taken_whole_or_not_at_all(spark, size, times):
    # Source a should give 1462 words beside 300 of source b, and 1687 words beside 500.
    rows = [(1, "w " * 1000, "a", 1, "x"), (2, "w " * size, "b", 1, "x")]
    found = {r.doc.doc_id: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].taken == times * 1000 and len(found[1].shards) == times


def test_targets_equal_resharing_in_turn(spark):
    rng = np.random.default_rng(4)
    for sizes in ([100], [10, 90], [0, 0], rng.integers(0, 50, 40) ** 3, [7] * 9):
        sizes = [int(n) for n in sizes]
        rows = [(f"s{i:03d}" if i else None, n) for i, n in enumerate(sizes)]
        found = source_targets(spark.createDataFrame(rows, "source string, size long"), (3, 1, 2), 1.5, 2).collect()
        order = [*range(1, len(sizes)), 0]  # NULL comes last
        want = share_out(1.5 * sum(sizes), [sizes[i] for i in order], [(3, 1, 2)[k % 3] for k in range(len(sizes))], 2)
        assert {r.source: r.target for r in found} == pytest.approx(
            {rows[i][0]: target for i, target in zip(order, want)})


def test_every_shard_mixes_nearly_all_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1 << 18)
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    shards = defaultdict(Counter)
    for row in mix_sources(docs).select("doc.source", "size", F.explode("shards").alias("shard")).collect():
        shards[row.shard][row.source] += row["size"]
    n_sources = docs.select("source").distinct().count()
    assert len(shards) > 10 and n_sources > 10
    assert min(len(found) for found in shards.values()) >= 0.9 * n_sources
    words = [sum(found.values()) for found in shards.values()]
    assert max(words) < 2 * np.median(words)


def test_quotas_are_split_whole():
    quotas = np.array([1000, 10, 0, 333])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(0) == quotas).all()
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 3


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
