"""The quality classifier on held-out labels and the shrinking of site shares."""

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir
from shoplens.llm.quality import classify, fit, site_posteriors, text_features, train

SCHEMA = "doc_id long, text string, source string, host string, quality string, evidence string"


def _site(docs):
    return F.col("source"), F.concat_ws("/", "source", "lang")


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    judged = classify(docs, model, *_site(docs)).select("doc.doc_id", "kept").join(
        labels.where(held_out), "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {r.quality: r.kept for r in judged}
    assert share[1] > 0.99 and share[0] < 0.05


def test_odd_rows_pass_through(spark):
    model = fit(text_features_of(["a b c. d e f."] * 20 + ["x*** y### z%%%"] * 20),
                np.r_[np.ones(20), np.zeros(20)])
    rows = [(1, "a b c.", "s", "h", "q", "e"), (1, "a b c.", "s", "h", "q", "e"),
            (None, None, None, None, None, None), (2, "", "s", None, None, None),
            (3, "x*** y###", None, None, None, None), (4, "word " * 100000, "t", "h", "q", "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = classify(docs, model, F.col("source"), F.col("host"))
    found = judged.collect()
    assert sorted(map(str, (tuple(r.doc) for r in found))) == sorted(map(str, rows))
    assert all(0 <= r.quality <= 1 for r in found)
    assert {r.doc.doc_id: r.kept for r in found}[3] is False
    assert classify(docs.limit(0), model, F.col("source"), F.col("host")).count() == 0


def text_features_of(texts):
    import pyarrow as pa
    return text_features(pa.array(texts))


def test_sparse_sites_stay_near_the_general_share(spark):
    rows = [("big-bad", "p", -4.0)] * 400 + [("big-good", "p", 4.0)] * 400 + [("small", "p", -4.0)]
    sites, _ = site_posteriors(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.5)
    share = {r.host: r.host_share for r in sites.collect()}
    assert share["big-bad"] < 0.05 and share["big-good"] > 0.95
    assert share["big-bad"] < share["small"] < 0.5


def test_no_labels_keep_every_document(spark):
    docs = spark.createDataFrame([(1, "x*** y###", "s", "h", "q", "e")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = train(docs, labels)
    assert classify(docs, model, F.col("source"), F.col("host")).first().kept


def test_site_shares_leave_the_document_out(spark):
    """Against plain loops over the other documents, with hosts and paths of a single document."""
    model = fit(text_features_of(["a b c. d e f."] * 20 + ["x*** y### z%%%"] * 20),
                np.r_[np.ones(20), np.zeros(20)])
    rng = np.random.default_rng(2)
    rows = [(i, rng.choice(["a b c. d e f.", "x*** y### z%%%", "a b### c."]), f"path{rng.integers(3)}",
             f"host{rng.integers(6)}", None, None) for i in range(80)]
    rows += [(900, "a b c. d e f.", "only", "good", None, None), (901, "x*** y### z%%%", "only", "bad", None, None)]
    rows = [(r[0], str(r[1]), *r[2:]) for r in rows]
    found = {r.doc.doc_id: r for r in classify(
        spark.createDataFrame(rows, SCHEMA), model, F.col("host"), F.col("source")).collect()}
    odds = np.log(model.prior / (1 - model.prior))
    good = {i: 1 / (1 + np.exp(-r.evidence - odds)) for i, r in found.items()}
    mean = np.mean(list(good.values()))

    def strength(groups, means):
        n = np.array([len(g) for g in groups], float)
        noise = np.array(means) * (1 - np.array(means))
        share = np.array([np.mean(g) for g in groups])
        between = (np.sum(n * (share - means) ** 2) - (noise.sum() - np.sum(n * noise) / n.sum())) / (
            n.sum() - np.sum(n * n) / n.sum())
        return min(1e6, max(1.0, noise.mean() / max(between, 1e-9) - 1))

    host, path = {}, {}
    for i, _, source, name, *_ in rows:
        host.setdefault(name, []).append(i)
        path.setdefault((name, source), []).append(i)
    weight = strength([[good[i] for i in ids] for ids in host.values()], [mean] * len(host))
    shares = {h: (sum(good[i] for i in ids) + mean * weight) / (len(ids) + weight) for h, ids in host.items()}
    inner = strength([[good[i] for i in ids] for ids in path.values()], [shares[h] for h, _ in path])
    for i, _, source, name, *_ in rows:
        near = [good[k] for k in host[name] if k != i]
        same = [good[k] for k in path[name, source] if k != i]
        of_host = (sum(near) + mean * weight) / (len(near) + weight)
        want = (sum(same) + of_host * inner) / (len(same) + inner)
        assert abs(found[i].site_share - np.clip(want, 1e-4, 1 - 1e-4)) < 1e-9
    assert abs(found[900].site_share - mean) < 1e-9 and abs(found[901].site_share - mean) < 1e-9
