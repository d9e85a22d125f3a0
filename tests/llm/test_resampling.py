"""Resampling toward a target: CRCs of n-grams, weights and ranks, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm.resampling import ngram_crcs, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def odd_texts(rng, n):
    def text():
        return "".join(rng.choices("abAB é9İ_-\t\n😀.", k=rng.choice([0, 1, 5, 60, 300])))
    return [text() for _ in range(n)] + [None, "", " ", "x" * 70_000, "One two  THREE"]


@pytest.mark.parametrize("longest", [1, 3])
def test_ngram_crcs_equal_those_of_the_joined_words(longest):
    texts = odd_texts(random.Random(longest), 60)
    crcs, owner, n_words = ngram_crcs(pa.array(texts, pa.string()), longest)
    found = sorted(zip(owner.tolist(), crcs.tolist()))
    want = sorted((i, crc32(" ".join(w[a:a + n]).encode()))
                  for i, w in enumerate(map(words, texts))
                  for n in range(1, longest + 1) for a in range(len(w) - n + 1))
    assert found == want
    assert n_words.tolist() == [len(words(t)) for t in texts]
    assert len(ngram_crcs(pa.array([], pa.string()), longest)[0]) == 0


def plain_resample(docs, target, percent, buckets, least_words):
    features = {i: [crc32(w.encode()) % buckets for w in words(t)] for i, t in docs}
    s = Counter(b for f in features.values() for b in f)
    t = Counter(crc32(w.encode()) % buckets for text in target for w in words(text))
    big_s, big_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log(
            (t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))

    rows = {}
    for i, found in features.items():
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), None]
    long_enough = sorted((i for i in rows if rows[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[:len(long_enough) * percent // 100]):
        rows[i][3] = rank + 1
    return {i: tuple(r) for i, r in rows.items()}


def test_resample_equals_plain_python(spark):
    rng = random.Random(3)
    docs = [(i * 7 % 331, t) for i, t in enumerate(odd_texts(rng, 300))]
    target = odd_texts(rng, 20)
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame([(t,) for t in target], "text string"),
                     percent=30, buckets=50, least_words=5).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == plain_resample(
        docs, target, 30, 50, 5)


def test_odd_tables(spark):
    schema = "text string, doc_id long, score string, buckets string, row int"
    rows = [("a b c d", 1, "x", "y", 1)] * 6 + [(None, None, None, None, None)]
    docs, none = spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)
    found = resample(docs, none, percent=50, least_words=2).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 0, 0, 1, 2, 3]
    assert len({r.score for r in found if r.doc_id}) == 1
    assert resample(none, docs).count() == 0
    assert np.isfinite([r.weight for r in found]).all()
