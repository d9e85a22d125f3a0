"""Language identification: exact sums over segmentations and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from shoplens.llm.language_id import (FLOOR, Pieces, identify_languages, piece_uses,
                                      read_vocabulary, text_words, train, word_scores)

VOCABULARY = ["a", "b", "ab", "ba", "aba", "é", "bb"]


def _cuts(word):
    """All ways to cut a word into pieces or single unknown characters."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in VOCABULARY:
            yield from ([word[:end], *rest] for rest in _cuts(word[end:]))
        if end == 1:
            yield from ([None, *rest] for rest in _cuts(word[1:]))


def test_scores_sum_over_all_segmentations():
    rng = np.random.default_rng(3)
    chances = rng.random((len(VOCABULARY), 2)) / 8
    words = ["a", "ab", "abab", "babaab", "éab", "xabx", "bbbb", "abaaba"]
    chance = lambda cut, k: np.prod([FLOOR if p is None else chances[VOCABULARY.index(p), k] for p in cut])
    pieces = Pieces(VOCABULARY)
    expected = [[np.log(sum(chance(cut, k) for cut in _cuts(w))) for k in (0, 1)] for w in words]
    assert word_scores(pieces, words, chances) == pytest.approx(np.array(expected))
    uses = np.zeros(len(VOCABULARY))
    for n, word in enumerate(words):
        cuts = [(cut, chance(cut, 0)) for cut in _cuts(word)]
        for cut, p in cuts:
            for piece in filter(None, cut):
                uses[VOCABULARY.index(piece)] += (n + 1) * p / sum(q for _, q in cuts)
    found = piece_uses(pieces, words, np.arange(1, len(words) + 1), chances[:, 0])
    assert found == pytest.approx(uses)


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out), read_vocabulary(), sample=100)
    found = identify_languages(docs.where(held_out), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 +", "x"), (None, "der und", "x"),
                                 (4, "the" * 50000, "x"), (4, "the and", "x"), (4, "the and", "x")],
                                "doc_id long, text string, score string")
    rows = identify_languages(odd, model).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(empty, VOCABULARY)
    assert identify_languages(empty, model).count() == 0
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, model).first().lang_pred == "und"


def test_long_words_are_scored_in_parts():
    assert text_words("Ab " + "c" * 70) == ["ab", "c" * 31, "c" * 31, "c" * 8]


def test_much_copied_texts_are_learned_once(spark):
    """24 made-up languages, each with one text in thousands of copies."""
    texts = {f"l{i:02d}": " ".join(f"{chr(97 + i)}{chr(97 + (i + k) % 26)}" * 2 for k in range(12)) for i in range(24)}
    rows = [(lang, text) for lang, text in texts.items()]
    copies = spark.createDataFrame(rows, "lang string, text string").crossJoin(spark.range(3000)).drop("id")
    letters = [chr(97 + i) + chr(97 + k) for i in range(26) for k in range(26)] + [chr(97 + i) for i in range(26)]
    model = train(copies, letters)
    found = identify_languages(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    assert all(r.lang_pred == r.doc_id for r in found) and len(found) == 24
