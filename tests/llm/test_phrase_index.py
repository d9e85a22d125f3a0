"""Benchmark passages found through the index, against a plain search in word lists."""

import random
import re

import pytest

from shoplens.llm.phrase_index import build_index, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def phrases_of(text, length):
    w = words(text)
    return {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()


def plain_search(docs, tests, length):
    wanted = [(str(i), p) for i, t in tests for p in phrases_of(t, length)]
    out = []
    for doc_id, text in docs:
        w, hit, items = words(text), set(), set()
        for item, phrase in wanted:
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at:at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    items.add(item)
        out.append((doc_id, len(w), len(hit), tuple(sorted(items))))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [200_000, 60])
def test_exact_matches_equal_a_plain_search(spark, block):
    rng = random.Random(block)

    def text(n):
        return "".join(rng.choice(["a", "b", "C", "é", "d9", "x_y", "😀"]) + rng.choice([" ", ". ", "\n"])
                       for _ in range(n))
    tests = [(i, text(rng.choice([0, 1, 2, 4, 9]))) for i in range(25)] + [(None, None), (3, "a b c a")]
    docs = [(i, text(rng.choice([0, 1, 3, 30, 200]))) for i in range(80)] + [(5, "A-b"), (None, None), (5, "A-b")]
    docs += [(200 + i, "zz " * i + (tests[i][1] or "") + " zz") for i in range(20)]
    tests = [(i if i is not None else "", t) for i, t in tests]
    found = find_passages(
        build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)),
        spark.createDataFrame([(str(i), t) for i, t in tests], "item_id string, text string"),
        length=4, slop=0, block=block).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found), key=str) == \
        plain_search(docs, tests, 4)
    assert all(r["items"] == r.near_items for r in found)


def test_near_matches_and_places(spark):
    test = "one two three four five six seven eight nine ten"
    docs = [(1, f"Intro words. {test.upper()}!"), (2, "one two three four FIVE extra six seven eight nine ten"),
            (3, "ten nine eight seven six five four three two one"), (4, "one two three four five"),
            (5, test[:30]), (6, test[30:])]
    found = {r.doc_id: r for r in find_passages(
        build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)),
        spark.createDataFrame([(7, test)], "item_id long, text string")).collect()}
    assert [tuple(s) for s in found[1].spans] == [(2, 12)] and found[1].n_hit == 10
    assert found[2].n_hit == 0 and found[2].near_items == ["7"]
    assert not any(found[i].near_items for i in (3, 4, 5, 6))


def test_very_long_texts_and_empty_tables(spark):
    schema = "doc_id string, text string, words int, item_id long, segment string"
    long = "w " * 1_500_000 + "the last words"
    docs = spark.createDataFrame([("a", long, 1, 2, "x"), ("b", "", None, None, None)], schema)
    none = spark.createDataFrame([], schema)
    found = {r.doc_id: r for r in find_passages(build_index(docs), spark.createDataFrame(
        [(1, "The last, words")], "item_id long, text string")).collect()}
    assert (found["a"].n_words, found["a"].n_hit, found["b"].n_words) == (1_500_003, 3, 0)
    assert [r.n_hit for r in find_passages(build_index(docs), none).collect()] == [0, 0]
    assert find_passages(build_index(none), docs).count() == 0
