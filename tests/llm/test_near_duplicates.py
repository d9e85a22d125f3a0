"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from shoplens.operators.components import connected_components
from shoplens.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, source string, node string, content string"


def _runs(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_force(rows):
    """(doc_id, set size, component) by comparing all pairs."""
    sets = [_runs(r[1]) for r in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                label[top(i)] = top(j)
    smallest = {}
    for i, row in enumerate(rows):
        smallest[top(i)] = min(smallest.get(top(i), row[0]), row[0])
    return sorted((r[0], len(sets[i]), smallest[top(i)]) for i, r in enumerate(rows))


def _documents():
    """Texts made up for the test: copies, edited copies, chains of edits, short and odd ones."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(rng.choice([1, 3, 12])):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                edited[rng.randrange(len(edited))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(edited))
            if rng.random() < 0.3:
                base = edited
    texts.append("long " * 30000)
    ids = rng.sample(range(10000), len(texts))
    return [(i, t, "s", "x", "y") for i, t in zip(ids, texts)]


@pytest.mark.parametrize("limits", [{}, {"small_bucket": 1, "block_rows": 4},
                                    {"small_bucket": 1, "block_shingles": 200}])
def test_groups_equal_brute_force(spark, limits):
    rows = _documents()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), **limits).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == _brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven eight"
    rows = [(3, text, "a", None, None), (3, text, "a", None, None), (5, text.upper(), "b", None, None),
            (None, text, "c", None, None), (7, None, None, None, None), (8, "", None, None, None),
            (None, "alone", None, None, None), (None, "alone", None, None, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "source", "node", "content"]
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(map(str, [
        spark.createDataFrame([r[:2]], "doc_id long, text string").first()
        for r in (rows[0], rows[4], rows[5], rows[6])]))


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(40, 3), (5, 5)]
    star = [(100, 100 + i) for i in range(1, 50)]
    links = spark.createDataFrame(chain + star + star, "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}


def test_one_of_each_group_stays_if_ids_are_shared_or_missing(spark):
    words = [f"w{i}" for i in range(200)]
    groups = {doc_id: [" ".join([f"{doc_id}{w}" for w in words] + [f"end{i}"]) for i in range(3)]
              for doc_id in (1, 2, None)}
    rows = [(doc_id, text) for doc_id, texts in groups.items() for text in texts]
    rows += [(None, " ".join(f"other{w}" for w in words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == [1, 2, None, None]
