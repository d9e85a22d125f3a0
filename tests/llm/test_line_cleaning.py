"""Line rules and text measures against plain counting."""

import random
from collections import Counter

import pytest

from shoplens.llm.line_cleaning import clean_documents, line_fault

SCHEMA = "doc_id long, text string, kept string"


def _measures(text):
    words = (text or "").encode().split()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
              for k in range(8)}
    lines, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            repeated += line in lines
            lines.add(line)
    return (len(words), sum(len(w.decode()) for w in words),
            sum((text or "").count(c) for c in "#*$%&|<>"), repeated, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures_equal_plain_counting(spark):
    rng = random.Random(8)
    words = ["ab", "é|", "c#", "\xa0", "d\x1c", "long", "***"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(n))
             for n in [1, 7, 8, 9, 30, 200] * 10]
    texts += [None, "", " \n ", "same eight words are in this line now\n" * 3, "w " * 200000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (3, texts[3], "x")]
    found = clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in found))) == sorted(
        map(str, ((i, *_measures(t)) for i, t, _ in rows)))
    assert not any(r.kept and r.base_failed for r in found)
    assert clean_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bad_lines_go_and_documents_of_bad_lines_too(spark):
    good = "\n".join(f"This is sentence number {i} of a fine text about things." for i in range(5))
    menu = "Home | News | Sport | Weather | Travel | Money | Contact"
    rows = [(1, f"{menu}\n{good}\nAll rights reserved.\n{good}", "x"),
            (2, "\n".join(f"{menu} {i}" for i in range(9)) + "\nOne fine sentence is here.", "x")]
    found = {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].clean_text == good and found[1].n_dup_lines == 5
    assert not found[2].kept


@pytest.mark.parametrize("line, fault", [
    ("A plain sentence ends here.", None), ("no end but enough words to be text", None),
    ("abc*** def### ghi$$$", "symbols"), ("a | b | c | d | e", "navigation"),
    ("THIS IS ALL VERY LOUD TEXT", "capitals"), ("Licensed under the MIT licence.", "boilerplate"),
    ("This work is licensed under the GNU General Public License, version 3.", "boilerplate"),
    ("Licensed under CC BY-NC 4.0.", "boilerplate"), ("Copyright ©2024 Shop", "boilerplate"),
    ("See the catalog in print.", None), ("Their blog in French.", None), ("An éshare onstor.", None),
    ("The firm won a large market share on the strength of its new phones.", None),
    ("go go go go go now now now", "stutter"), ("Next page", "no sentence")])
def test_line_rules(line, fault):
    assert line_fault(line.encode()) == fault
