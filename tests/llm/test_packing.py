"""Packed sequences against the tokenizer itself and the fewest sequences possible."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm.packing import fullest, pack_sequences, plan_sequences

SCHEMA = "doc_id long, text string, length string, rank string"


def _rows():
    """Texts made up for the test."""
    rng = random.Random(4)
    words = ["It's", "done.", "ÉTÉ", "x1y2", "<|endoftext|>", "ΣΑΣ", "***", "naïve", "áb",
             "the", "\x1c", "c　d", "don't"]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.choice([0, 1, 5, 60, 700])))
             for _ in range(150)]
    return [(i, t, "l", "r") for i, t in enumerate(texts)] + [
        (500, None, "l", "r"), (501, "", "l", "r"), (7, "twice", "l", "r"), (7, "twice", "l", "r"),
        (None, "no id", "l", "r"), (502, "long words " * 9000, "l", "r")]


def test_pieces_are_the_tokens_of_whole_documents(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows, capacity = _rows(), 256
    expected, total = [], 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start:start + capacity]
            expected.append((doc_id, piece, start, len(part),
                             zlib.crc32(np.array(part, "<u4").tobytes()), part))
    found = pack_sequences(spark.createDataFrame(rows, SCHEMA), capacity, with_ids=True).collect()
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.ids)
                            for r in found))) == sorted(map(str, expected))
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= -(-total // capacity) + 1


def test_no_rows(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fullest_combination_is_best():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randrange(2, 40) for _ in range(rng.randrange(0, 9))]
        room = rng.randrange(0, 90)
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums}
        chosen = fullest({n: items.count(n) for n in items}, room)
        assert all(items.count(n) >= uses for n, uses in chosen.items())
        assert sum(n * uses for n, uses in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("counts", [{}, {5: 1}, {10: 3}, {7: 1000, 3: 1, 10: 2}])
def test_plan_places_every_piece(counts):
    plan = plan_sequences(counts, 10)
    for length, n in counts.items():
        assert plan[plan[:, 0] == length][0, 1] == 0 and n > plan[plan[:, 0] == length][-1, 1]
