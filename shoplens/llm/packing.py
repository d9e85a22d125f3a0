"""Packing documents into training sequences by minimum bin slack.

Pieces of the same length are interchangeable, so the packing is planned on the number of
pieces of each length: at most as many numbers as a sequence has tokens, whatever the size of
the corpus. Each sequence takes the longest piece left and, by a subset-sum over the lengths
left, the fullest combination that fits beside it. The same combination repeats while its
pieces last. Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.work import written
from shoplens.session import ship_package

SEPARATOR = 0
#: Distinct words whose ids a Python worker remembers (some 150 bytes each).
REMEMBERED_WORDS = 750_000
#: Bytes of token ids that a task gathers before it passes them on.
BATCH_BYTES = 1 << 23
#: A word and the marks at its end, which the tokenizer keeps apart.
MARKED_WORD = re.compile(rb"(.*[a-z0-9])([!-/:-@\[-`{-~]+)", re.DOTALL)


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, encoded on first use.

    Suits tokenizers that drop white space and ignore the case of A-Z: the ids of a text are
    then those of its words in a row, and most words of a corpus are repeats.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.encode = tokenizer.encode

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        marked = MARKED_WORD.fullmatch(word)
        if marked and b"<|" not in word:  # not part of a special token
            out = self[marked[1]] + self[marked[2]]
        else:
            ids = self.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            out = np.array(ids, "<u4").tobytes()
        self[word] = out
        return out


_WORD_IDS: dict[int, WordIds] = {}


def _word_ids(definition: str) -> WordIds:
    """One per tokenizer and Python worker, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _WORD_IDS:
        _WORD_IDS.clear()
        _WORD_IDS[key] = WordIds(definition)
    return _WORD_IDS[key]


def _cut(definition: str, capacity: int, with_ids: bool) -> Callable:
    """Texts -> pieces of up to ``capacity`` ids, ranked by length within the task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(definition).__getitem__
        end = np.array([SEPARATOR], "<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in batches:
            gathered = 0
            rows: list[list] = [[] for _ in range(7)]
            texts = pc.fill_null(batch["text"], "").cast(pa.large_binary())
            for row, text in enumerate(texts):
                ids = b"".join(map(ids_of, text.as_py().lower().split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    values = (row, piece, at // 4, length, zlib.crc32(part), seen[length], part)
                    for column, value in zip(rows, values):
                        column.append(value)
                    seen[length] += 1
                gathered += len(ids)
                if gathered >= BATCH_BYTES or row == len(batch) - 1:
                    taken = pa.array(rows[0], pa.int64())
                    columns = [batch["doc_id"].take(taken), pa.array(rows[1], pa.int32()),
                               *(pa.array(c, pa.int64()) for c in rows[2:6]),
                               batch["task"].take(taken)]
                    names = ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"]
                    if with_ids:
                        data = np.frombuffer(b"".join(rows[6]), "<u4").astype(np.int32)
                        bounds = np.concatenate([[0], np.cumsum(rows[3])]).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(bounds, data))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, gathered = [[] for _ in range(7)], 0
    return cut


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths (with their uses) whose sum comes nearest to ``room`` without exceeding it.

    A subset-sum over bit sets: bit s of a set says that some choice sums to s. Longer pieces
    are tried first, so short ones are left for gaps that only they fill.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & mask
            left -= times
            times *= 2
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + times
            at -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, from the number of pieces of each length.

    -> rows (length, first rank, uses per sequence, first sequence, offset) by length and
    rank: pieces of that length from that rank on fill as many sequences as needed in turn.
    """
    left = {length: n for length, n in counts.items() if n}
    rank, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // uses for n, uses in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            uses = chosen[length]
            rows.append((length, rank[length], uses, sequence, offset))
            offset += length * uses
            rank[length] += uses * times
            left[length] -= uses * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(plan: np.ndarray) -> Callable:
    """Global ranks within a length -> sequence and offset."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            _, first, uses, sequence, offset = plan[
                np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            nth = rank - first
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(sequence + nth // uses),
                 pa.array(offset + nth % uses * length)], [*names, "sequence_id", "offset"])
    return place


def pack_sequences(docs: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    -> doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with ``with_ids``
    the piece's token ids (``ids``)

    A document is its token ids and a separator (id 0). Only documents longer than a sequence
    are cut, into full pieces and a rest. ``start`` counts the document's ids before the
    piece, ``offset`` the ids before it in its sequence; ``ids_crc32`` is the checksum of the
    ids as little-endian 32-bit numbers. The tokenizer file, by default ``word_bpe_49k.json``
    in the folder named by TOKENIZER_DIR, must drop white space and ignore the case of A-Z.

    NULL and empty texts are a separator alone. NULL or repeated ids are packed row by row;
    other columns are ignored; no rows give no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         F.spark_partition_id().alias("task"))
    columns = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, "
               "start long, length long, ids_crc32 long")
    ids = ", ids array<int>" if with_ids else ""
    pieces = written(source.mapInArrow(_cut(definition, capacity, with_ids),
                                       f"{columns}, rank long, task int{ids}"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    #: Pieces of a length are ranked task by task.
    before = by_task.selectExpr(
        "length", "task", "sum(n) over (partition by length order by task) - n as earlier")
    ranked = pieces.join(before, ["length", "task"]).withColumn(
        "rank", F.col("rank") + F.col("earlier"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return ranked.select(*names, "rank").mapInArrow(
        _place(plan_sequences(counts, capacity)),
        f"{columns}{ids}, sequence_id long, offset long")
