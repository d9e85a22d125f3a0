"""A distributed positional inverted index, and the search for benchmark passages in it.

The corpus is cut into segments of a few megabytes. For each, the index stores the postings of
every word: the sorted places where it stands. A phrase is searched from its rarest word: its
postings, less the word's offset in the phrase, are where the phrase may start, and the postings
of the next rarer words are intersected with them until few or none are left. Postings that are
a few places off give the passages that come close to the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType

from shoplens.llm.wordhash import buffers, slices, word_hashes
from shoplens.llm.work import written
from shoplens.session import ship_package

#: Bytes between words: all of ASCII but letters and digits.
GAPS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Places left free between documents, so that no phrase reaches from one into the next.
MARGIN = 64


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) -> one row per segment: its documents, words and their postings."""
    for batch in batches:
        for start, end in slices(batch.column(1)):
            hashes, first = word_hashes(*buffers(batch.column(1)[start:end]), True, GAPS)
            counts = np.diff(first)
            places = np.arange(len(hashes)) + MARGIN * np.repeat(np.arange(end - start), counts)
            order = np.argsort(hashes, kind="stable")
            words, uses = np.unique(hashes, return_counts=True)
            bounds = pa.array([0, end - start], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(bounds, batch.column(0)[start:end]),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64())),
                 *(pa.array([a.tobytes()], pa.binary()) for a in (
                     words, uses.astype(np.int32), places[order].astype(np.int32)))],
                ["ids", "n_words", "words", "uses", "places"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of all words of ``docs`` to the shared work folder.

    -> segment, ids and n_words (one of each per document), and the postings in three columns:
    the hashes of the segment's words in order, how often each is used, and all their places.

    Words are runs of letters, digits and non-ASCII characters, with A-Z read as a-z. A document
    always lies whole in one segment. NULL texts have no words.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = source.select(F.array("doc_id").alias("ids")).schema.add(
        "n_words", ArrayType(LongType()))
    for name in ("words", "uses", "places"):
        schema = schema.add(name, "binary")
    return written(source.mapInArrow(_segments, schema).withColumn(
        "segment", F.monotonically_increasing_id()), "phrase-index")


def _phrases(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, text) -> id and hashes of each run of ``length`` words, or of all if fewer."""
        for batch in batches:
            for start, end in slices(batch.column(1)):
                hashes, first = word_hashes(*buffers(batch.column(1)[start:end]), True, GAPS)
                for row, (a, b) in enumerate(zip(first, first[1:])):
                    runs = [hashes[i:min(i + length, b)].tobytes()
                            for i in range(a, max(b - length, a) + 1)] if b > a else []
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column(0)[start + row], len(runs)),
                         pa.array(runs, pa.binary())], ["item", "phrase"])
    return cut


class PhraseSet:
    """Phrases to search for, as word numbers, and the items that each belongs to."""

    def __init__(self, phrases: list[bytes], items: list[str], length: int, slop: int):
        found, number = np.unique(np.array(phrases, object), return_inverse=True)
        order = np.argsort(number, kind="stable")
        self.items = np.array(items, object)[order]
        self.first_item = np.searchsorted(number[order], np.arange(len(found) + 1))
        self.sizes = np.array([len(p) // 8 for p in found], np.int64)
        hashes = np.zeros((len(found), length), np.uint64)
        for row, phrase in zip(hashes, found):
            row[:len(phrase) // 8] = np.frombuffer(phrase, np.uint64)
        used = np.arange(length) < self.sizes[:, None]
        self.words = np.unique(hashes[used])
        #: Places after the end of a short phrase hold -1.
        self.numbers = np.where(used, np.searchsorted(self.words, hashes), -1)
        self.slop = slop

    def search(self, words: np.ndarray, uses: np.ndarray,
               places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, start and exactness of every near or exact match in a segment."""
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.sizes):
            return none, none, none.astype(bool)
        at = np.minimum(np.searchsorted(words, self.words), len(words) - 1)
        known = words[at] == self.words
        ends = np.cumsum(uses, dtype=np.int64)
        counts = np.append(np.where(known, uses[at], 0), np.iinfo(np.int64).max)
        rarity = counts[self.numbers]
        alive = np.flatnonzero((rarity > 0).all(1))
        slots = np.argsort(rarity[alive], axis=1, kind="stable")
        # Postings as sorted (word, place) pairs, so that one search intersects many lists.
        postings = np.repeat(np.arange(len(words)) << 32, uses) + places
        word = at[self.numbers[alive, slots[:, 0]]]
        n = uses[word].astype(np.int64)
        row = np.repeat(np.arange(len(alive)), n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = places[(ends[word] - n)[row] + nth] - slots[row, 0]
        exact = np.ones(len(row), bool)
        for k in range(1, slots.shape[1]):
            slot = slots[row, k]
            number = self.numbers[alive[row], slot]
            key = (at[number] << 32) + np.maximum(start + slot, 0)
            low = np.maximum(key - self.slop, at[number] << 32)
            near = np.append(postings, -1)[np.searchsorted(postings, low)]
            inside = (near >= low) & (near <= key + self.slop)
            same = np.append(postings, -1)[np.searchsorted(postings, key)] == key
            over = number < 0
            exact &= over | (same & (start + slot >= 0))
            keep = over | inside
            row, start, exact = row[keep], start[keep], exact[keep]
        return alive[row], start, exact


def _spans(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Overlapping spans joined."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    closes = np.append(opens[1:], len(starts)) - 1
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[opens], reach[closes])]


def _matcher(phrases: PhraseSet):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, ids, n_words, *postings in zip(*batch.columns):
                counts = n_words.values.to_numpy()
                phrase, start, exact = phrases.search(*(
                    np.frombuffer(value.as_buffer(), kind)
                    for value, kind in zip(postings, (np.uint64, np.int32, np.int32))))
                first = np.cumsum(counts) - counts + MARGIN * np.arange(len(counts))
                doc = np.searchsorted(first, np.maximum(start, 0), "right") - 1
                spans = [[] for _ in counts]
                items, near = [[] for _ in counts], [[] for _ in counts]
                for row in np.unique(doc):
                    here = doc == row
                    whole = here & exact
                    begin = start[whole] - first[row]
                    if len(begin):
                        spans[row] = _spans(begin, begin + phrases.sizes[phrase[whole]])
                    for kind, chosen in ((items, whole), (near, here)):
                        kind[row] = sorted({item for p in np.unique(phrase[chosen]) for item in
                                            phrases.items[slice(*phrases.first_item[p:p + 2])]})
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(segment, len(counts)), pa.array(np.arange(len(counts)), pa.int32()),
                     ids.values, n_words.values,
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(items, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                    ["segment", "place", "doc_id", "n_words", "spans", "items", "near_items"])
    return match


def find_passages(index: DataFrame, tests: DataFrame, length: int = 10, slop: int = 2,
                  block: int = 200_000, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Find what the indexed documents share with the texts of ``tests``.

    -> doc_id, n_words, n_hit, spans (start and end of shared passages, in words), items,
    near_items

    A phrase is a run of ``length`` words of a test text, or the whole text if it has fewer.
    ``items`` lists the tests (their ids as text, sorted) with a phrase that stands in the
    document word for word; ``near_items`` also those with a phrase whose words all stand within
    ``slop`` places of where it has them. ``n_hit`` counts the document's words in exact matches.

    The phrases are sent to the tasks in blocks of about ``block``; each block reads the index
    once, so tests of any size can be searched. Every document returns one row, also repeated
    ones and those without words, which have no matches. A NULL test id counts as the empty id;
    tests without words match nothing.
    """
    if length + slop >= MARGIN:
        raise ValueError(f"length and slop must be under {MARGIN} together")
    phrases = written(
        tests.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                     F.col(text_col).alias("text"))
        .mapInArrow(_phrases(length), "item string, phrase binary")
        .withColumn("row", F.monotonically_increasing_id()), "test-phrases")
    blocks = -(-phrases.count() // block) or 1
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    found = []
    for number in range(blocks):
        rows = phrases.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).collect()
        chosen = PhraseSet([bytes(r.phrase) for r in rows], [r["item"] for r in rows], length, slop)
        found.append(index.select("segment", "ids", "n_words", "words", "uses", "places").mapInArrow(
            _matcher(chosen), f"segment long, place int, doc_id {id_type}, n_words long, "
            "spans array<struct<start: long, end: long>>, items array<string>, "
            "near_items array<string>"))

    def gathered(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    if blocks == 1:
        matches = found[0]
    else:
        matches = reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            gathered("spans"), gathered("items"), gathered("near_items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast(
        "long").alias("until")), lambda done, span: F.struct(
            (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["until"]), F.lit(0)))
            .alias("n"), F.greatest(done["until"], span["end"]).alias("until")), lambda done: done["n"])
    return matches.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items", "near_items")
