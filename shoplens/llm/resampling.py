"""Drawing the documents that look most like a target, by hashed n-grams.

The words of a text, one space between them, are scanned once, keeping the CRC of everything up
to each word. The CRC of any run of words follows from two of these: shifting the earlier one by
the run's length (a multiplication over GF(2)) cancels what stands before the run. CRCs deal the
n-grams into buckets, and how much more often the target fills a bucket than the corpus does is
the gain of its n-grams. Gumbel noise from each id turns the weights into a random draw without
replacement: the highest sums of weight and noise win.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.wordhash import slices
from shoplens.llm.work import written
from shoplens.operators.ranks import total_before
from shoplens.session import ship_package

#: Reads A-Z as a-z and every other ASCII character but digits and letters as a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))
SEGMENT_BYTES = 1 << 20


@cache
def _shift_table(power: int) -> np.ndarray:
    """4 x 256 table: what ``2**power`` zero bytes make of each byte of a CRC."""
    if power:
        bits = shift_once(shift_once(1 << np.arange(32, dtype=np.uint32), power - 1), power - 1)
    else:
        bits = 1 << np.arange(32, dtype=np.uint32)
        for _ in range(8):
            bits = (bits >> 1) ^ np.where(bits & 1, np.uint32(0xEDB88320), np.uint32(0))
    table = np.zeros((4, 256), np.uint32)
    for bit in range(8):
        table ^= np.where(np.arange(256) >> bit & 1, bits[bit::8, None], np.uint32(0))
    return table


def shift_once(crcs: np.ndarray, power: int) -> np.ndarray:
    """The CRCs with ``2**power`` zero bytes behind them, but for the bytes' own CRC."""
    table = _shift_table(power)
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255]
            ^ table[3][crcs >> 24])


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``crcs`` with ``lengths`` zero bytes behind them; shift(crc(a), len(b)) ^ crc(b) is crc(ab)."""
    out = crcs.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        has = np.flatnonzero(lengths >> power & 1)
        out[has] = shift_once(out[has], power)
    return out


def _words(line: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(line):
        end = line.find(b" ", start + SEGMENT_BYTES)
        end = len(line) if end < 0 else end
        yield from line[start:end].split()
        start = end


def ngram_crcs(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRCs of all runs of 1 to ``longest`` words, the text of each, and the words of each text."""
    parts = [t.translate(NORMAL) for t in pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()]
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    letters = np.zeros(len(line) + 2, bool)
    letters[1:-1] = np.frombuffer(line, np.uint8) != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    begin, after = edges[::2], edges[1::2]
    text = np.searchsorted(ends, begin, "right")
    running = np.fromiter(
        accumulate(_words(line), lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
        np.uint32, len(begin) + 1)
    # One space stands between the words, so the end of a word in the normal text is:
    until = np.cumsum(after - begin + 1)
    head = shift_once(running[:-1], 0) ^ np.uint32(crc32(b" "))
    crcs, owners = [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(begin))
        last = last[text[last] == text[last - n + 1]]
        first = last - n + 1
        length = until[last] - until[first] + after[first] - begin[first]
        crcs.append(running[last + 1] ^ shift(head[first], length))
        owners.append(text[last])
    return np.concatenate(crcs), np.concatenate(owners), np.bincount(text, minlength=len(parts))


def hashed_features(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``docs`` without its text, with n_words, n_features and the buckets (16 bits each)."""
    others = [c for c in docs.columns if c != text_col]
    places = [docs.columns.index(c) for c in others]
    text_place = docs.columns.index(text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(text_place)):
                part = batch.slice(start, end - start)
                crcs, owner, n_words = ngram_crcs(part.column(text_place), longest)
                found = (crcs % buckets).astype(np.uint16)[np.argsort(owner, kind="stable")]
                counts = np.bincount(owner, minlength=len(part))
                ends = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(i) for i in places], pa.array(n_words, pa.int64()),
                     pa.array(counts, pa.int64()),
                     pa.array([found[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    [*others, "n_words", "n_features", "buckets"])

    ship_package(docs.sparkSession)
    schema = docs.select(*others).schema
    for name, type_ in (("n_words", "long"), ("n_features", "long"), ("buckets", "binary")):
        schema = schema.add(name, type_)
    return docs.mapInArrow(features, schema)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of the whole table fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), np.uint16), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["b", "n"])

    out = np.zeros(buckets, np.int64)
    for row in features.select("buckets").mapInArrow(count, "b long, n long").where("n > 0").groupBy(
            "b").agg(F.sum("n").alias("n")).collect():
        out[row.b] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier the target is to fill a bucket, rounded down."""
    n = len(corpus)
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1,
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw the documents of ``docs`` that look like those of ``target``.

    -> doc_id, n_words, n_features, weight, score, rank

    ``percent`` of the documents with ``least_words`` words or more are drawn; ``rank`` counts
    them from 1, the best first, and is NULL for all others. Features are the runs of 1 to
    ``longest`` words, repeats counted. ``buckets``, 65536 at most, bounds what the plan keeps on
    the driver, however large the tables are.

    NULL and empty texts have no features and weight 0. Rows with equal ids get the same noise
    and are ranked as separate documents. An empty target leaves the weights near 0 for common
    words; no rows give no rows. Columns other than the id and the text are ignored.
    """
    rows = written(hashed_features(docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", longest, buckets),
        "ngram-buckets")
    wanted = hashed_features(target.select(F.col(text_col).alias("text")), "text", longest, buckets)
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(v.as_buffer(), np.uint16)].sum())
                       for v in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    kept = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"doc_id {kept}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(
        -1000 * F.log(-F.log(draw)))).withColumn("row", F.monotonically_increasing_id())
    long_enough = F.col("n_words") >= least_words
    drawn = rows.where(long_enough).count() * percent // 100
    placed = total_before(scored, long_enough.cast("long"),
                          [F.desc("score"), F.asc("doc_id"), F.asc("row")], "before")
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(
        long_enough & (F.col("before") < drawn), F.col("before") + 1).alias("rank"))
