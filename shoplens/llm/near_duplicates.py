"""Near-duplicate documents by min-max hashing.

A document is its set of distinct runs of five words. Two documents are linked when their
sets have a Jaccard similarity of 0.75 or more. Candidates come from banded signatures that
keep both the smallest and the largest value under each hash function, so 64 functions give
128 signature values in 32 bands of four. A pair at exactly 0.75 shares no band with a
probability of 5 in a million. Every candidate is confirmed on the full sets.

Texts with equal word sequences are one node from the start, so exact copies are never
compared. Small buckets are joined with themselves, and a one-byte sketch of the 128 values
rules out distant pairs. A large bucket is cut into blocks, and each block is compared inside
one task that returns only a spanning forest of its links. Members of different blocks are
compared where they are not yet in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.wordhash import buffers, mix, slices, window_hashes, word_hashes
from shoplens.llm.work import written
from shoplens.operators.components import connected_components
from shoplens.session import ship_package

WORDS = 5
ROWS, BANDS = 4, 32
MIN_PERCENT = 75
#: Sketches agree in 0.75 of 128 places on average for a pair at the limit, with a standard
#: deviation of at most 0.04; pairs below this share are five deviations away.
SKETCH_SHARE = 0.55

_FACTORS = mix(np.arange(1, ROWS * BANDS // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the five-word runs of each text, A-Z read as a-z.

    A shorter text has its whole word sequence as its only run; one without words has none.
    -> run hashes of all texts in order, the bounds of each text in them, and two hashes of
    each text's whole word sequence.
    """
    words, first = word_hashes(*buffers(texts), fold_case=True)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(words)) - first[owner]
    starts = first[:-1][n_words > 0]
    whole = np.zeros((2, len(n_words)), np.uint64)
    for k in range(2):
        seed = np.uint64(0xD1342543DE82EF95 if k else 0x9E3779B97F4A7C15)
        terms = mix(words + (place.astype(np.uint64) + np.uint64(1)) * seed)
        if len(starts):
            whole[k, n_words > 0] = np.add.reduceat(terms, starts)
    runs = np.zeros(len(words), np.uint64)
    inside = window_hashes(words, WORDS)
    runs[:len(inside)] = inside
    keep = place + WORDS <= n_words[owner]
    short = (n_words > 0) & (n_words < WORDS)
    runs[first[:-1][short]] = whole[0, short]
    keep[first[:-1][short]] = True
    sizes = np.where(short, 1, np.maximum(n_words - WORDS + 1, 0))
    return runs[keep], np.concatenate([[0], np.cumsum(sizes)]), whole[0], whole[1]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct run hashes of each text, ascending."""
    out = []
    for start, end in slices(texts):
        runs, bounds, _, _ = shingles(texts.slice(start, end - start))
        out += [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def _signatures(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text with runs: the smallest values under each function, then the largest."""
    filled = np.flatnonzero(np.diff(bounds))
    half = len(_FACTORS)
    out = np.zeros((len(filled), 2 * half), np.uint64)
    starts = bounds[filled]
    for k, factor in enumerate(_FACTORS):
        values = runs * factor
        out[:, k] = np.minimum.reduceat(values, starts)
        out[:, half + k] = np.maximum.reduceat(values, starts)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            runs, bounds, whole, check = shingles(part["text"])
            counts = [len(np.unique(runs[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
            filled = np.diff(bounds) > 0
            buckets = np.zeros((len(part), BANDS), np.int64)
            sketch = np.zeros((len(part), ROWS * BANDS), np.uint8)
            if filled.any():
                values = mix(_signatures(runs, bounds))
                bands = np.zeros((len(values), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands + salt + values[:, row::ROWS])
                buckets[filled] = bands.view(np.int64)
                sketch[filled] = values.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["text_key"], pa.array(counts, pa.int64()),
                pa.array(whole.view(np.int64)), pa.array(check.view(np.int64)),
                pa.FixedSizeListArray.from_arrays(buckets.ravel(), BANDS).cast(
                    pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in sketch], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "content", "content_check", "buckets",
                 "sketch"])


def _sketches_agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in enough places."""
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8)
                .reshape(len(batch), -1) for c in ("sketch_a", "sketch_b"))
        near = pa.array((a == b).mean(1) >= SKETCH_SHARE)
        yield batch.select(["a", "b"]).filter(near)


def similar(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether intersection over union reaches the limit, in whole numbers."""
    return 100 * common >= MIN_PERCENT * (size_a + size_b - common)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets_a, sets_b = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            linked = [bool(similar(len(np.intersect1d(a, b, assume_unique=True)),
                                   len(a), len(b))) for a, b in zip(sets_a, sets_b)]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def common_counts(sets: list[np.ndarray], rare: int = 32, columns: int = 4096) -> np.ndarray:
    """The size of the intersection of every two of ``sets``, as a matrix.

    Values in up to ``rare`` sets are counted pair by pair, the others by matrix products.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    owner, uses_of = owner[order], uses[value[order]]
    total = np.zeros(n * n, np.int64)
    for k in range(2, rare + 1):
        rows = owner[uses_of == k].reshape(-1, k)
        for start in range(0, len(rows), 1 << 14):
            part = rows[start:start + (1 << 14)]
            total += np.bincount((part[:, :, None] * n + part[:, None, :]).ravel(),
                                 minlength=n * n)
    total = total.reshape(n, n)
    frequent, column = np.flatnonzero(uses > rare), np.full(len(uses), -1)
    column[frequent] = np.arange(len(frequent))
    column, owner = column[value[order]], owner
    for start in range(0, len(frequent), columns):
        here = (column >= start) & (column < start + columns)
        has = np.zeros((n, columns), np.float32)
        has[owner[here], column[here] - start] = 1
        total += (has @ has.T).astype(np.int64)
    return total


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row of its component."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _block_links(table: pa.Table) -> pa.Table:
    """Links among the members of one block, or between its residents and visitors.

    Only a spanning forest is returned: it connects what the links connect.
    """
    table = table.combine_chunks()
    nodes = table["node"].to_numpy()
    sets = shingle_sets(table["text"].combine_chunks())
    sizes = np.array([len(s) for s in sets])
    linked = similar(common_counts(sets), sizes[:, None], sizes[None, :])
    visitor = table["visitor"].to_numpy(zero_copy_only=False)
    if visitor.any():
        linked &= visitor[:, None] != visitor[None, :]
    label = _forest(linked)
    own = label != np.arange(len(nodes))
    return pa.table({"a": nodes[own], "b": nodes[label[own]]})


def _cross_block(members: DataFrame, known: DataFrame) -> DataFrame:
    """Members to compare across the blocks of a bucket, given the components so far.

    Of a bucket in several blocks, the members outside its largest component visit all of its
    blocks, in groups of bounded size. If all members are in one component, nothing is left.
    """
    labelled = (members.where("blocks > 1").join(known, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    parts = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.sum("load").alias("load"))
    largest = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "component", "load")).alias("top"), F.sum("size").alias("size"),
        F.sum("load").alias("load"))
    mixed = largest.where("size > top.size").select(
        "bucket", F.col("top.component").alias("top"),
        F.greatest(F.lit(1), F.ceil(F.col("load") - F.col("top.load"))).cast("int").alias("groups"))
    rows = labelled.join(mixed, "bucket")
    residents = rows.select(
        "bucket", "node", "block",
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("guests"),
        F.lit(False).alias("visitor"))
    visitors = rows.where("component <> top").select(
        "bucket", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("node"), "groups").cast("int").alias("guests"),
        F.lit(True).alias("visitor"))
    return residents.unionByName(visitors)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    small_bucket: int = 64, block_rows: int = 1024,
                    block_shingles: int = 1 << 22) -> DataFrame:
    """Group the documents that are near copies of each other.

    -> doc_id, n_shingles (long), component_id, kept, text_key, first

    ``component_id`` is the smallest id reachable over links, the document's own included;
    ``kept`` marks the document that has it. ``text_key`` is ``xxhash64`` of the text. ``first``
    marks one document of each group, the first by id and text key, also if others share its id.
    Buckets of up to ``small_bucket`` members are joined pairwise, larger ones in blocks of at most
    about ``block_rows`` texts with ``block_shingles`` in all; the result depends on none of these.

    NULL and empty texts and texts of white space have no shingles and are linked with
    nothing. Repeated rows are copies of each other and return one row each. A NULL id is
    kept as NULL and counts as larger than any other. Other columns are ignored, and no rows
    give no rows.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                         F.xxhash64(F.col(text_col)).alias("text_key"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    features = written(source.mapInArrow(
        _features, f"doc_id {id_type}, text_key long, n_shingles long, content long, "
        "content_check long, buckets array<long>, sketch binary"), "near-features")
    content = ["content", "content_check"]
    filled = features.where("n_shingles > 0")
    #: One node for each distinct word sequence, with the text of its smallest id.
    first = filled.groupBy(*content).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
        .alias("first"))
    named = filled.select(*content, "doc_id", "text_key", "n_shingles", "buckets", "sketch").join(
        first.select(*content, F.col("first.doc_id").alias("first_id"),
                     F.col("first.text_key").alias("first_key")), content)
    nodes = written(
        named.where("doc_id <=> first_id and text_key = first_key")
        .dropDuplicates(content)
        .withColumn("node", F.monotonically_increasing_id()), "near-nodes")

    #: The part of a block that a text fills.
    load = F.lit(1 / block_rows) + F.col("n_shingles") / block_shingles
    members = nodes.select("node", load.alias("load"), F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size"), F.sum("load").alias("blocks")
                                           ).where("size > 1")
    members = written(
        members.join(shared, "bucket")
        .withColumn("blocks", F.ceil("blocks").cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node", "bucket"), "blocks").cast("int")),
        "near-members")
    small = members.where(F.col("size") <= small_bucket).join(
        nodes.select("node", "sketch"), "node").select("bucket", "node", "sketch")
    pairs = small.withColumnsRenamed({"node": "a", "sketch": "sketch_a"}).join(
        small.withColumnsRenamed({"node": "b", "sketch": "sketch_b"}), "bucket").where("a < b")
    pairs = written(pairs.select("a", "b", "sketch_a", "sketch_b")
                    .mapInArrow(_sketches_agree, "a long, b long").distinct(), "near-pairs")
    large = members.where(F.col("size") > small_bucket)

    #: Only texts that are in a comparison travel.
    asked = (pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
             .union(large.select("node")).distinct().join(nodes, "node")
             .select("node", F.col("doc_id").alias("first_id"),
                     F.col("text_key").alias("first_key")))
    texts = written(
        source.join(asked, (F.col("text_key") == F.col("first_key"))
                    & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "text").dropDuplicates(["node"]), "near-texts")
    confirmed = (pairs.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a")
                 .join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")
                 .select("a", "b", "text_a", "text_b")
                 .mapInArrow(_confirm, "a long, b long"))
    blocks = (large.select("bucket", "block", "node", F.lit(False).alias("visitor"))
              .join(texts, "node").groupBy("bucket", "block")
              .applyInArrow(_block_links, "a long, b long"))
    links = written(confirmed.union(blocks), "near-links")
    components = written(connected_components(links), "near-components")
    if not large.where("blocks > 1").isEmpty():
        across = (_cross_block(large, components).join(texts, "node")
                  .groupBy("bucket", "block", "guests")
                  .applyInArrow(_block_links, "a long, b long"))
        components = written(connected_components(links.union(across)), "near-components")

    placed = (nodes.select(*content, "node", F.col("doc_id").alias("first_id"), "text_key")
              .join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    names = placed.groupBy("component").agg(F.min(F.struct(
        F.col("first_id").isNull().alias("none"), "first_id", "text_key")).alias("top"))
    by_content = placed.select(*content, "component").join(names, "component").select(
        *content, F.col("top.first_id").alias("component_id"),
        F.col("top.text_key").alias("component_key"))
    has_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return features.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
        F.lit(True).alias("kept"), "text_key", F.lit(True).alias("first")).unionByName(
        filled.join(by_content, content).select(
            "doc_id", "n_shingles", "component_id", has_id.alias("kept"), "text_key",
            (has_id & (F.col("text_key") == F.col("component_key"))).alias("first")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near copies.

    All columns are kept. Rows that repeat an id and its text count as one document, as do
    rows without an id that have the same text. Documents without words stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    staying = groups.where("first").groupBy("doc_id", "text_key").agg(
        F.count("*").alias("rows"), F.max("n_shingles").alias("n_shingles"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"),
                       F.xxhash64(F.col(text_col)).alias("text_key"))
    once = staying.where("rows = 1 or n_shingles = 0")
    more = staying.where("rows > 1 and n_shingles > 0")
    same = [rows["doc_id"].eqNullSafe(F.col("s.doc_id")), rows["text_key"] == F.col("s.text_key")]
    single = rows.join(once.alias("s"), same, "left_semi")
    repeated = rows.join(more.alias("s"), same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return single.unionByName(repeated).select("doc.*")
