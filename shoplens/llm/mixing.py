"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is put in a random order and cut into blocks. Its target says how many blocks the
mix draws: whole passes over the source and a part of one more. A binary tree over the output
shards then deals out these quotas: at each node a multivariate-hypergeometric draw decides
how many blocks of each source go left and right. Every shard so gets a random mix, while the
total of each source stays exact. A shard draws its blocks as a run of the source's random
order, no block twice in a pass, and shuffles its documents by itself. Documents are never cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.work import written
from shoplens.operators.ranks import total_before
from shoplens.session import ship_package

#: The weights of the sources by name, repeating.
WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """``sources`` (source, size) with its place by name, NULL last, and ``target``.

    Together the targets are ``share`` of all sizes. Each is its weight times a common level or, if
    that is less, ``most`` times its size. The level follows from running totals over the sources,
    from the one that reaches its limit first.
    """
    ordered = total_before(sources, F.lit(1), [F.asc_nulls_last("source")], "number")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights)).cast("int"))
    limits = ordered.select("source", "size", "number", weight.alias("weight"),
                            (F.col("size") * float(most)).alias("limit"))
    order = [F.col("limit") / F.col("weight"), F.col("number")]
    filled = total_before(total_before(limits, "limit", order, "full"), "weight", order, "lighter")
    sums = filled.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    level = (share * sums.select("size").scalar() - F.col("full")) / (
        sums.select("weight").scalar() - F.col("lighter"))
    levels = filled.withColumn("level", level)
    reached = levels.where(F.col("level") * F.col("weight") <= F.col("limit")).agg(
        F.min_by("level", "lighter")).scalar()
    return levels.select("source", "size", "number", F.least(
        F.col("limit"), F.coalesce(reached, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split block quotas (one per source) among shards of equal size: shards x sources."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards,
                                            method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng),
                           split_quotas(quotas - drawn, shards - left, rng)])


def _deal(shards: int, seed: int):
    """Block quotas of some sources -> the shards that draw each block, once per pass."""
    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        blocks, extra, passes = (table[c].to_numpy() for c in ("blocks", "extra", "passes"))
        numbers = table["number"].to_pylist()
        dealt = split_quotas(passes * blocks + extra, shards,
                             np.random.default_rng([seed, *numbers[:1]]))
        out = []
        for i, number in enumerate(numbers):
            drawn = np.repeat(np.arange(shards, dtype=np.int32), dealt[:, i])
            # Pass after pass over the source: block b is drawn as number b, blocks + b and so on.
            times = passes[i] + (np.arange(blocks[i]) < extra[i])
            ends = np.append(0, np.cumsum(times))
            nth = np.arange(ends[-1]) - np.repeat(ends[:-1], times)
            block = np.repeat(np.arange(blocks[i]), times)
            out.append(pa.table({
                "number": np.full(blocks[i], number), "block": np.arange(blocks[i]),
                "drawn": pa.ListArray.from_arrays(ends.astype(np.int32), drawn[nth * blocks[i] + block])}))
        return pa.concat_tables(out)
    return deal


#: Words in an output shard, about 25 MB of text, and blocks that a shard draws of each source.
SHARD_WORDS, BLOCKS_PER_SHARD = 1 << 22, 4
#: Sources times shards that one task splits.
SPLIT_CELLS = 1 << 22


def mix_sources(docs: DataFrame, shards: int | None = None, share: float = 1.5, most: float = 2.0,
                weights: Sequence[float] = WEIGHTS, seed: int = 7, source_col: str = "source",
                text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Decide how many words of every document the mix takes, and where they go.

    -> doc (the whole input row), size, source_size, target, taken, shards

    The mix has ``share`` times the words of ``docs``. Sources sorted by name, NULL last, get
    ``weights`` in turn, and none is taken more than ``most`` times. Documents are always taken
    whole. The last one of a source is taken once more or not, whichever ends nearer the target,
    so a source misses its target by half of that document at most. ``shards`` lists the output
    shard of each time a document is taken, and ``taken`` counts its words over all of them.

    Without a number of ``shards`` there is one for every SHARD_WORDS of the mix. Each draws about
    BLOCKS_PER_SHARD blocks of every source, as far as that has documents enough. The plan is kept
    in tables, so there may be any number of sources. Reruns give the same mix. Documents without
    text have size 0 and take part without adding words. Rows that are equal in id and text are
    separate documents that may be taken a different number of times. No rows give no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("order"))
    sources = written(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")),
                      "mix-sources")
    if shards is None:
        total = sources.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(share * total / SHARD_WORDS))
    same = F.col("source").eqNullSafe(F.col("name"))
    counts = sources.select(F.col("source").alias("name"), F.least(
        "docs", F.lit(BLOCKS_PER_SHARD * shards)).cast("long").alias("blocks"))
    wanted = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(wanted, size)").cast("long"), F.lit(0))
    planned = written(
        source_targets(sources.select("source", "size"), weights, share, most).join(counts, same)
        .withColumn("wanted", wanted).withColumn("passes", passes)
        .select("name", "number", F.col("size").alias("source_size"), "target", "passes",
                (F.col("wanted") - F.col("passes") * F.col("size")).alias("more"), "blocks"), "mix-plan")

    #: A block is a range of the source's random order. Written tables have a known size: Spark
    #: broadcasts small ones, and the documents stay put.
    rows = rows.join(planned, same).drop("name", "source").withColumn(
        "block", F.expr("shiftrightunsigned(order, 32) * blocks div 4294967296"))
    before = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(
        rows.groupBy("number", "block", "more").agg(F.sum("size").alias("words"))
        .withColumn("left", F.col("more") - F.coalesce(F.sum("words").over(before), F.lit(0))),
        "mix-blocks")
    #: Blocks drawn once more than the passes say; of the last, only the first documents.
    extra = blocks.where("left > 0").groupBy("number").agg((F.max("block") + 1).alias("extra"))
    groups = max(1, planned.count() * shards * BLOCKS_PER_SHARD // SPLIT_CELLS)
    dealt = (planned.select("number", "passes", "blocks").join(extra, "number", "left")
             .withColumn("extra", F.coalesce("extra", F.lit(0)).cast("long"))
             .groupBy(F.pmod("number", F.lit(groups)).alias("part"))
             .applyInArrow(_deal(shards, seed), "number long, block long, drawn array<int>"))
    blocks = written(blocks.select("number", "block", "left", "words").join(
        dealt, ["number", "block"]), "mix-blocks")
    rows = rows.join(blocks, ["number", "block"])

    def taken(rows: DataFrame, again: Column) -> DataFrame:
        return rows.withColumn("draws", F.col("passes") + again.cast("long")).select(
            "doc", "size", "source_size", "target", (F.col("draws") * F.col("size")).alias("taken"),
            F.slice("drawn", F.lit(1), F.col("draws").cast("int")).alias("shards"))

    last = (F.col("left") > 0) & (F.col("left") < F.col("words"))
    inside = Window.partitionBy("number", "block").orderBy("order").rowsBetween(
        Window.unboundedPreceding, -1)
    part = rows.where(last).withColumn(
        "left", F.col("left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))
    # Taking a document that is longer than what is left is nearer if at most half is too much.
    nearer = (F.col("left") > 0) & (F.col("size") <= 2 * F.col("left"))
    return taken(rows.where(~last), F.col("left") > 0).unionByName(taken(part, nearer))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, whole, once for each time a document is taken.

    Rows are grouped by output shard and shuffled within it. ``settings`` are those of
    ``mix_sources``.
    """
    return (mix_sources(docs, **settings).select("doc", F.posexplode("shards").alias("nth", "shard"))
            .repartition("shard").sortWithinPartitions("shard", F.xxhash64("shard", "nth", "doc"))
            .select("doc.*"))
