"""Contiguous shards of near-equal size from running sums over all documents.

The documents are put in the order of their ids, in ranges of bounded size. The totals of the
ranges give each range its place in the corpus, and the running sum within the range gives
each document its own. Equal shares of the total then cut the order into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.work import written

#: Bytes each document takes besides its text.
OVERHEAD = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, NULL having none, and the fixed overhead of a document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def contiguous_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``n_shards`` runs of neighbouring ids of equal size.

    -> doc_id, size, text_crc32, shard (from 0), slot (place in the shard, from 0)

    A document belongs to the shard its middle byte falls in, so shards differ by less than
    their largest document. Rows are ordered by id, checksum and size: repeated rows stand
    side by side, and rows without an id come first. NULL texts have the overhead alone and
    the checksum 0. With fewer documents than shards some shards are empty; no rows give no
    rows. Other columns are ignored.
    """
    order = ["doc_id", "text_crc32", "size", "tie"]
    rows = docs.select(F.col(id_col).alias("doc_id"), text_size(F.col(text_col)).alias("size"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
                       F.monotonically_increasing_id().alias("tie"))
    ranges = written(rows.repartitionByRange(*order)
                     .withColumn("range", F.spark_partition_id()), "shard-ranges")
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    places = totals.select(
        "range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("total"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (ranges
              .withColumn("bytes_in", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .withColumn("rows_in", F.count("size").over(inside))
              .join(places, "range")
              .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes_in")) + F.col("size"))
              .withColumn("shard", F.expr(f"cast(middle * {n_shards} div (2 * total) as int)"))
              .withColumn("place", F.col("rows_before") + F.col("rows_in"))
              .select("doc_id", "size", "text_crc32", "shard", "place"))
    placed = written(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
