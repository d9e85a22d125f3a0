"""Running totals over a whole table, without one task that sees all rows.

The rows are dealt into ranges of the order. The totals of the ranges, one row each, give every
range its start; the running total inside a range gives each of its rows the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.sources.tables import written


def total_before(df: DataFrame, value: Column | str, order: list[Column | str],
                 alias: str) -> DataFrame:
    """``df`` with ``alias``: the sum of ``value`` over all rows before each one in ``order``.

    It is 0 for the first row. ``order`` should decide the place of every row: rows that tie are
    put in any order, and many ties would land in one range. The result reads a table that this
    call writes, so it stays the same however often it is read.
    """
    ranges = written(df.withColumn("_value", F.col(value) if isinstance(value, str) else value)
                     .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                     "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("_range").agg(F.sum("_value").alias("_sum"))
              .select("_range", F.sum("_sum").over(earlier).alias("_start")))
    inside = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    zero = F.lit(0)
    return (ranges.withColumn("_inside", F.sum("_value").over(inside)).join(starts, "_range")
            .withColumn(alias, F.coalesce("_start", zero) + F.coalesce("_inside", zero))
            .drop("_value", "_range", "_start", "_inside"))
