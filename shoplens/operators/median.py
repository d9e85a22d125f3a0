"""Exact median of per-entity counts without gathering the values in one task.

The values are first reduced to a histogram (value -> how many entities have it). When
the values are counts of rows that sum to ``N``, the histogram has at most
``sqrt(2 N)`` distinct values, so the cumulative scan over it that finds the middle
ranks stays small even for billions of entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def median_of_counts(df: DataFrame, value: str, alias: str = "median") -> DataFrame:
    """One row, one column ``alias``: the median of ``value`` over the rows of ``df``.

    With an even number of rows it is the mean of the two middle values; with no rows
    it is NULL. ``value`` should be a non-negative count per entity (see module notes).
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n"))
    ordered = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranks = (hist
             .withColumn("_hi", F.sum("_n").over(ordered))
             .withColumn("_lo", F.col("_hi") - F.col("_n") + 1)
             .withColumn("_total", F.sum("_n").over(everything)))
    lower = F.floor((F.col("_total") + 1) / 2)
    upper = F.ceil((F.col("_total") + 1) / 2)
    holds_lower = (F.col("_lo") <= lower) & (lower <= F.col("_hi"))
    holds_upper = (F.col("_lo") <= upper) & (upper <= F.col("_hi"))
    return ranks.agg(
        ((F.max(F.when(holds_lower, F.col(value))) + F.max(F.when(holds_upper, F.col(value))))
         / F.lit(2.0)).alias(alias))
