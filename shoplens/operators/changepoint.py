"""Change detection on short per-segment series (one value per month).

``best_split`` finds, per segment, the split of the series into a before and an after
part that maximises ``n1 n2 / (n1 + n2) * (mean2 - mean1)^2`` -- the between-group sum
of squares, i.e. the split a one-change mean-shift model would choose. It runs as window
functions partitioned by segment; each window holds one segment's months.

``split_recursively`` applies the same score repeatedly (binary segmentation) to find
every regime change, as a grouped-map pandas function per segment; a split must beat a
penalty on the series' noise level.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType)

# Ship this module's helpers with the grouped-map function, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_split(series: DataFrame, segment: str, period: str, value: str,
               min_size: int = 3) -> DataFrame:
    """Per segment with at least ``2 * min_size`` periods, its best single split.

    Output: segment, onset (first period of the after part), before_avg, after_avg, score.
    Ties go to the earliest split; scores that differ only by rounding are ties.
    """
    ordered = Window.partitionBy(segment).orderBy(period)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(segment)
    n1 = F.col("_k")
    n2 = F.col("_n") - F.col("_k")
    mean1 = F.col("_s") / n1
    mean2 = (F.col("_total") - F.col("_s")) / n2
    scored = (series
              .withColumn("_k", F.row_number().over(ordered))
              .withColumn("_s", F.sum(value).over(running))
              .withColumn("_n", F.count("*").over(whole))
              .withColumn("_total", F.sum(value).over(whole))
              .withColumn("_onset", F.lead(period).over(ordered))
              .where((n1 >= min_size) & (n2 >= min_size))
              .withColumn("before_avg", mean1.cast("double"))
              .withColumn("after_avg", mean2.cast("double"))
              .withColumn("score", (n1 * n2 / (n1 + n2)).cast("double")
                          * F.pow(F.col("after_avg") - F.col("before_avg"), 2)))
    top = F.max("score").over(Window.partitionBy(segment))
    scale = F.max(F.pow(F.col("_total") / F.col("_n"), 2)).over(Window.partitionBy(segment))
    best = Window.partitionBy(segment).orderBy(F.asc("_k"))
    return (scored.withColumn("_top", top).withColumn("_scale", scale)
            .where(F.col("score") >= F.col("_top") * (1 - 1e-12) - F.col("_scale") * 1e-24)
            .withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") == 1)
            .select(segment, F.col("_onset").alias("onset"), "before_avg", "after_avg", "score"))


def noise_variance(values: np.ndarray) -> float:
    """Robust noise variance of a series from the median absolute first difference.

    Level shifts are rare jumps among the differences, so the median ignores them.
    """
    if len(values) < 3:
        return 0.0
    diffs = np.diff(values)
    mad = np.median(np.abs(diffs - np.median(diffs)))
    return float((mad / 0.6745) ** 2 / 2)


def _split_series(values: np.ndarray, min_size: int, threshold: float, lo: int, hi: int,
                  found: list) -> None:
    """Binary segmentation over values[lo:hi]: split at the best point while the score
    exceeds ``threshold``. Adds (place, score) to ``found``."""
    part = values[lo:hi]
    n = len(part)
    if n < 2 * min_size:
        return
    prefix = np.cumsum(part)
    k = np.arange(min_size, n - min_size + 1)
    means = prefix[k - 1] / k, (prefix[-1] - prefix[k - 1]) / (n - k)
    scores = k * (n - k) / n * (means[1] - means[0]) ** 2
    best = int(np.argmax(scores >= scores.max() * (1 - 1e-12)))
    if not scores[best] > threshold:
        return
    cut = lo + int(k[best])
    found.append((cut, float(scores[best])))
    _split_series(values, min_size, threshold, lo, cut, found)
    _split_series(values, min_size, threshold, cut, hi, found)


CHANGE_POINT_SCHEMA = StructType([
    StructField("metric", StringType()),
    StructField("dimension", StringType()), StructField("segment", StringType()),
    StructField("change_ym", StringType()), StructField("level_before", DoubleType()),
    StructField("level_after", DoubleType()), StructField("score", DoubleType()),
    StructField("rank", IntegerType())])


def split_recursively(series: DataFrame, min_size: int = 3,
                      penalty: float = 3.0) -> DataFrame:
    """Every change point per (metric, dimension, segment) series of (ym, value, noise) rows.

    A split is kept while its score (the drop in the sum of squares) exceeds
    ``penalty * sigma^2 * ln(n)``, n being the series' length and sigma^2 its robust noise
    variance or, if larger, the mean of its ``noise`` column -- a BIC-like rule. Levels are the
    means of the final regimes on either side. Each group is one segment's monthly series, so
    the pandas work per group is bounded by the number of months.
    """
    def per_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ym")
        values = pdf["value"].to_numpy(dtype=float)
        months = pdf["ym"].tolist()
        found: list = []
        noise = max(noise_variance(values), float(pdf["noise"].mean()))
        _split_series(values, min_size, penalty * noise * np.log(max(len(values), 2)), 0,
                      len(values), found)
        cuts = [0, *sorted(cut for cut, _ in found), len(values)]
        levels = {cut: (values[before:cut].mean(), values[cut:after].mean())
                  for before, cut, after in zip(cuts, cuts[1:], cuts[2:])}
        found.sort(key=lambda f: (-f[1], f[0]))
        rows = [(pdf["metric"].iloc[0], pdf["dimension"].iloc[0], pdf["segment"].iloc[0],
                 months[cut], *levels[cut], score, i + 1) for i, (cut, score) in enumerate(found)]
        return pd.DataFrame(rows, columns=[f.name for f in CHANGE_POINT_SCHEMA.fields])

    return series.groupBy("metric", "dimension", "segment").applyInPandas(
        per_segment, CHANGE_POINT_SCHEMA)
