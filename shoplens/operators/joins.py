"""Joins that stay balanced when one key holds a large share of the rows.

Storefront traffic is skewed: a single account may produce a third of all events. A
plain shuffle join sends every row of that account to one task. ``join_hot_keys_apart``
finds such keys from a sample, joins their rows against a broadcast of the matching
dimension rows (at most ``1 / hot_share`` of them, a bound that holds by construction),
and joins the remaining rows with an ordinary shuffle join.

Aggregating queries do not need this: they aggregate the fact table by key first, which
collapses a hot key to one row per task before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def find_hot_keys(df: DataFrame, key: str, hot_share: float = 0.01,
                  sample_fraction: float = 0.01, seed: int = 7) -> list:
    """Keys holding at least ``hot_share`` of a Bernoulli sample of ``df``.

    At most ``1 / hot_share`` keys can qualify, so the list returned to the driver is
    bounded whatever the data size. The sample only steers the plan; no row is dropped.
    Pass a plain scan: sampling the result of a shuffle would run that shuffle first.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction,
                                                                 seed=seed)
    counts = sample.groupBy(key).agg(F.count("*").alias("_n"))
    # Summed up from the counts, whose shuffle Spark reuses, so ``df`` is scanned once.
    total = counts.agg(F.sum("_n").alias("_total"))
    hot = counts.where(F.col("_n") >= F.lit(hot_share) * total.scalar())
    return [row[0] for row in hot.collect()]


def join_hot_keys_apart(fact: DataFrame, dim: DataFrame, key: str, hot_keys: list,
                        how: str = "inner") -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys joined by broadcast.

    ``hot_keys`` comes from ``find_hot_keys``. ``dim`` must hold at most one row per key (a
    dimension table after de-duplication), so its rows for the hot keys number at most
    ``len(hot_keys)``. Rows with a NULL key match nothing; a left join keeps them by way of the
    broadcast, so they need neither the shuffle nor a scan of their own.
    ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    is_hot = F.col(key).isin(hot_keys) if hot_keys else F.lit(False)
    out = fact.where(F.col(key).isNotNull() & ~is_hot).join(dim.where(~is_hot), key, how)
    if hot_keys or how == "left":
        apart = is_hot | F.col(key).isNull() if how == "left" else is_hot
        out = out.unionByName(fact.where(apart).join(F.broadcast(dim.where(is_hot)), key, how))
    return out
