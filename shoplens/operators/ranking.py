"""Top-k and ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """The first ``k`` rows in the given order.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each task keeps
    its own best ``k`` and only those meet in the final step, so no full sort or global
    window runs. Put a unique key last in ``order`` so ties resolve the same way each run.
    """
    return df.orderBy(*order).limit(k)


def sort_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Order a result whose size is bounded by the calendar or a code list.

    ``orderBy`` on a large result range-partitions it (a sampling job plus a shuffle).
    A monthly or per-category summary has at most a few thousand rows whatever the
    data size, so it is cheaper to bring it into one partition and sort there.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
