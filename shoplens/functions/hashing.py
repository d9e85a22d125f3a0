"""Keyed pseudo-random draws.

A draw depends only on a seed, a tag and a row's key, never on partitioning or row
order, so a rerun with the same seed picks the same rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MASK53 = (1 << 53) - 1


def uniform_draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A value in [0, 1) from the 64-bit xxHash of (seed, tag, keys), uniform over keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)
