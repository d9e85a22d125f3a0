"""Member age bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Age bands in order, as (exclusive upper age, label); any other age, NULL included,
# falls into the last label, "50 and over".
AGE_BANDS = [(20, "10代"), (30, "20代"), (40, "30代"), (50, "40代")]
AGE_BAND_REST = "50代以上"


def age_group(age: Column | str) -> Column:
    """First band whose upper bound exceeds the age; NULL and impossible ages are banded too."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(age < upper, label) if expr is None else expr.when(age < upper, label)
    return expr.otherwise(AGE_BAND_REST)
