"""Regular-expression matches with their places, and their replacement, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches: array of (start, end, value), ends exclusive.

    Places count code points. The text between the matches gives the distances.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.length(match["value"])
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(
            begin.alias("start"), end.alias("end"), match["value"].alias("value"))).alias("spans"))

    return F.when(F.size(values) > 0, F.aggregate(found, start, step)["spans"]).otherwise(
        start["spans"])


def replace_all(text: Column, pattern: str, replacement: Callable[[Column], Column]) -> Column:
    """``text`` with every match replaced by a function of the match."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), F.transform(values, replacement),
                        lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text)
