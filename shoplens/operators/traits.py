"""How common each attribute value is in a cohort compared with the whole population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions import percent


def cohort_traits(population: DataFrame, cohort_ids: DataFrame, id_col: str,
                  attributes: list[str]) -> DataFrame:
    """Per (attribute, value) held by a cohort member: cohort and population shares.

    ``population`` has one row per member: the id and the attribute columns. ``cohort_ids``
    lists ids; ids that are not members are ignored. NULL is a value of its own.
    Output: attribute, value, members, cohort_pct, population_pct, where the percentages
    divide by the cohort's members and by all members.
    """
    flags = cohort_ids.select(id_col).distinct().withColumn("_in_cohort", F.lit(True))
    long = (population
            .select(id_col, *[F.col(a).cast("string").alias(a) for a in attributes])
            .join(flags, id_col, "left")
            .unpivot([id_col, "_in_cohort"], attributes, "attribute", "value"))
    counts = long.groupBy("attribute", "value").agg(
        F.count_if(F.col("_in_cohort").isNotNull()).alias("members"),
        F.count("*").alias("_population"))
    per_attribute = Window.partitionBy("attribute")
    shares = (counts
              .withColumn("_cohort_size", F.sum("members").over(per_attribute))
              .withColumn("_population_size", F.sum("_population").over(per_attribute))
              .where(F.col("members") > 0))
    return shares.select(
        "attribute", "value", "members",
        percent("members", "_cohort_size").alias("cohort_pct"),
        percent("_population", "_population_size").alias("population_pct"))
