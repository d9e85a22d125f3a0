"""Cheap answers for very large tables: sketches, approximate quantiles and samples.

    approx_active_users_by_month   HyperLogLog distinct members per month
    approx_session_outliers        activity outliers against an approximate median
    approx_top_products            best sellers, whose sums are small enough to be exact
    sample_events                  a keyed Bernoulli sample, stable across reruns
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions import uniform_draw, year_month
from shoplens.operators.dedupe import distinct_rows
from shoplens.plans.growth import top_products


def approx_active_users_by_month(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL members with an event, per valid month -> ym, active_users.

    No copy removal is needed: a repeated row repeats its member, which a distinct
    count ignores. One pass, one HyperLogLog sketch (2^lg_k buckets) per month.
    """
    e = events.select(year_month("session_date").alias("ym"), "user_id").where(
        F.col("ym").isNotNull() & F.col("user_id").isNotNull())
    return e.groupBy("ym").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("active_users"))


def approx_session_outliers(events: DataFrame, factor: float = 3,
                            accuracy: int = 10000) -> DataFrame:
    """As ``session_outliers`` with the median from ``percentile_approx``.

    The quantile sketch has rank error at most ``1 / accuracy`` of the members, well
    inside 1%. Activity counts themselves are exact.
    -> user_id, total_sessions, median_sessions
    """
    e = distinct_rows(events.where(F.col("user_id").isNotNull()), "session_id", "user_id")
    activity = e.groupBy("user_id").agg(F.count("*").alias("total_sessions"))
    median = activity.agg(
        F.percentile_approx("total_sessions", 0.5, accuracy).cast("double")).scalar()
    return (activity.where(F.col("total_sessions") >= F.lit(float(factor)) * median)
            .withColumn("median_sessions", median))


def approx_top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling catalog products by units, for very many order lines.

    The sums need one number per product, no more than a sketch would, so they are exact.
    -> product_id, product_name, category, total_quantity
    """
    return top_products(lines, products, k)


def sample_events(events: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of distinct events.

    The keep decision is a hash of (seed, session_id), so every copy of an event gets
    the same decision: the sample is taken before copies are removed, and only the
    sampled share of the table shuffles.
    """
    keep: Column = uniform_draw(seed, "sample_events", "session_id") < F.lit(float(p))
    return distinct_rows(events.where(keep))
