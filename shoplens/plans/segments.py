"""Segments of buyers by how recently, how often and for how much they buy.

A score says which fifth of all buyers a figure reaches. That needs exact ranks, but not a sort of
all buyers in one task: each figure is reduced to its distinct values with their buyers, running
totals over those (``total_before``) give the four values where the score rises, and every buyer
is compared with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions import parse_date
from shoplens.operators.dedupe import distinct_rows
from shoplens.operators.ranks import total_before

GRADES = 5


def grade_bounds(df: DataFrame, value: str) -> DataFrame:
    """One row with one column, the least values that reach the grades 2 to GRADES.

    The grade of a value is 1 + floor(GRADES * w / n), where w of the n rows are below it. A grade
    that no value reaches has the bound of the next one, and NULL if there is none.
    """
    values = df.groupBy(value).agg(F.count("*").alias("_n"))
    below = total_before(values, "_n", [value], "_below")
    total = below.agg(F.sum("_n")).scalar()
    grade = F.floor(F.col("_below") * GRADES / total) + 1
    return below.withColumn("_grade", grade).agg(F.array(*[
        F.min(F.when(F.col("_grade") >= g, F.col(value))) for g in range(2, GRADES + 1)]))


def grade(value: Column, bounds: Column) -> Column:
    """The grade of ``value``: 1 and one more for each bound that it reaches."""
    reached = [F.coalesce(value >= bounds[i], F.lit(False)).cast("int") for i in range(GRADES - 1)]
    return sum(reached, F.lit(1))


def customer_segments(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every buyer's recency, frequency and value, each with a score from 1 (worst) to 5.

    Completed orders of known members with a valid date count. Recency is counted in days up to the
    latest order of all. Equal figures get equal scores. ``segment`` joins the three scores.
    -> user_id, recency_days, order_count, total_spent, recency_score, frequency_score,
    monetary_score, segment
    """
    o = distinct_rows(orders.where((F.col("status") == "completed") & F.col("user_id").isNotNull()),
                      "order_id", "user_id", parse_date("order_date").alias("day"), "total_amount")
    figures = (o.where(F.col("day").isNotNull()).groupBy("user_id").agg(
        F.max("day").alias("last"), F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_spent"))
        .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    latest = figures.agg(F.max("last")).scalar()
    buyers = figures.select("user_id", F.datediff(latest, "last").alias("recency_days"),
                            "order_count", "total_spent",
                            (-F.datediff(latest, "last")).alias("_recency"))
    scored = buyers.select("*", *[
        grade(F.col(value), grade_bounds(buyers.select(value), value).scalar()).alias(name)
        for value, name in (("_recency", "recency_score"), ("order_count", "frequency_score"),
                            ("total_spent", "monetary_score"))])
    scores = ["recency_score", "frequency_score", "monetary_score"]
    return scored.drop("_recency").withColumn("segment", F.concat(*scores))


CUSTOMER_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d
  FROM shop_orders WHERE status = 'completed'),
b AS (SELECT user_id, max(d) AS last, count(*) AS order_count, sum(total_amount)::BIGINT AS total_spent
  FROM o WHERE d IS NOT NULL AND user_id IN (SELECT user_id FROM shop_users) GROUP BY user_id),
r AS (SELECT *, (max(last) OVER () - last)::INTEGER AS recency_days, count(*) OVER () AS n FROM b),
s AS (SELECT user_id, recency_days, order_count, total_spent,
    (1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n)::INTEGER AS r,
    (1 + (5 * (rank() OVER (ORDER BY order_count) - 1)) // n)::INTEGER AS f,
    (1 + (5 * (rank() OVER (ORDER BY total_spent) - 1)) // n)::INTEGER AS m FROM r)
SELECT user_id, recency_days, order_count, total_spent, r AS recency_score, f AS frequency_score,
  m AS monetary_score, r::VARCHAR || f || m AS segment FROM s
"""
