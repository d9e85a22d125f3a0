"""Why and where orders declined against the year before.

Orders are counted per buyer before the member table is joined, and per combination of values
before anything else happens, so what the analyses work on grows with the lists of channels,
categories and prefectures, not with the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions import year_month
from shoplens.operators.dedupe import distinct_rows

DIMENSIONS = ["channel", "category", "prefecture"]


def _year_before(ym: str) -> str:
    return f"{int(ym[:4]) - 1:04d}{ym[4:]}"


def _months_from(since: str, months: int) -> tuple[str, str]:
    """The first and last of ``months`` months from ``since`` on."""
    last = int(since[:4]) * 12 + int(since[5:7]) - 2 + months
    return since, f"{last // 12:04d}-{last % 12 + 1:02d}"


def _in_period(since: str, months: int) -> Column:
    """1 for orders of the period, 0 for those of the same months a year earlier, else NULL."""
    first, last = _months_from(since, months)
    ym = F.col("ym")
    return F.when(ym.between(first, last), 1).when(
        ym.between(_year_before(first), _year_before(last)), 0)


def _by_region(per_buyer: DataFrame, users: DataFrame, *keys: str) -> DataFrame:
    """Sum all other columns over the buyers of each prefecture; it is NULL for unknown ones."""
    figures = [c for c in per_buyer.columns if c not in ("user_id", *keys)]
    members = distinct_rows(users, "user_id", "prefecture")
    return per_buyer.join(members, "user_id", "left").groupBy(*keys, "prefecture").agg(
        *[F.sum(c).alias(c) for c in figures])


def sales_decline_causes(orders: DataFrame, users: DataFrame, since: str = "2025-07",
                         months: int = 6) -> DataFrame:
    """The change in completed sales per channel and prefecture, split by cause.

    The ``months`` from ``since`` on are compared with those a year earlier. The three effects add
    up to the change: fewer orders, fewer of them completed, and smaller completed orders. Where no
    order was completed before, all of the change counts as more orders.
    -> channel, prefecture, sales_before, sales_after, volume_effect, completion_effect,
    value_effect
    """
    o = distinct_rows(orders, "order_id", "user_id", "channel", "status", "total_amount",
                      year_month("order_date").alias("ym")).withColumn("period", _in_period(since, months))
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    figures = []
    for period in (0, 1):
        here = F.col("period") == period
        figures += [F.count_if(here).alias(f"n{period}"), F.count_if(here & done).alias(f"c{period}"),
                    F.sum(F.when(here & done, F.col("total_amount")).otherwise(0)).alias(f"s{period}")]
    per_buyer = o.where("period IS NOT NULL").groupBy("user_id", "channel").agg(*figures)
    n0, c0, s0, n1, c1, s1 = (F.col(c).cast("double") for c in ("n0", "c0", "s0", "n1", "c1", "s1"))
    orders_kept, completed_kept = F.try_divide(n1, n0), F.try_divide(c1, c0)
    split = F.col("c0") > 0
    return _by_region(per_buyer, users, "channel").select(
        "channel", "prefecture", F.col("s0").alias("sales_before"), F.col("s1").alias("sales_after"),
        F.when(split, (orders_kept - 1) * s0).otherwise(s1).alias("volume_effect"),
        F.when(split, (completed_kept - orders_kept) * s0).otherwise(0.0).alias("completion_effect"),
        F.when(split, s1 - s0 * completed_kept).otherwise(0.0).alias("value_effect"))


SALES_DECLINE_CAUSES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, channel, status, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym FROM shop_orders),
p AS (SELECT *, ym >= '2025-07' AS late, coalesce(status = 'completed', false) AS done FROM o
  WHERE ym BETWEEN '2025-07' AND '2025-12' OR ym BETWEEN '2024-07' AND '2024-12'),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users),
g AS (SELECT channel, prefecture,
    count(*) FILTER (WHERE late)::DOUBLE AS n1, count(*) FILTER (WHERE NOT late)::DOUBLE AS n0,
    count(*) FILTER (WHERE late AND done)::DOUBLE AS c1,
    count(*) FILTER (WHERE NOT late AND done)::DOUBLE AS c0,
    coalesce(sum(total_amount) FILTER (WHERE late AND done), 0)::BIGINT AS s1,
    coalesce(sum(total_amount) FILTER (WHERE NOT late AND done), 0)::BIGINT AS s0
  FROM p LEFT JOIN u ON p.user_id = u.user_id GROUP BY channel, prefecture)
SELECT channel, prefecture, s0 AS sales_before, s1 AS sales_after,
  CASE WHEN c0 = 0 THEN s1::DOUBLE ELSE (n1 / n0 - 1) * s0 END AS volume_effect,
  CASE WHEN c0 = 0 THEN 0.0::DOUBLE ELSE (c1 / c0 - n1 / n0) * s0 END AS completion_effect,
  CASE WHEN c0 = 0 THEN 0.0::DOUBLE ELSE s1 - s0 * (c1 / c0) END AS value_effect
FROM g
"""


def _scores(expected: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of a drop from ``expected`` to ``actual``; 0 where there is none."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(actual > 0, actual * np.log(actual / expected), 0.0)
    return np.where(actual < expected, ratio + expected - actual, 0.0)


def explain_drop(cells: pd.DataFrame, least: float) -> Iterator[tuple]:
    """The combinations of values that explain a drop, strongest first.

    ``cells`` has the columns of DIMENSIONS and the orders before and after of each combination of
    all three. Once a combination is reported, what it explains is taken off the orders before, so
    the next one has to explain something else.
    """
    combos, cell_of, combo_of = [], [], []
    for n in range(1, len(DIMENSIONS) + 1):
        for fixed in combinations(DIMENSIONS, n):
            known = cells[list(fixed)].notna().all(axis=1)
            groups = cells[known].groupby(list(fixed), sort=False).indices
            places = np.flatnonzero(known)
            for values, members in groups.items():
                values = dict(zip(fixed, values if isinstance(values, tuple) else (values,)))
                cell_of.append(places[members])
                combo_of.append(np.full(len(members), len(combos)))
                combos.append((n, *(values.get(d) for d in DIMENSIONS)))
    if not combos:
        return
    cell_of, combo_of = np.concatenate(cell_of), np.concatenate(combo_of)
    weight = cells["before"].to_numpy(float)
    actual = np.bincount(combo_of, cells["after"].to_numpy(float)[cell_of], len(combos))
    rank = 0
    while True:
        expected = np.bincount(combo_of, weight[cell_of], len(combos))
        scores = _scores(expected, actual)
        top = scores.max()
        if top < least:
            return
        tied = np.flatnonzero(scores >= top * (1 - 1e-9))
        best = min(tied, key=lambda i: (combos[i][0], *((v is None, v or "") for v in combos[i][1:])))
        rank += 1
        yield (rank, *combos[best][1:], float(expected[best]), int(actual[best]), float(scores[best]))
        weight[cell_of[combo_of == best]] *= actual[best] / expected[best]


def decline_hotspots(orders: DataFrame, users: DataFrame, since: str = "2025-07", months: int = 6,
                     least_score: float = 15) -> DataFrame:
    """The few combinations of channel, category and prefecture behind a drop in completed orders.

    The ``months`` from ``since`` on are compared with those a year earlier. A combination fixes one
    to three of the dimensions; those it leaves open are NULL. The search runs on one row for each
    combination of values, whatever the number of orders.
    -> rank, channel, category, prefecture, expected_orders, actual_orders, score
    """
    o = distinct_rows(orders.where(F.col("status") == "completed"), "order_id", "user_id", "channel",
                      "category", year_month("order_date").alias("ym")).withColumn(
        "period", _in_period(since, months))
    per_buyer = o.where("period IS NOT NULL").groupBy("user_id", "channel", "category").agg(
        F.count_if(F.col("period") == 0).alias("before"), F.count_if(F.col("period") == 1).alias("after"))
    cells = _by_region(per_buyer, users, "channel", "category").select(*DIMENSIONS, "before", "after")
    rows = list(explain_drop(cells.toPandas(), least_score))
    return orders.sparkSession.createDataFrame(
        rows, "rank int, channel string, category string, prefecture string, "
        "expected_orders double, actual_orders long, score double")
