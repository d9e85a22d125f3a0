"""Forecasting monthly completed sales per category and channel.

A month's sales are its days times a daily level times the season. The season is shared: how far a
month of the year lies from the running yearly mean, over all sales, drawn toward 1 while few
years are known. Each (category, channel) series then has its own level by exponential smoothing,
with the weight of recent months that would have forecast its own past best. Going back to earlier
months and forecasting from there also tells how far off the forecasts are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.functions import month_index, year_month
from shoplens.operators.dedupe import distinct_rows
from shoplens.plans.sales import with_every_month
from shoplens.session import ship_package

#: Weights of the latest month to choose from, and the months that only start the smoothing.
WEIGHTS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
START_MONTHS = 6
#: Four of five months lie within so many root mean square errors.
BOUND = 1.28


def monthly_completed_sales(orders: DataFrame) -> DataFrame:
    """Completed sales per (category, channel, month), from the first to the last usual month.

    -> category, channel, ym, t (month number), sales
    """
    o = distinct_rows(orders.where(F.col("status") == "completed"), "order_id", "category",
                      "channel", year_month("order_date").alias("ym"), "total_amount")
    sums = (o.where(F.col("ym").isNotNull()).groupBy("category", "channel", "ym")
            .agg(F.sum("total_amount").alias("sales")))
    grid = with_every_month(sums, "category", "channel")
    return grid.select("category", "channel", "ym", month_index("ym").alias("t"),
                       F.coalesce("sales", F.lit(0)).cast("double").alias("sales"))


def _days(t: Column) -> Column:
    """Days of month number ``t``."""
    return F.day(F.last_day(F.make_date((t / 12).cast("int"), t % 12 + 1, F.lit(1))))


def seasons(series: DataFrame) -> DataFrame:
    """How sales per day in each month of the year compare with the year around it.

    -> month (0 to 11), season; months that no full year surrounds yet are missing
    """
    total = series.groupBy("t").agg((F.sum("sales") / _days(F.col("t"))).alias("rate"))
    around = [Window.orderBy("t").rowsBetween(first, first + 11) for first in (-6, -5)]
    # The totals have one row per month, so these windows are small whatever the number of orders.
    yearly = total.withColumn("year", sum(F.avg("rate").over(w) for w in around) / 2).withColumn(
        "full", F.count("*").over(Window.orderBy("t").rowsBetween(-6, 6)) == 13)
    ratio = F.col("rate") / F.col("year")
    return yearly.where("full and year > 0").groupBy((F.col("t") % 12).alias("month")).agg(
        ((F.sum(ratio) + 1) / (F.count("*") + 1)).alias("season"))


def smooth(rates: np.ndarray, weight: float) -> np.ndarray:
    """The level before each month, and last the one after all of them."""
    levels = [float(np.mean(rates[:3]))]
    for rate in rates:
        levels.append(levels[-1] + weight * (rate - levels[-1]))
    return np.array(levels)


def fit_level(rates: np.ndarray, horizon: int) -> tuple[float, list[float]]:
    """The latest level of a series, and the error of forecasts 1 to ``horizon`` months ahead.

    Errors are root mean squares over forecasts from all earlier months. Those further ahead than
    the series allows to test count as the furthest tested.
    """
    start = min(START_MONTHS, len(rates) - 1)
    levels = min((smooth(rates, w) for w in WEIGHTS),
                 key=lambda level: np.square(rates - level[:-1])[start:].sum())
    errors = []
    for ahead in range(horizon):
        off = rates[start + ahead:] - levels[start:len(rates) - ahead]
        errors.append(float(np.sqrt(np.mean(np.square(off)))) if len(off) else errors[-1])
    return float(levels[-1]), errors


def sales_forecast(orders: DataFrame, horizon: int = 6) -> DataFrame:
    """Completed sales expected in the ``horizon`` months after the history.

    The history ends with the last month that has a usual number of series; later orders, such as
    those with a wrong year, are left out. In about four of five months, sales should lie between
    ``low_sales`` and ``high_sales``.
    -> category, channel, ym, forecast_sales, low_sales, high_sales
    """
    ship_package(orders.sparkSession)
    series = monthly_completed_sales(orders)
    season = seasons(series)

    def seasonal(df: DataFrame) -> DataFrame:
        """With ``factor``: what a daily level of 1 gives in month ``t``."""
        return df.join(season, df["t"] % 12 == season["month"], "left").withColumn(
            "factor", F.coalesce("season", F.lit(1.0)) * _days(F.col("t")))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("t")
        level, errors = fit_level(rows["rate"].to_numpy(float), horizon)
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "channel": rows["channel"].iloc[0],
            "t": rows["t"].iloc[-1] + np.arange(1, horizon + 1), "level": level, "error": errors})

    # A group holds one series, a row for each month.
    levels = seasonal(series).select("category", "channel", "t", (F.col("sales") / F.col("factor"))
                                     .alias("rate")).groupBy("category", "channel").applyInPandas(
        fit, "category string, channel string, t int, level double, error double")
    ym = F.format_string("%04d-%02d", F.floor(F.col("t") / 12).cast("int"), F.col("t") % 12 + 1)
    sales = lambda level: F.greatest(F.lit(0.0), level * F.col("factor"))
    level, bound = F.col("level"), BOUND * F.col("error")
    return seasonal(levels).select(
        "category", "channel", ym.alias("ym"), sales(level).alias("forecast_sales"),
        sales(level - bound).alias("low_sales"), sales(level + bound).alias("high_sales"))
