"""Planting known anomalies in any orders or events table, to test the investigations.

Each injector takes landing-shaped DataFrames and returns them with one anomaly planted.
Which rows change depends only on a seed and the row's id (a keyed hash), never on
partitioning, so a rerun with the same seed plants the same rows on any cluster.
Outputs hold each id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplens.functions import parse_date, uniform_draw
from shoplens.operators.dedupe import distinct_rows
from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart

ORDER_COLUMNS = ["order_id", "user_id", "order_date", "status", "total_amount", "channel",
                 "category"]
EVENT_COLUMNS = ["session_id", "user_id", "product_id", "category", "event_type",
                 "session_date", "channel"]
# Profile shared by the planted bot ring: male, Saitama prefecture, signed up the same day.
BOT_PROFILE = {"gender": "M", "prefecture": "埼玉県", "registration_date": "2024-11-15"}
BOT_AGE_RANGE = (25, 40)


def inject_order_drop(orders: DataFrame, users: DataFrame, lines: DataFrame | None = None,
                      region: str = "北海道", since: str = "2025-04-01", p: float = 0.7,
                      seed: int = 42) -> tuple[DataFrame, DataFrame | None]:
    """Remove share ``p`` of the orders of buyers in ``region`` from ``since`` on.

    Returns (orders, lines): the distinct orders minus the removed ones, and the distinct
    lines minus the lines of removed orders (None when no lines are given).
    """
    o = distinct_rows(orders, *ORDER_COLUMNS)
    region_members = (users.where(F.col("prefecture") == region).select("user_id")
                      .where(F.col("user_id").isNotNull()).distinct())
    candidates = o.where((parse_date("order_date") >= F.to_date(F.lit(since)))
                         & (uniform_draw(seed, "order_drop", "order_id") < F.lit(p)))
    removed = join_hot_keys_apart(candidates, region_members, "user_id",
                                  find_hot_keys(orders, "user_id"), "left_semi").select("order_id")
    kept = o.join(removed, "order_id", "left_anti").select(*ORDER_COLUMNS)
    kept_lines = None
    if lines is not None:
        kept_lines = distinct_rows(lines).join(removed, "order_id", "left_anti").select(
            *lines.columns)
    return kept, kept_lines


def inject_cancel_spike(orders: DataFrame, channel: str = "mobile", since: str = "2025-07-01",
                        p: float = 0.75, seed: int = 42) -> DataFrame:
    """From ``since`` on, ``channel`` orders become cancelled with probability ``p``,
    else completed."""
    o = distinct_rows(orders, *ORDER_COLUMNS)
    target = (F.col("channel") == channel) & (parse_date("order_date")
                                              >= F.to_date(F.lit(since)))
    redrawn = F.when(uniform_draw(seed, "cancel_spike", "order_id") < F.lit(p),
                     "cancelled").otherwise("completed")
    return o.withColumn("status", F.when(target, redrawn).otherwise(F.col("status")))


def inject_funnel_break(events: DataFrame, channel: str = "mobile", since: str = "2025-07-01",
                        seed: int = 42, shares: tuple[float, float, float] = (0.3, 0.2, 0.5)
                        ) -> DataFrame:
    """From ``since`` on, ``channel`` events never purchase: event types are redrawn as
    view, add_to_cart or abandon with the given shares."""
    e = distinct_rows(events, *EVENT_COLUMNS)
    target = (F.col("channel") == channel) & (parse_date("session_date")
                                              >= F.to_date(F.lit(since)))
    u = uniform_draw(seed, "funnel_break", "session_id")
    view, cart, _ = shares
    redrawn = (F.when(u < F.lit(view), "view").when(u < F.lit(view + cart), "add_to_cart")
               .otherwise("abandon"))
    return e.withColumn("event_type", F.when(target, redrawn).otherwise(F.col("event_type")))


def inject_cart_bots(users: DataFrame, events: DataFrame, products: DataFrame,
                     ids: list[int] | None = None, seed: int = 42, year: int = 2025,
                     per_month: tuple[int, int] = (40, 60), p_cart: float = 0.75,
                     category: str = "electronics", min_price: int = 30000
                     ) -> tuple[DataFrame, DataFrame]:
    """Plant a cart-hoarding ring. Returns (users, events).

    The ring's member rows get one shared profile; every distinct event is kept and, per
    ring member and month of ``year``, ``per_month`` events are added: web cart adds
    (share ``p_cart``) and abandons on ``category`` products priced at least
    ``min_price``. New session ids continue after the largest existing one.
    """
    ids = list(range(991, 999)) if ids is None else list(ids)
    spark = events.sparkSession
    lo_age, hi_age = BOT_AGE_RANGE
    is_bot = F.col("user_id").isin(ids)
    bot_age = (F.lit(lo_age) + F.floor(uniform_draw(seed, "bot_age", "user_id")
                                       * (hi_age - lo_age + 1))).cast("int")
    profiled = distinct_rows(users).select(
        "user_id", "name",
        F.when(is_bot, bot_age).otherwise(F.col("age")).alias("age"),
        *[F.when(is_bot, F.lit(v)).otherwise(F.col(c)).alias(c)
          for c, v in BOT_PROFILE.items() if c in ("gender", "prefecture")],
        F.when(is_bot, F.lit(BOT_PROFILE["registration_date"]))
        .otherwise(F.col("registration_date")).alias("registration_date"),
        "email").select(*users.columns)

    targets = (products.where((F.col("category") == category) & (F.col("price") >= min_price))
               .select("product_id", "category")
               .withColumn("_slot", F.row_number().over(Window.orderBy("product_id")) - 1))
    n_targets = targets.agg(F.count("*")).scalar()
    start_id = events.agg(F.coalesce(F.max("session_id"), F.lit(0))).scalar()

    lo_n, hi_n = per_month
    ring = spark.createDataFrame([(i, uid) for i, uid in enumerate(ids)],
                                 "bot_rank int, user_id long")
    months = ring.select("bot_rank", "user_id", F.explode(F.sequence(F.lit(1), F.lit(12)))
                         .alias("month"))
    months = months.withColumn(
        "_n", (F.lit(lo_n) + F.floor(uniform_draw(seed, "bot_n", "user_id", "month")
                                     * (hi_n - lo_n + 1))).cast("int"))
    planted = months.select("bot_rank", "user_id", "month",
                            F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("k"))
    first_day = F.make_date(F.lit(year), F.col("month"), F.lit(1))
    days = F.dayofmonth(F.last_day(first_day))
    day = F.floor(uniform_draw(seed, "bot_day", "user_id", "month", "k") * days).cast("int")
    planted = planted.select(
        (start_id + (F.col("bot_rank") * 12 + F.col("month") - 1) * (hi_n + 1) + F.col("k"))
        .cast("long").alias("session_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.floor(uniform_draw(seed, "bot_product", "user_id", "month", "k") * n_targets)
        .cast("int").alias("_slot"),
        F.when(uniform_draw(seed, "bot_type", "user_id", "month", "k") < F.lit(p_cart),
               "add_to_cart").otherwise("abandon").alias("event_type"),
        F.date_format(F.date_add(first_day, day), "yyyy-MM-dd").alias("session_date"),
        F.lit("web").alias("channel"))
    new_events = planted.join(targets, "_slot").select(*EVENT_COLUMNS)
    return profiled, distinct_rows(events, *EVENT_COLUMNS).unionByName(new_events)
