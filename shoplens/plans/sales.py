"""Sales decline: monthly series, channel and region breakdowns, and where the change sits.

"Sales" are orders with status exactly ``completed``. Re-sent order rows count once. A
month is the ``yyyy-MM`` of the order date read strictly; invalid dates give a NULL month
(its own group) unless a query says they are left out.

Every query projects and filters before removing copies, so the scan reads only the
columns it needs with the filters pushed down, and only those columns shuffle. Queries
that need the buyer's prefecture first aggregate orders per buyer, then join the member
table: a buyer with a huge number of orders shrinks to one row per task before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.functions import percent, year_month
from shoplens.operators.changepoint import best_split, split_recursively
from shoplens.operators.dedupe import distinct_rows
from shoplens.operators.ranking import sort_small

COMPLETED = "completed"
CANCELLED = "cancelled"
# Prefectures compared in the regional sales view: Hokkaido, Tokyo, Osaka, Kanagawa.
WATCHED_PREFECTURES = ["北海道", "東京都", "大阪府", "神奈川県"]


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _ym(date_col: str = "order_date") -> Column:
    return year_month(date_col).alias("ym")


def _members(users: DataFrame, *cols: str) -> DataFrame:
    return distinct_rows(users, "user_id", *cols)


def _month_range(start: str, end: str) -> list[str]:
    y, m = int(start[:4]), int(start[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= end:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def with_every_month(monthly: DataFrame, *segment: str) -> DataFrame:
    """``monthly`` with a row for each segment and each month of the data's own range.

    Months run from the first to the last in which at least half as many segments have a row as in
    a usual month, so orders with a wrong year don't stretch the range. Added rows have NULL values.
    """
    present = monthly.where(F.col("ym").isNotNull()).groupBy("ym").agg(F.count("*").alias("_segments"))
    usual = present.where(2 * F.col("_segments") >= present.agg(F.median("_segments")).scalar())
    bounds = usual.agg(F.to_date(F.min("ym"), "yyyy-MM").alias("first"),
                       F.to_date(F.max("ym"), "yyyy-MM").alias("last"))
    months = bounds.select(F.sequence("first", "last", F.expr("interval 1 month")).alias("m"))
    grid = monthly.select(*[F.col(c).alias(f"_{c}") for c in segment]).distinct().select(
        "*", F.explode(months.scalar()).alias("_month")).withColumn(
        "_ym", F.date_format("_month", "yyyy-MM"))
    same = F.col("_ym") == F.col("ym")
    for c in segment:
        same = same & F.col(f"_{c}").eqNullSafe(F.col(c))
    values = [c for c in monthly.columns if c not in (*segment, "ym")]
    return grid.join(monthly, same, "left").select(
        *[F.col(f"_{c}").alias(c) for c in segment], F.col("_ym").alias("ym"), *values)


# --------------------------------------------------------------------------- monthly series

def monthly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders of every status per month, sorted by month -> ym, cnt."""
    o = distinct_rows(orders, "order_id", _ym())
    return o.groupBy("ym").agg(F.count("*").alias("cnt")).transform(lambda d: sort_small(d, "ym"))


MONTHLY_ORDER_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT order_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders)
SELECT ym, count(*) AS cnt FROM o GROUP BY ym ORDER BY ym
"""


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Completed orders and their value per month -> ym, order_count, total_sales."""
    o = distinct_rows(orders.where(_is("status", COMPLETED)), "order_id", _ym(), "total_amount")
    return (o.groupBy("ym")
            .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("total_sales"))
            .transform(lambda d: sort_small(d, "ym")))


MONTHLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed')
SELECT ym, count(*) AS order_count, sum(total_amount)::BIGINT AS total_sales
FROM o GROUP BY ym ORDER BY ym
"""


def orders_by_channel(orders: DataFrame) -> DataFrame:
    """Orders of every status per channel as stored -> channel, cnt."""
    o = distinct_rows(orders, "order_id", "channel")
    return o.groupBy("channel").agg(F.count("*").alias("cnt"))


ORDERS_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS cnt
FROM (SELECT DISTINCT order_id, channel FROM shop_orders) GROUP BY channel
"""


def monthly_category_sales(orders: DataFrame) -> DataFrame:
    """Completed sales per month and category -> ym, category, total_sales."""
    o = distinct_rows(orders.where(_is("status", COMPLETED)),
                      "order_id", _ym(), "category", "total_amount")
    return (o.groupBy("ym", "category").agg(F.sum("total_amount").alias("total_sales"))
            .transform(lambda d: sort_small(d, "ym", "category")))


MONTHLY_CATEGORY_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, category, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed')
SELECT ym, category, sum(total_amount)::BIGINT AS total_sales
FROM o GROUP BY ym, category ORDER BY ym, category
"""


def monthly_cancel_rate(orders: DataFrame) -> DataFrame:
    """Cancelled share of all orders per month and channel.

    -> ym, channel, total_orders, cancelled, cancel_rate_pct
    """
    o = distinct_rows(orders, "order_id", _ym(), "channel", "status")
    agg = o.groupBy("ym", "channel").agg(
        F.count("*").alias("total_orders"),
        F.count_if(_is("status", CANCELLED)).alias("cancelled"))
    return (agg.withColumn("cancel_rate_pct", percent("cancelled", "total_orders"))
            .transform(lambda d: sort_small(d, "ym", "channel")))


MONTHLY_CANCEL_RATE_SQL = """
WITH o AS (SELECT DISTINCT order_id, channel, status,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
a AS (SELECT ym, channel, count(*) AS total_orders,
        count(*) FILTER (WHERE status = 'cancelled') AS cancelled
      FROM o GROUP BY ym, channel)
SELECT ym, channel, total_orders, cancelled,
  CASE WHEN total_orders <> 0 THEN
    ((2000 * cancelled + total_orders) // (2 * total_orders))::DOUBLE / 10 END AS cancel_rate_pct
FROM a ORDER BY ym, channel
"""


def monthly_region_sales(orders: DataFrame, users: DataFrame,
                         prefectures: list[str] | None = None) -> DataFrame:
    """Orders (every status) and their value per month for listed buyer prefectures.

    -> ym, prefecture, order_count, sales
    """
    prefectures = WATCHED_PREFECTURES if prefectures is None else prefectures
    o = distinct_rows(orders.where(F.col("user_id").isNotNull()),
                      "order_id", "user_id", _ym(), "total_amount")
    per_buyer = o.groupBy("user_id", "ym").agg(F.count("*").alias("_n"),
                                               F.sum("total_amount").alias("_amount"))
    members = _members(users.where(F.col("prefecture").isin(prefectures)), "prefecture")
    return (per_buyer.join(members, "user_id")
            .groupBy("ym", "prefecture")
            .agg(F.sum("_n").alias("order_count"), F.sum("_amount").alias("sales"))
            .transform(lambda d: sort_small(d, "ym", "prefecture")))


MONTHLY_REGION_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users)
SELECT o.ym, u.prefecture, count(*) AS order_count, sum(o.total_amount)::BIGINT AS sales
FROM o JOIN u ON o.user_id = u.user_id
WHERE u.prefecture IN ('北海道', '東京都', '大阪府', '神奈川県')
GROUP BY o.ym, u.prefecture ORDER BY o.ym, u.prefecture
"""


def sales_trend_by_segment(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Completed orders and sales per month by channel, buyer prefecture and category.

    -> ym, dimension, segment, order_count, total_sales (one long table)
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED)),
                      "order_id", "user_id", _ym(), "channel", "category", "total_amount")

    def by(dim: str) -> DataFrame:
        return (o.groupBy("ym", F.col(dim).alias("segment"))
                .agg(F.count("*").alias("order_count"),
                     F.sum("total_amount").alias("total_sales"))
                .select("ym", F.lit(dim).alias("dimension"), "segment", "order_count",
                        "total_sales"))

    per_buyer = (o.where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "ym").agg(F.count("*").alias("_n"),
                                               F.sum("total_amount").alias("_amount")))
    by_prefecture = (per_buyer.join(_members(users, "prefecture"), "user_id")
                     .groupBy("ym", F.col("prefecture").alias("segment"))
                     .agg(F.sum("_n").alias("order_count"),
                          F.sum("_amount").alias("total_sales"))
                     .select("ym", F.lit("prefecture").alias("dimension"), "segment",
                             "order_count", "total_sales"))
    return by("channel").unionByName(by_prefecture).unionByName(by("category"))


SALES_TREND_BY_SEGMENT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, channel, category, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed'),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users)
SELECT ym, 'channel' AS dimension, channel AS segment, count(*) AS order_count,
       sum(total_amount)::BIGINT AS total_sales FROM o GROUP BY ym, channel
UNION ALL
SELECT ym, 'prefecture', u.prefecture, count(*), sum(total_amount)::BIGINT
  FROM o JOIN u ON o.user_id = u.user_id GROUP BY ym, u.prefecture
UNION ALL
SELECT ym, 'category', category, count(*), sum(total_amount)::BIGINT FROM o GROUP BY ym, category
"""


def order_cube(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and value for every subset of (category, channel, prefecture, status).

    ``grouping_id`` has category as its highest bit; 1 marks a rolled-up column, so the
    grand total has 15. -> category, channel, prefecture, status, grouping_id,
    order_count, amount
    """
    o = distinct_rows(orders, "order_id", "user_id", "category", "channel", "status",
                      "total_amount")
    per_buyer = o.groupBy("user_id", "category", "channel", "status").agg(
        F.count("*").alias("_n"), F.sum("total_amount").alias("_amount"))
    with_region = per_buyer.join(_members(users, "prefecture"), "user_id", "left")
    # The cube multiplies its input by 16, so it gets one row per combination of values.
    cells = with_region.groupBy("category", "channel", "prefecture", "status").agg(
        F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount"))
    return (cells.cube("category", "channel", "prefecture", "status")
            .agg(F.grouping_id().alias("grouping_id"), F.sum("_n").alias("order_count"),
                 F.sum("_amount").alias("amount"))
            .select("category", "channel", "prefecture", "status",
                    F.col("grouping_id").cast("long").alias("grouping_id"),
                    "order_count", "amount"))


ORDER_CUBE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, category, channel, status, total_amount
           FROM shop_orders),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users),
j AS (SELECT o.*, u.prefecture FROM o LEFT JOIN u ON o.user_id = u.user_id)
SELECT category, channel, prefecture, status,
  grouping(category, channel, prefecture, status)::BIGINT AS grouping_id,
  count(*) AS order_count, sum(total_amount)::BIGINT AS amount
FROM j GROUP BY CUBE (category, channel, prefecture, status)
"""


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Share of each order outcome per month -> ym, status, cnt, share_pct."""
    o = distinct_rows(orders, "order_id", _ym(), "status")
    counts = o.groupBy("ym", "status").agg(F.count("*").alias("cnt"))
    month_total = F.sum("cnt").over(Window.partitionBy("ym"))
    return counts.select("ym", "status", "cnt", percent(F.col("cnt"), month_total)
                         .alias("share_pct"))


MONTHLY_STATUS_MIX_SQL = """
WITH o AS (SELECT DISTINCT order_id, status,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
c AS (SELECT ym, status, count(*) AS cnt FROM o GROUP BY ym, status),
t AS (SELECT *, sum(cnt) OVER (PARTITION BY ym) AS month_total FROM c)
SELECT ym, status, cnt,
  ((2000 * cnt + month_total) // (2 * month_total))::DOUBLE / 10 AS share_pct
FROM t
"""


# ------------------------------------------------------------------ before / after the split

def _periods(split: str, start: str, end: str) -> tuple[list[str], list[str]]:
    months = _month_range(start, end)
    return [m for m in months if m < split], [m for m in months if m >= split]


def segment_change(orders: DataFrame, users: DataFrame, split: str = "2025-04",
                   start: str = "2024-01", end: str = "2025-12") -> DataFrame:
    """Mean monthly orders per buyer prefecture before and after ``split``.

    Orders of every status count; a mean divides by the period's calendar months.
    -> prefecture, before_avg, after_avg, change_pct
    """
    before, after = _periods(split, start, end)
    nb, na = len(before), len(after)
    o = distinct_rows(orders.where(F.col("user_id").isNotNull()), "order_id", "user_id", _ym())
    o = o.where(F.col("ym").between(start, end))
    per_buyer = o.groupBy("user_id").agg(
        F.count_if(F.col("ym") < split).alias("_b"), F.count_if(F.col("ym") >= split).alias("_a"))
    per_region = (per_buyer.join(_members(users, "prefecture"), "user_id")
                  .groupBy("prefecture").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a")))
    return per_region.select(
        "prefecture",
        (F.col("_b") / F.lit(float(nb))).alias("before_avg"),
        (F.col("_a") / F.lit(float(na))).alias("after_avg"),
        percent(F.col("_a") * nb - F.col("_b") * na, F.col("_b") * na).alias("change_pct"))


SEGMENT_CHANGE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users),
r AS (SELECT u.prefecture,
        count(*) FILTER (WHERE ym < '2025-04') AS b,
        count(*) FILTER (WHERE ym >= '2025-04') AS a
      FROM o JOIN u ON o.user_id = u.user_id
      WHERE ym BETWEEN '2024-01' AND '2025-12' GROUP BY u.prefecture)
SELECT prefecture, b / 15.0 AS before_avg, a / 9.0 AS after_avg,
  CASE WHEN b <> 0 THEN
    (sign(15 * a - 9 * b) * ((2000 * abs(15 * a - 9 * b) + 9 * b) // (2 * 9 * b)))::DOUBLE / 10
  END AS change_pct
FROM r
"""


def sales_change_drivers(orders: DataFrame, users: DataFrame, split: str = "2025-04",
                         start: str = "2024-01", end: str = "2025-12") -> DataFrame:
    """Each segment's part in the change of mean monthly completed sales.

    Dimensions: channel, prefecture (buyer's; NULL when unknown) and category. Within a
    dimension the deltas add up to the total change.
    -> dimension, segment, delta, contribution_pct
    """
    before, after = _periods(split, start, end)
    nb, na = len(before), len(after)
    o = distinct_rows(orders.where(_is("status", COMPLETED)),
                      "order_id", "user_id", _ym(), "channel", "category", "total_amount")
    o = o.where(F.col("ym").between(start, end))
    amount_b = F.when(F.col("ym") < split, F.col("total_amount")).otherwise(0)
    amount_a = F.when(F.col("ym") >= split, F.col("total_amount")).otherwise(0)
    per_buyer = o.groupBy("user_id", "channel", "category").agg(
        F.sum(amount_b).alias("_b"), F.sum(amount_a).alias("_a"))
    wide = per_buyer.join(_members(users, "prefecture"), "user_id", "left")

    def by(dim: str) -> DataFrame:
        return (wide.groupBy(F.col(dim).alias("segment"))
                .agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
                .withColumn("dimension", F.lit(dim)))

    parts = by("channel").unionByName(by("prefecture")).unionByName(by("category"))
    per_dimension = Window.partitionBy("dimension")
    seg_change = F.col("_a") * nb - F.col("_b") * na
    total_change = F.sum("_a").over(per_dimension) * nb - F.sum("_b").over(per_dimension) * na
    return parts.select(
        "dimension", "segment",
        (seg_change / F.lit(float(na * nb))).alias("delta"),
        percent(seg_change, total_change).alias("contribution_pct"))


SALES_CHANGE_DRIVERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, channel, category, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed'),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users),
w AS (SELECT o.*, u.prefecture FROM o LEFT JOIN u ON o.user_id = u.user_id
      WHERE ym BETWEEN '2024-01' AND '2025-12'),
t AS (SELECT coalesce(sum(total_amount) FILTER (WHERE ym < '2025-04'), 0) AS tb,
             coalesce(sum(total_amount) FILTER (WHERE ym >= '2025-04'), 0) AS ta FROM w),
s AS (
  SELECT 'channel' AS dimension, channel AS segment,
    coalesce(sum(total_amount) FILTER (WHERE ym < '2025-04'), 0) AS b,
    coalesce(sum(total_amount) FILTER (WHERE ym >= '2025-04'), 0) AS a FROM w GROUP BY channel
  UNION ALL
  SELECT 'prefecture', prefecture,
    coalesce(sum(total_amount) FILTER (WHERE ym < '2025-04'), 0),
    coalesce(sum(total_amount) FILTER (WHERE ym >= '2025-04'), 0) FROM w GROUP BY prefecture
  UNION ALL
  SELECT 'category', category,
    coalesce(sum(total_amount) FILTER (WHERE ym < '2025-04'), 0),
    coalesce(sum(total_amount) FILTER (WHERE ym >= '2025-04'), 0) FROM w GROUP BY category),
d AS (SELECT s.dimension, s.segment, 15 * s.a - 9 * s.b AS num, 15 * t.ta - 9 * t.tb AS den
      FROM s, t)
SELECT dimension, segment, num::DOUBLE / 135 AS delta,
  CASE WHEN den <> 0 THEN
    (sign(num) * sign(den) * ((2000 * abs(num) + abs(den)) // (2 * abs(den))))::DOUBLE / 10
  END AS contribution_pct
FROM d
"""


def change_onset(orders: DataFrame, min_months: int = 3) -> DataFrame:
    """Per channel, the month where the monthly cancel rate best splits into two levels.

    -> channel, onset_ym, before_avg, after_avg, score
    """
    o = distinct_rows(orders, "order_id", _ym(), "channel", "status").where(
        F.col("ym").isNotNull())
    monthly = o.groupBy("channel", "ym").agg(
        (F.count_if(_is("status", CANCELLED)) * 100.0 / F.count("*")).cast("double")
        .alias("rate"))
    return (best_split(monthly, "channel", "ym", "rate", min_months)
            .withColumnRenamed("onset", "onset_ym"))


CHANGE_ONSET_SQL = """
WITH o AS (SELECT DISTINCT order_id, channel, status,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
m AS (SELECT channel, ym,
        (count(*) FILTER (WHERE status = 'cancelled')) * 100.0 / count(*) AS rate
      FROM o WHERE ym IS NOT NULL GROUP BY channel, ym),
r AS (SELECT channel, ym, rate::DOUBLE AS rate,
        row_number() OVER (PARTITION BY channel ORDER BY ym) AS k,
        sum(rate::DOUBLE) OVER (PARTITION BY channel ORDER BY ym
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        count(*) OVER (PARTITION BY channel) AS n,
        sum(rate::DOUBLE) OVER (PARTITION BY channel) AS total,
        lead(ym) OVER (PARTITION BY channel ORDER BY ym) AS onset
      FROM m),
c AS (SELECT channel, onset, k, s / k AS before_avg, (total - s) / (n - k) AS after_avg,
        (k * (n - k))::DOUBLE / n AS w FROM r WHERE k >= 3 AND n - k >= 3),
sc AS (SELECT *, w * pow(after_avg - before_avg, 2) AS score FROM c),
b AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY score DESC, k) AS rk FROM sc)
SELECT channel, onset AS onset_ym, before_avg, after_avg, score FROM b WHERE rk = 1
"""


def monthly_orders_by_region(orders: DataFrame, users: DataFrame, start: str = "2024-01",
                             end: str = "2025-12") -> DataFrame:
    """Order count (every status) per buyer prefecture and month, empty months as 0.

    -> prefecture, ym, orders. Each present prefecture gets every month of the range.
    """
    o = distinct_rows(orders.where(F.col("user_id").isNotNull()), "order_id", "user_id", _ym())
    per_buyer = (o.where(F.col("ym").between(start, end))
                 .groupBy("user_id", "ym").agg(F.count("*").alias("_n")))
    counts = (per_buyer.join(_members(users, "prefecture"), "user_id")
              .groupBy("prefecture", "ym").agg(F.sum("_n").alias("orders")))
    months = F.array(*[F.lit(m) for m in _month_range(start, end)])
    grid = (counts.select("prefecture").distinct()
            .select("prefecture", F.explode(months).alias("ym")).alias("g"))
    filled = counts.alias("c")
    return (grid.join(filled, (F.col("g.ym") == F.col("c.ym"))
                      & F.col("g.prefecture").eqNullSafe(F.col("c.prefecture")), "left")
            .select(F.col("g.prefecture").alias("prefecture"), F.col("g.ym").alias("ym"),
                    F.coalesce(F.col("c.orders"), F.lit(0)).alias("orders")))


def region_order_onset(orders: DataFrame, users: DataFrame, start: str = "2024-01",
                       end: str = "2025-12", min_months: int = 3) -> DataFrame:
    """Per buyer prefecture, the month where the monthly order count best splits.

    -> prefecture, onset_ym, before_avg, after_avg, score
    """
    series = monthly_orders_by_region(orders, users, start, end)
    return (best_split(series, "prefecture", "ym", "orders", min_months)
            .withColumnRenamed("onset", "onset_ym"))


REGION_ORDER_ONSET_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
u AS (SELECT DISTINCT user_id, prefecture FROM shop_users),
c AS (SELECT u.prefecture, o.ym, count(*) AS orders FROM o JOIN u ON o.user_id = u.user_id
      WHERE o.ym BETWEEN '2024-01' AND '2025-12' GROUP BY u.prefecture, o.ym),
months AS (SELECT strftime(d, '%Y-%m') AS ym
           FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
g AS (SELECT p.prefecture, months.ym FROM (SELECT DISTINCT prefecture FROM c) p, months),
m AS (SELECT g.prefecture, g.ym, coalesce(c.orders, 0) AS v FROM g LEFT JOIN c
      ON g.ym = c.ym AND g.prefecture IS NOT DISTINCT FROM c.prefecture),
r AS (SELECT prefecture, ym,
        row_number() OVER (PARTITION BY prefecture ORDER BY ym) AS k,
        sum(v) OVER (PARTITION BY prefecture ORDER BY ym
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        count(*) OVER (PARTITION BY prefecture) AS n,
        sum(v) OVER (PARTITION BY prefecture) AS total,
        lead(ym) OVER (PARTITION BY prefecture ORDER BY ym) AS onset
      FROM m),
sc AS (SELECT prefecture, onset, k, s::DOUBLE / k AS before_avg,
         (total - s)::DOUBLE / (n - k) AS after_avg, (k * (n - k))::DOUBLE / n AS w
       FROM r WHERE k >= 3 AND n - k >= 3),
b AS (SELECT *, w * pow(after_avg - before_avg, 2) AS score,
        row_number() OVER (PARTITION BY prefecture
                           ORDER BY w * pow(after_avg - before_avg, 2) DESC, k) AS rk FROM sc)
SELECT prefecture, onset AS onset_ym, before_avg, after_avg, score FROM b WHERE rk = 1
"""


def channel_growth(orders: DataFrame, year: int = 2025) -> DataFrame:
    """Completed sales per channel in ``year`` against the year before.

    -> channel, prior_sales, sales, growth_pct
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED)), "order_id", "channel",
                      F.substring(year_month("order_date"), 1, 4).cast("int").alias("_year"), "total_amount")
    o = o.where(F.col("_year").isin(year - 1, year))
    agg = o.groupBy("channel").agg(
        F.sum(F.when(F.col("_year") == year - 1, F.col("total_amount")).otherwise(0))
        .alias("prior_sales"),
        F.sum(F.when(F.col("_year") == year, F.col("total_amount")).otherwise(0))
        .alias("sales"))
    return agg.withColumn("growth_pct", percent(F.col("sales") - F.col("prior_sales"),
                                                "prior_sales"))


CHANNEL_GROWTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, channel, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN year(try_strptime(order_date, '%Y-%m-%d')) END AS y
  FROM shop_orders WHERE status = 'completed'),
a AS (SELECT channel,
        coalesce(sum(total_amount) FILTER (WHERE y = 2024), 0) AS prior_sales,
        coalesce(sum(total_amount) FILTER (WHERE y = 2025), 0) AS sales
      FROM o WHERE y IN (2024, 2025) GROUP BY channel)
SELECT channel, prior_sales::BIGINT AS prior_sales, sales::BIGINT AS sales,
  CASE WHEN prior_sales <> 0 THEN
    (sign(sales - prior_sales) * ((2000 * abs(sales - prior_sales) + prior_sales)
      // (2 * prior_sales)))::DOUBLE / 10 END AS growth_pct
FROM a
"""


def monthly_kpi_summary(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row of shop health figures per month present in orders or events.

    -> ym, orders, completed_orders, sales, cancel_rate_pct, active_users, events, views,
    purchases, conversion_pct
    """
    o = distinct_rows(orders, "order_id", _ym(), "status", "total_amount").where(
        F.col("ym").isNotNull())
    order_kpis = o.groupBy("ym").agg(
        F.count("*").alias("orders"),
        F.count_if(_is("status", COMPLETED)).alias("completed_orders"),
        F.sum(F.when(_is("status", COMPLETED), F.col("total_amount")).otherwise(0))
        .alias("sales"),
        F.count_if(_is("status", CANCELLED)).alias("_cancelled"))
    e = distinct_rows(events, "session_id", "user_id", _ym("session_date"), "event_type").where(
        F.col("ym").isNotNull())
    per_user = e.groupBy("ym", "user_id").agg(
        F.count("*").alias("_events"),
        F.count_if(_is("event_type", "view")).alias("_views"),
        F.count_if(_is("event_type", "purchase")).alias("_purchases"))
    event_kpis = per_user.groupBy("ym").agg(
        F.count("user_id").alias("active_users"), F.sum("_events").alias("events"),
        F.sum("_views").alias("views"), F.sum("_purchases").alias("purchases"))
    both = order_kpis.join(event_kpis, "ym", "full")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return both.select(
        "ym", zero("orders"), zero("completed_orders"), zero("sales"),
        percent("_cancelled", "orders").alias("cancel_rate_pct"),
        zero("active_users"), zero("events"), zero("views"), zero("purchases"),
        percent("purchases", "views").alias("conversion_pct")).transform(lambda d: sort_small(d, "ym"))


MONTHLY_KPI_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, status, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders),
e AS (SELECT DISTINCT session_id, user_id, event_type,
    CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(session_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_events),
ok AS (SELECT ym, count(*) AS orders,
         count(*) FILTER (WHERE status = 'completed') AS completed_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS sales,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled
       FROM o WHERE ym IS NOT NULL GROUP BY ym),
ek AS (SELECT ym, count(DISTINCT user_id) AS active_users, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
       FROM e WHERE ym IS NOT NULL GROUP BY ym),
j AS (SELECT coalesce(ok.ym, ek.ym) AS ym, coalesce(orders, 0) AS orders,
        coalesce(completed_orders, 0) AS completed_orders, coalesce(sales, 0)::BIGINT AS sales,
        coalesce(cancelled, 0) AS cancelled, coalesce(active_users, 0) AS active_users,
        coalesce(events, 0) AS events, coalesce(views, 0) AS views,
        coalesce(purchases, 0) AS purchases
      FROM ok FULL JOIN ek ON ok.ym = ek.ym)
SELECT ym, orders, completed_orders, sales,
  CASE WHEN orders <> 0 THEN ((2000 * cancelled + orders) // (2 * orders))::DOUBLE / 10 END
    AS cancel_rate_pct,
  active_users, events, views, purchases,
  CASE WHEN views <> 0 THEN ((2000 * purchases + views) // (2 * views))::DOUBLE / 10 END
    AS conversion_pct
FROM j ORDER BY ym
"""


def registration_cohort_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders, buyers and sales per sign-up month and order month.

    -> cohort_ym, ym, buyers, orders, sales
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED) & F.col("user_id").isNotNull()),
                      "order_id", "user_id", _ym(), "total_amount").where(
        F.col("ym").isNotNull())
    per_buyer = o.groupBy("user_id", "ym").agg(F.count("*").alias("_n"),
                                               F.sum("total_amount").alias("_amount"))
    members = distinct_rows(users, "user_id",
                            year_month("registration_date").alias("cohort_ym"))
    return (per_buyer.join(members, "user_id")
            .groupBy("cohort_ym", "ym")
            .agg(F.count("*").alias("buyers"), F.sum("_n").alias("orders"),
                 F.sum("_amount").alias("sales")))


REGISTRATION_COHORT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed'),
u AS (SELECT DISTINCT user_id,
    CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(registration_date, '%Y-%m-%d'), '%Y-%m') END AS cohort_ym
  FROM shop_users)
SELECT u.cohort_ym, o.ym, count(DISTINCT o.user_id) AS buyers, count(*) AS orders,
  sum(o.total_amount)::BIGINT AS sales
FROM o JOIN u ON o.user_id = u.user_id WHERE o.ym IS NOT NULL
GROUP BY u.cohort_ym, o.ym
"""


# ------------------------------------------------------------------------ change points

def segment_month_series(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly series per segment of channel, buyer prefecture and category.

    Metrics: ``orders`` (every status, empty months as 0) and ``cancel_rate``
    (cancelled share in percent; months without orders are skipped). ``noise`` is the variance
    that counting alone gives a value.
    -> metric, dimension, segment, ym, value, noise
    """
    o = distinct_rows(orders, "order_id", "user_id", _ym(), "channel", "category", "status")
    o = o.where(F.col("ym").isNotNull())
    per_buyer = o.groupBy("user_id", "ym", "channel", "category").agg(
        F.count("*").alias("_n"), F.count_if(_is("status", CANCELLED)).alias("_c"))
    wide = per_buyer.join(_members(users, "prefecture"), "user_id", "left")
    out = None
    for dim in ("channel", "prefecture", "category"):
        part = (wide.groupBy(F.col(dim).alias("segment"), "ym")
                .agg(F.sum("_n").alias("_n"), F.sum("_c").alias("_c"))
                .withColumn("dimension", F.lit(dim)))
        out = part if out is None else out.unionByName(part)
    base = (with_every_month(out, "dimension", "segment")
            .withColumn("_n", F.coalesce("_n", F.lit(0))))
    counts = base.select(F.lit("orders").alias("metric"), "dimension", "segment", "ym",
                         F.col("_n").cast("double").alias("value"),
                         F.greatest("_n", F.lit(1)).cast("double").alias("noise"))
    share = (F.col("_c") + 1) / (F.col("_n") + 2)
    rates = base.where(F.col("_n") > 0).select(
        F.lit("cancel_rate").alias("metric"), "dimension", "segment", "ym",
        (F.col("_c") * 100.0 / F.col("_n")).cast("double").alias("value"),
        (10000 * share * (1 - share) / F.col("_n")).cast("double").alias("noise"))
    return counts.unionByName(rates)


def change_points(orders: DataFrame, users: DataFrame, min_months: int = 3,
                  penalty: float = 3.0) -> DataFrame:
    """All regime changes per segment's monthly series, by binary segmentation.

    A split is kept when its score beats ``penalty`` times the series' noise variance, at least
    that of counting, times ln(months); each part is split again until no split pays or a part
    is shorter than ``2 * min_months``.
    -> metric, dimension, segment, change_ym, level_before, level_after, score, rank
    """
    return split_recursively(segment_month_series(orders, users), min_months, penalty)
