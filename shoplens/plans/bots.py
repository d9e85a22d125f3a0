"""Cart-hoarding investigation: activity outliers, their funnel, profile, targets and timing.

Re-sent event rows count once. A member's activity is its number of distinct events.
The detector flags members whose activity is at least ``factor`` times the median of
active members *and* whose events are mostly cart adds and abandons rather than views
and purchases.

Every query here aggregates events per member (or per member and month, product or
channel) before it joins anything: suspects are by definition the busiest accounts, and
aggregating first turns each of them into one row per task. The median uses a histogram
of counts, never a sort of all members in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions import age_group, parse_date, percent, year_month
from shoplens.operators.components import connected_components
from shoplens.operators.dedupe import distinct_rows
from shoplens.operators.median import median_of_counts
from shoplens.operators.ranking import top_k
from shoplens.operators.traits import cohort_traits
from shoplens.sources.tables import written

SUSPECT_LOW, SUSPECT_HIGH = 991, 998
FUNNEL_TYPES = [("add_to_cart", "cart_adds"), ("purchase", "purchases"),
                ("abandon", "abandons"), ("view", "views")]


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def member_activity(events: DataFrame) -> DataFrame:
    """Per non-NULL user_id: total_sessions and its cart_adds, purchases, abandons, views.

    NULL or unknown event types count only in total_sessions.
    """
    return activity_of(distinct_rows(events.where(F.col("user_id").isNotNull()),
                                     "session_id", "user_id", "event_type"))


def activity_of(distinct_events: DataFrame) -> DataFrame:
    """``member_activity`` of events that are free of copies and have a member."""
    return distinct_events.groupBy("user_id").agg(
        F.count("*").alias("total_sessions"),
        *[F.count_if(_is("event_type", t)).alias(name) for t, name in FUNNEL_TYPES])


def top_session_users(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active members, busiest first, ties by smaller user_id.

    -> user_id, total_sessions, cart_adds, purchases, abandons, views
    """
    return top_k(member_activity(events), k, F.desc("total_sessions"), F.asc("user_id"))


TOP_SESSION_USERS_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events
           WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS total_sessions,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  count(*) FILTER (WHERE event_type = 'abandon') AS abandons,
  count(*) FILTER (WHERE event_type = 'view') AS views
FROM e GROUP BY user_id ORDER BY total_sessions DESC, user_id LIMIT 20
"""


def suspect_order_counts(orders: DataFrame, lo: int = SUSPECT_LOW,
                         hi: int = SUSPECT_HIGH) -> DataFrame:
    """Distinct orders per account with id in [lo, hi]; no row without orders.

    -> user_id, order_count
    """
    o = distinct_rows(orders.where(F.col("user_id").between(lo, hi)), "order_id", "user_id")
    return o.groupBy("user_id").agg(F.count("*").alias("order_count"))


SUSPECT_ORDER_COUNTS_SQL = """
SELECT user_id, count(*) AS order_count
FROM (SELECT DISTINCT order_id, user_id FROM shop_orders WHERE user_id BETWEEN 991 AND 998)
GROUP BY user_id
"""


def suspect_profiles(users: DataFrame, lo: int = SUSPECT_LOW,
                     hi: int = SUSPECT_HIGH) -> DataFrame:
    """Profiles of members with id in [lo, hi], sorted by id.

    -> user_id, name, age, gender, prefecture, registration_date (a date; NULL if invalid)
    """
    u = distinct_rows(users.where(F.col("user_id").between(lo, hi)),
                      "user_id", "name", "age", "gender", "prefecture",
                      parse_date("registration_date").alias("registration_date"))
    return u.orderBy("user_id")


SUSPECT_PROFILES_SQL = """
SELECT DISTINCT user_id, name, age, gender, prefecture,
  CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(registration_date, '%Y-%m-%d')::DATE END AS registration_date
FROM shop_users WHERE user_id BETWEEN 991 AND 998 ORDER BY user_id
"""


def _with_median(activity: DataFrame, factor: float) -> DataFrame:
    """Activity rows of outliers (total >= factor x median), with ``median_sessions``."""
    median = median_of_counts(activity, "total_sessions", "median_sessions").scalar()
    return (activity.where(F.col("total_sessions") >= F.lit(float(factor)) * median)
            .withColumn("median_sessions", median.cast("double")))


def session_outliers(events: DataFrame, factor: float = 3) -> DataFrame:
    """Members with at least ``factor`` times the median activity of active members.

    -> user_id, total_sessions, median_sessions
    """
    activity = member_activity(events).select("user_id", "total_sessions")
    return _with_median(activity, factor).select("user_id", "total_sessions",
                                                 "median_sessions")


SESSION_OUTLIERS_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id FROM shop_events WHERE user_id IS NOT NULL),
a AS (SELECT user_id, count(*) AS total_sessions FROM e GROUP BY user_id),
m AS (SELECT median(total_sessions)::DOUBLE AS median_sessions FROM a)
SELECT user_id, total_sessions, median_sessions FROM a, m
WHERE total_sessions >= 3 * median_sessions
"""


def cart_without_purchase(events: DataFrame, min_adds: int = 1) -> DataFrame:
    """Members with at least ``min_adds`` cart adds and no purchase event.

    -> user_id, cart_adds, abandons
    """
    a = member_activity(events)
    return (a.where((F.col("cart_adds") >= min_adds) & (F.col("purchases") == 0))
            .select("user_id", "cart_adds", "abandons"))


CART_WITHOUT_PURCHASE_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events
           WHERE user_id IS NOT NULL),
a AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e GROUP BY user_id)
SELECT user_id, cart_adds, abandons FROM a WHERE cart_adds >= 1 AND purchases = 0
"""


def flag_cart_bots(activity: DataFrame, factor: float = 3, min_pct: float = 80) -> DataFrame:
    """The detector's rule over per-member activity rows (as ``member_activity`` returns).

    -> user_id, total_sessions, cart_adds, purchases, abandons, views, hoarding_pct
    """
    hoarded = F.col("cart_adds") + F.col("abandons")
    flagged = _with_median(activity, factor).where(
        hoarded * 100 >= F.lit(float(min_pct)) * F.col("total_sessions"))
    return flagged.select("user_id", "total_sessions", "cart_adds", "purchases", "abandons",
                          "views", percent(hoarded, "total_sessions").alias("hoarding_pct"))


def detect_cart_bots(events: DataFrame, factor: float = 3, min_pct: float = 80) -> DataFrame:
    """Activity outliers whose cart adds and abandons reach ``min_pct`` of their events.

    -> user_id, total_sessions, cart_adds, purchases, abandons, views, hoarding_pct
    """
    return flag_cart_bots(member_activity(events), factor, min_pct)


DETECT_CART_BOTS_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events
           WHERE user_id IS NOT NULL),
a AS (SELECT user_id, count(*) AS total_sessions,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons,
        count(*) FILTER (WHERE event_type = 'view') AS views FROM e GROUP BY user_id),
m AS (SELECT median(total_sessions) AS med FROM a)
SELECT user_id, total_sessions, cart_adds, purchases, abandons, views,
  ((2000 * (cart_adds + abandons) + total_sessions) // (2 * total_sessions))::DOUBLE / 10
    AS hoarding_pct
FROM a, m
WHERE total_sessions >= 3 * med AND (cart_adds + abandons) * 100 >= 80 * total_sessions
"""

# Suspects as a CTE, shared by the SQL of the queries that start from the detector.
_SUSPECTS_CTE = """
e0 AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events
       WHERE user_id IS NOT NULL),
a0 AS (SELECT user_id, count(*) AS t,
         count(*) FILTER (WHERE event_type IN ('add_to_cart', 'abandon')) AS h
       FROM e0 GROUP BY user_id),
suspects AS (SELECT user_id FROM a0 WHERE t >= 3 * (SELECT median(t) FROM a0)
             AND h * 100 >= 80 * t)"""


def suspects_of(events: DataFrame) -> DataFrame:
    """The user_ids the cart-bot detector flags with its default parameters."""
    return detect_cart_bots(events).select("user_id")


def _events_and_suspects(events: DataFrame, suspects: DataFrame | None,
                         *cols: str | Column) -> tuple[DataFrame, DataFrame]:
    """The distinct events of members with ``cols``, and the suspects found in them.

    Both sides of a query read the same projection, so copies are removed once. Filter events
    by type after grouping: a filter before it would give each side a scan of its own.
    """
    e = distinct_rows(events.where(F.col("user_id").isNotNull()), "session_id", "user_id",
                      "event_type", *cols)
    if suspects is None:
        suspects = flag_cart_bots(activity_of(e)).select("user_id")
    return e, suspects


def suspect_shared_traits(events: DataFrame, users: DataFrame,
                          suspects: DataFrame | None = None) -> DataFrame:
    """How common each profile value is among suspects versus all members.

    Attributes: gender, prefecture, registration_date (text as stored), age_group.
    -> attribute, value, members, cohort_pct, population_pct
    """
    suspects = suspects_of(events) if suspects is None else suspects
    population = distinct_rows(users, "user_id", "gender", "prefecture", "registration_date",
                               age_group("age").alias("age_group"))
    return cohort_traits(population, suspects, "user_id",
                         ["gender", "prefecture", "registration_date", "age_group"])


SUSPECT_SHARED_TRAITS_SQL = "WITH" + _SUSPECTS_CTE + """,
u AS (SELECT DISTINCT user_id, gender, prefecture, registration_date,
        CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
             WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group FROM shop_users),
long AS (SELECT user_id, 'gender' AS attribute, gender AS value FROM u
         UNION ALL SELECT user_id, 'prefecture', prefecture FROM u
         UNION ALL SELECT user_id, 'registration_date', registration_date FROM u
         UNION ALL SELECT user_id, 'age_group', age_group FROM u),
c AS (SELECT attribute, value,
        count(*) FILTER (WHERE user_id IN (SELECT user_id FROM suspects)) AS members,
        count(*) AS population FROM long GROUP BY attribute, value),
t AS (SELECT *, sum(members) OVER (PARTITION BY attribute) AS cs,
        sum(population) OVER (PARTITION BY attribute) AS ps FROM c)
SELECT attribute, value, members,
  ((2000 * members + cs) // (2 * cs))::DOUBLE / 10 AS cohort_pct,
  ((2000 * population + ps) // (2 * ps))::DOUBLE / 10 AS population_pct
FROM t WHERE members > 0
"""


def suspect_targets(events: DataFrame, products: DataFrame,
                    suspects: DataFrame | None = None) -> DataFrame:
    """Catalog products the suspects add to cart or abandon.

    -> product_id, product_name, category, price, cart_adds, abandons
    """
    e, suspects = _events_and_suspects(events, suspects, "product_id")
    per_member = e.groupBy("user_id", "product_id").agg(
        F.count_if(_is("event_type", "add_to_cart")).alias("_c"),
        F.count_if(_is("event_type", "abandon")).alias("_a"))
    hoarded = (per_member.where("_c + _a > 0").join(suspects, "user_id", "left_semi")
               .groupBy("product_id").agg(F.sum("_c").alias("cart_adds"),
                                          F.sum("_a").alias("abandons")))
    return (products.select("product_id", "product_name", "category", "price")
            .join(hoarded, "product_id"))


SUSPECT_TARGETS_SQL = "WITH" + _SUSPECTS_CTE + """,
e AS (SELECT DISTINCT session_id, user_id, product_id, event_type FROM shop_events
      WHERE event_type IN ('add_to_cart', 'abandon')
        AND user_id IN (SELECT user_id FROM suspects)),
a AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons FROM e GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.price, a.cart_adds, a.abandons
FROM a JOIN shop_products p ON a.product_id = p.product_id
"""


def suspect_timeline(events: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """Monthly distinct events of each suspect -> user_id, ym, sessions."""
    e, suspects = _events_and_suspects(events, suspects, year_month("session_date").alias("ym"))
    per_month = e.groupBy("user_id", "ym").agg(F.count("*").alias("sessions"))
    return per_month.join(suspects, "user_id", "left_semi")


SUSPECT_TIMELINE_SQL = "WITH" + _SUSPECTS_CTE + """,
e AS (SELECT DISTINCT session_id, user_id,
        CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN strftime(try_strptime(session_date, '%Y-%m-%d'), '%Y-%m') END AS ym
      FROM shop_events WHERE user_id IN (SELECT user_id FROM suspects))
SELECT user_id, ym, count(*) AS sessions FROM e GROUP BY user_id, ym
"""


def bot_sales_overlap(events: DataFrame, orders: DataFrame,
                      suspects: DataFrame | None = None) -> DataFrame:
    """Suspects' cart adds beside other buyers' completed sales, per month and category.

    Association only: the two sides are not linked row by row. The suspects are written first, so
    Spark knows how many there are: it filters both scans by a short list, and joins a long one
    after grouping by member.
    -> ym, category, bot_cart_adds, other_sales
    """
    if suspects is None:
        activity = written(member_activity(events), "member-activity")
        suspects = written(flag_cart_bots(activity).select("user_id"), "cart-bots")
    e, _ = _events_and_suspects(events, suspects, year_month("session_date").alias("ym"),
                                "category")
    bot_side = (e.where(_is("event_type", "add_to_cart") & F.col("ym").isNotNull())
                .groupBy("user_id", "ym", "category").agg(F.count("*").alias("_n"))
                .join(suspects, "user_id", "left_semi")
                .groupBy("ym", "category").agg(F.sum("_n").alias("bot_cart_adds")))
    o = distinct_rows(orders.where(_is("status", "completed")), "order_id", "user_id",
                      year_month("order_date").alias("ym"), "category", "total_amount").where(
        F.col("ym").isNotNull())
    sales_side = (o.groupBy("user_id", "ym", "category")
                  .agg(F.sum("total_amount").alias("_s"))
                  .join(suspects, "user_id", "left_anti")
                  .groupBy("ym", "category").agg(F.sum("_s").alias("other_sales")))
    both = bot_side.alias("b").join(
        sales_side.alias("s"),
        (F.col("b.ym") == F.col("s.ym")) & F.col("b.category").eqNullSafe(F.col("s.category")),
        "full")
    return both.select(
        F.coalesce(F.col("b.ym"), F.col("s.ym")).alias("ym"),
        F.when(F.col("b.ym").isNotNull(), F.col("b.category")).otherwise(F.col("s.category"))
        .alias("category"),
        F.coalesce(F.col("bot_cart_adds"), F.lit(0)).cast("long").alias("bot_cart_adds"),
        F.coalesce(F.col("other_sales"), F.lit(0)).cast("long").alias("other_sales"))


BOT_SALES_OVERLAP_SQL = "WITH" + _SUSPECTS_CTE + """,
e AS (SELECT DISTINCT session_id, category,
        CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN strftime(try_strptime(session_date, '%Y-%m-%d'), '%Y-%m') END AS ym
      FROM shop_events WHERE event_type = 'add_to_cart'
        AND user_id IN (SELECT user_id FROM suspects)),
b AS (SELECT ym, category, count(*) AS bot_cart_adds FROM e WHERE ym IS NOT NULL
      GROUP BY ym, category),
o AS (SELECT DISTINCT order_id, user_id, category, total_amount,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
      FROM shop_orders WHERE status = 'completed'),
s AS (SELECT ym, category, sum(total_amount) AS other_sales FROM o
      WHERE ym IS NOT NULL AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM suspects))
      GROUP BY ym, category)
SELECT coalesce(b.ym, s.ym) AS ym, CASE WHEN b.ym IS NOT NULL THEN b.category ELSE s.category END
  AS category, coalesce(bot_cart_adds, 0) AS bot_cart_adds,
  coalesce(other_sales, 0)::BIGINT AS other_sales
FROM b FULL JOIN s ON b.ym = s.ym AND b.category IS NOT DISTINCT FROM s.category
"""


def clean_channel_conversion(events: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """Channel conversion over events of everyone but the suspects (signed-out kept).

    -> channel, views, purchases, conversion_pct
    """
    suspects = suspects_of(events) if suspects is None else suspects
    e = distinct_rows(events, "session_id", "user_id", "channel", "event_type")
    per_member = e.groupBy("user_id", "channel").agg(
        F.count_if(_is("event_type", "view")).alias("_v"),
        F.count_if(_is("event_type", "purchase")).alias("_p"))
    kept = per_member.join(suspects, "user_id", "left_anti")
    agg = kept.groupBy("channel").agg(F.sum("_v").alias("views"),
                                      F.sum("_p").alias("purchases"))
    return agg.withColumn("conversion_pct", percent("purchases", "views"))


CLEAN_CHANNEL_CONVERSION_SQL = "WITH" + _SUSPECTS_CTE + """,
e AS (SELECT DISTINCT session_id, user_id, channel, event_type FROM shop_events),
a AS (SELECT channel, count(*) FILTER (WHERE event_type = 'view') AS views,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e
      WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM suspects) GROUP BY channel)
SELECT channel, views, purchases,
  CASE WHEN views <> 0 THEN ((2000 * purchases + views) // (2 * views))::DOUBLE / 10 END
    AS conversion_pct
FROM a
"""


def bot_rings(events: DataFrame, users: DataFrame, suspects: DataFrame | None = None) -> DataFrame:
    """Suspected cart bots grouped into rings that signed up together and hoard the same products.

    Two suspects are linked by the same sign-up day and prefecture and a product that both put in a
    cart; a ring is all who are linked, directly or through others. Suspects without a link get no
    row. ``common_products`` counts the products that every member hoards.
    -> ring_id (the smallest user_id), user_id, members, registration_date, prefecture,
    common_products
    """
    e, suspects = _events_and_suspects(events, suspects, "product_id")
    adds = (e.where(_is("event_type", "add_to_cart")).select("user_id", "product_id").distinct()
            .join(suspects.select("user_id").distinct(), "user_id", "left_semi"))
    profiles = distinct_rows(users, "user_id", "registration_date", "prefecture")
    hoarded = written(adds.join(profiles.where(F.col("prefecture").isNotNull()), "user_id"),
                      "hoarded-products")
    # All who share day, place and product are linked to the first of them, not to each other.
    shared = ["registration_date", "prefecture", "product_id"]
    hubs = hoarded.groupBy(*shared).agg(F.min("user_id").alias("b"))
    rings = connected_components(hoarded.join(hubs, shared).select(F.col("user_id").alias("a"), "b"))
    members = hoarded.join(rings.withColumnRenamed("node", "user_id"), "user_id")
    sizes = rings.groupBy("component").agg(F.count("*").alias("members"))
    common = (members.groupBy("component", "product_id").agg(F.count("*").alias("hoarders"))
              .join(sizes, "component").groupBy("component", "members")
              .agg(F.count_if(F.col("hoarders") == F.col("members")).alias("common_products")))
    return (members.select("component", "user_id", "registration_date", "prefecture").distinct()
            .join(common, "component")
            .select(F.col("component").alias("ring_id"), "user_id", "members", "registration_date",
                    "prefecture", "common_products"))


BOT_RINGS_SQL = "WITH RECURSIVE" + _SUSPECTS_CTE + """,
h AS (SELECT DISTINCT e.user_id, e.product_id, u.registration_date, u.prefecture
  FROM shop_events e JOIN shop_users u ON e.user_id = u.user_id
  WHERE e.event_type = 'add_to_cart' AND u.prefecture IS NOT NULL
    AND e.user_id IN (SELECT user_id FROM suspects)),
l AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM h x JOIN h y
  ON x.registration_date = y.registration_date AND x.prefecture = y.prefecture
  AND x.product_id = y.product_id AND x.user_id <> y.user_id),
r AS (SELECT a AS start, b AS node FROM l UNION SELECT r.start, l.b FROM r JOIN l ON r.node = l.a),
g AS (SELECT start AS user_id, min(node) AS ring_id FROM r GROUP BY start),
m AS (SELECT ring_id, count(*) AS members FROM g GROUP BY ring_id),
c AS (SELECT ring_id, product_id, count(*) AS n FROM g JOIN h ON g.user_id = h.user_id GROUP BY ALL)
SELECT g.ring_id, g.user_id, m.members, u.registration_date, u.prefecture,
  (SELECT count(*) FROM c WHERE c.ring_id = g.ring_id AND c.n = m.members) AS common_products
FROM g JOIN m ON g.ring_id = m.ring_id
JOIN (SELECT DISTINCT user_id, registration_date, prefecture FROM shop_users) u ON u.user_id = g.user_id
"""
