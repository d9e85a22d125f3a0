"""Growth questions: best sellers and best customers, funnels, conversion and per-entity views.

Re-sent rows count once in every table. Funnel counts use the event type exactly as
stored (``view``, ``add_to_cart``, ``purchase``, ``abandon``); other values, NULL included,
count only where a query counts all events.

Per-member and per-product figures aggregate the fact tables by key before joining the
dimension, so a very active member becomes one row per task before any join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.functions import age_group, month_index, parse_date, percent, year_month
from shoplens.operators.dedupe import distinct_rows
from shoplens.operators.ranking import sort_small
from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart
from shoplens.operators.ranking import top_k
from shoplens.operators.traits import cohort_traits

COMPLETED = "completed"


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _count_type(event_type: str, alias: str) -> Column:
    return F.count_if(_is("event_type", event_type)).alias(alias)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


# ----------------------------------------------------------------------------- members

def age_group_distribution(users: DataFrame) -> DataFrame:
    """Members per age band, sorted by band -> age_group, cnt."""
    u = distinct_rows(users, "user_id", "age")
    return (u.groupBy(age_group("age").alias("age_group")).agg(F.count("*").alias("cnt"))
            .transform(lambda d: sort_small(d, "age_group")))


AGE_GROUP_DISTRIBUTION_SQL = """
WITH u AS (SELECT DISTINCT user_id, age FROM shop_users)
SELECT CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
            WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group, count(*) AS cnt
FROM u GROUP BY 1 ORDER BY 1
"""


def events_by_age_group(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events per member age band and event type -> age_group, event_type, cnt."""
    e = distinct_rows(events.where(F.col("user_id").isNotNull()),
                      "session_id", "user_id", "event_type")
    per_member = e.groupBy("user_id", "event_type").agg(F.count("*").alias("_n"))
    members = distinct_rows(users, "user_id", "age")
    return (per_member.join(members, "user_id")
            .groupBy(age_group("age").alias("age_group"), "event_type")
            .agg(F.sum("_n").alias("cnt"))
            .transform(lambda d: sort_small(d, "age_group", "event_type")))


EVENTS_BY_AGE_GROUP_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events),
u AS (SELECT DISTINCT user_id, age FROM shop_users)
SELECT CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
            WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group,
       e.event_type, count(*) AS cnt
FROM e JOIN u ON e.user_id = u.user_id GROUP BY 1, 2 ORDER BY 1, 2
"""


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Members with no order of any status -> user_id, name, prefecture."""
    buyers = orders.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return distinct_rows(users, "user_id", "name", "prefecture").join(buyers, "user_id",
                                                                     "left_anti")


USERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT user_id, name, prefecture FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
"""


def top_customers(orders: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the highest completed sales.

    Ranked by total_spent, then order_count (both descending), then user_id.
    -> user_id, name, age_group, prefecture, order_count, total_spent
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED) & F.col("user_id").isNotNull()),
                      "order_id", "user_id", "total_amount")
    per_buyer = o.groupBy("user_id").agg(F.count("*").alias("order_count"),
                                         F.sum("total_amount").alias("total_spent"))
    members = distinct_rows(users, "user_id", "name", "age", "prefecture")
    ranked = top_k(per_buyer.join(members, "user_id"), k,
                   F.desc("total_spent"), F.desc("order_count"), F.asc("user_id"))
    return ranked.select("user_id", "name", age_group("age").alias("age_group"), "prefecture",
                         "order_count", "total_spent")


TOP_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, total_amount FROM shop_orders
           WHERE status = 'completed'),
u AS (SELECT DISTINCT user_id, name, age, prefecture FROM shop_users),
a AS (SELECT user_id, count(*) AS order_count, sum(total_amount)::BIGINT AS total_spent
      FROM o GROUP BY user_id)
SELECT a.user_id, u.name,
  CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
       WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group,
  u.prefecture, a.order_count, a.total_spent
FROM a JOIN u ON a.user_id = u.user_id
ORDER BY total_spent DESC, order_count DESC, a.user_id LIMIT 10
"""


def favourite_channel(orders: DataFrame) -> DataFrame:
    """Per buyer, the channel of most completed orders (alphabetical on ties).

    -> user_id, top_channel. Orders without a channel do not count.
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED) & F.col("channel").isNotNull()
                                   & F.col("user_id").isNotNull()),
                      "order_id", "user_id", "channel")
    per_channel = o.groupBy("user_id", "channel").agg(F.count("*").alias("_n"))
    best = Window.partitionBy("user_id").orderBy(F.desc("_n"), F.asc("channel"))
    return (per_channel.withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") == 1)
            .select("user_id", F.col("channel").alias("top_channel")))


def top_customer_traits(orders: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """What the top ``k`` customers share, against all members.

    Attributes: age_group, prefecture and top_channel (favourite completed-order channel).
    -> attribute, value, members, cohort_pct, population_pct
    """
    members = distinct_rows(users, "user_id", "age", "prefecture")
    population = (members.join(favourite_channel(orders), "user_id", "left")
                  .select("user_id", age_group("age").alias("age_group"), "prefecture",
                          "top_channel"))
    cohort = top_customers(orders, users, k).select("user_id")
    return cohort_traits(population, cohort, "user_id", ["age_group", "prefecture",
                                                         "top_channel"])


TOP_CUSTOMER_TRAITS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, channel, total_amount FROM shop_orders
           WHERE status = 'completed'),
u AS (SELECT DISTINCT user_id, age, prefecture, name FROM shop_users),
spend AS (SELECT user_id, count(*) AS n, sum(total_amount) AS s FROM o GROUP BY user_id),
cohort AS (SELECT spend.user_id FROM spend JOIN u ON spend.user_id = u.user_id
           ORDER BY s DESC, n DESC, spend.user_id LIMIT 10),
ch AS (SELECT user_id, channel, count(*) AS n FROM o WHERE channel IS NOT NULL
       GROUP BY user_id, channel),
fav AS (SELECT user_id, channel AS top_channel FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, channel) AS rk
          FROM ch) WHERE rk = 1),
pop AS (SELECT u.user_id,
          CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
               WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group,
          prefecture, fav.top_channel
        FROM u LEFT JOIN fav ON u.user_id = fav.user_id),
long AS (SELECT user_id, 'age_group' AS attribute, age_group AS value FROM pop
         UNION ALL SELECT user_id, 'prefecture', prefecture FROM pop
         UNION ALL SELECT user_id, 'top_channel', top_channel FROM pop),
c AS (SELECT attribute, value,
        count(*) FILTER (WHERE user_id IN (SELECT user_id FROM cohort)) AS members,
        count(*) AS population
      FROM long GROUP BY attribute, value),
t AS (SELECT *, sum(members) OVER (PARTITION BY attribute) AS cs,
        sum(population) OVER (PARTITION BY attribute) AS ps FROM c)
SELECT attribute, value, members,
  ((2000 * members + cs) // (2 * cs))::DOUBLE / 10 AS cohort_pct,
  ((2000 * population + ps) // (2 * ps))::DOUBLE / 10 AS population_pct
FROM t WHERE members > 0
"""


def customer_360(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per member with order, spend and storefront activity figures.

    -> user_id, age_group, prefecture, orders, completed_orders, total_spent,
    first_order_date, last_order_date, events, cart_adds, purchases, last_event_date
    """
    o = distinct_rows(orders.where(F.col("user_id").isNotNull()), "order_id", "user_id",
                      "status", "total_amount", parse_date("order_date").alias("_date"))
    order_figures = o.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.count_if(_is("status", COMPLETED)).alias("completed_orders"),
        F.sum(F.when(_is("status", COMPLETED), F.col("total_amount")).otherwise(0))
        .alias("total_spent"),
        F.min("_date").alias("first_order_date"), F.max("_date").alias("last_order_date"))
    e = distinct_rows(events.where(F.col("user_id").isNotNull()), "session_id", "user_id",
                      "event_type", parse_date("session_date").alias("_date"))
    event_figures = e.groupBy("user_id").agg(
        F.count("*").alias("events"), _count_type("add_to_cart", "cart_adds"),
        _count_type("purchase", "purchases"), F.max("_date").alias("last_event_date"))
    members = distinct_rows(users, "user_id", "age", "prefecture")
    return (members.join(order_figures, "user_id", "left")
            .join(event_figures, "user_id", "left")
            .select("user_id", age_group("age").alias("age_group"), "prefecture",
                    _zero("orders"), _zero("completed_orders"), _zero("total_spent"),
                    "first_order_date", "last_order_date", _zero("events"),
                    _zero("cart_adds"), _zero("purchases"), "last_event_date"))


CUSTOMER_360_SQL = """
WITH u AS (SELECT DISTINCT user_id, age, prefecture FROM shop_users),
o AS (SELECT DISTINCT order_id, user_id, status, total_amount,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d FROM shop_orders),
e AS (SELECT DISTINCT session_id, user_id, event_type,
        CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(session_date, '%Y-%m-%d')::DATE END AS d FROM shop_events),
oa AS (SELECT user_id, count(*) AS orders,
         count(*) FILTER (WHERE status = 'completed') AS completed_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS total_spent,
         min(d) AS first_order_date, max(d) AS last_order_date FROM o GROUP BY user_id),
ea AS (SELECT user_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         max(d) AS last_event_date FROM e GROUP BY user_id)
SELECT u.user_id,
  CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
       WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group,
  u.prefecture, coalesce(orders, 0) AS orders, coalesce(completed_orders, 0),
  coalesce(total_spent, 0)::BIGINT, first_order_date, last_order_date,
  coalesce(events, 0), coalesce(cart_adds, 0), coalesce(purchases, 0), last_event_date
FROM u LEFT JOIN oa ON u.user_id = oa.user_id LEFT JOIN ea ON u.user_id = ea.user_id
"""


# ---------------------------------------------------------------------------- products

def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalog products with most units on order lines of any status.

    -> product_id, product_name, category, total_quantity (ties by product_id)
    """
    li = distinct_rows(lines, "item_id", "product_id", "quantity")
    units = li.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("total_quantity"))
    catalog = products.select("product_id", "product_name", "category")
    return top_k(units.join(catalog, "product_id"), k,
                 F.desc("total_quantity"), F.asc("product_id")).select(
        "product_id", "product_name", "category", "total_quantity")


TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT item_id, product_id, quantity FROM shop_order_lines),
a AS (SELECT product_id, sum(quantity)::BIGINT AS total_quantity FROM l GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, a.total_quantity
FROM a JOIN shop_products p ON a.product_id = p.product_id
ORDER BY total_quantity DESC, a.product_id LIMIT 10
"""


def product_performance(products: DataFrame, events: DataFrame, lines: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Per catalog product: storefront funnel counts beside completed units and revenue.

    -> product_id, category, views, cart_adds, purchase_events, abandons, units_sold,
    revenue, conversion_pct
    """
    e = distinct_rows(events, "session_id", "product_id", "event_type")
    funnel = e.groupBy("product_id").agg(
        _count_type("view", "views"), _count_type("add_to_cart", "cart_adds"),
        _count_type("purchase", "purchase_events"), _count_type("abandon", "abandons"))
    completed = orders.where(_is("status", COMPLETED)).select("order_id")
    li = distinct_rows(lines, "item_id", "order_id", "product_id", "quantity", "subtotal",
                       placed_by="order_id")
    sold = (li.join(completed, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("units_sold"),
                                       F.sum("subtotal").alias("revenue")))
    return (products.select("product_id", "category")
            .join(funnel, "product_id", "left").join(sold, "product_id", "left")
            .select("product_id", "category", _zero("views"), _zero("cart_adds"),
                    _zero("purchase_events"), _zero("abandons"), _zero("units_sold"),
                    _zero("revenue"),
                    percent(F.coalesce("purchase_events", F.lit(0)),
                            F.coalesce("views", F.lit(0))).alias("conversion_pct")))


PRODUCT_PERFORMANCE_SQL = """
WITH e AS (SELECT DISTINCT session_id, product_id, event_type FROM shop_events),
f AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons FROM e GROUP BY product_id),
c AS (SELECT DISTINCT order_id FROM shop_orders WHERE status = 'completed'),
l AS (SELECT DISTINCT item_id, order_id, product_id, quantity, subtotal FROM shop_order_lines),
s AS (SELECT product_id, sum(quantity) AS units_sold, sum(subtotal) AS revenue
      FROM l WHERE order_id IN (SELECT order_id FROM c) GROUP BY product_id),
j AS (SELECT p.product_id, p.category, coalesce(views, 0) AS views,
        coalesce(cart_adds, 0) AS cart_adds, coalesce(purchase_events, 0) AS purchase_events,
        coalesce(abandons, 0) AS abandons, coalesce(units_sold, 0)::BIGINT AS units_sold,
        coalesce(revenue, 0)::BIGINT AS revenue
      FROM shop_products p LEFT JOIN f ON p.product_id = f.product_id
      LEFT JOIN s ON p.product_id = s.product_id)
SELECT *, CASE WHEN views <> 0 THEN
  ((2000 * purchase_events + views) // (2 * views))::DOUBLE / 10 END AS conversion_pct
FROM j
"""


# ----------------------------------------------------------------------------- funnels

def channel_conversion(events: DataFrame) -> DataFrame:
    """Purchase events per view event for each channel -> channel, views, purchases,
    conversion_pct (a ratio of counts that can exceed 100)."""
    e = distinct_rows(events, "session_id", "channel", "event_type")
    agg = e.groupBy("channel").agg(_count_type("view", "views"),
                                   _count_type("purchase", "purchases"))
    return agg.withColumn("conversion_pct", percent("purchases", "views"))


CHANNEL_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT session_id, channel, event_type FROM shop_events),
a AS (SELECT channel, count(*) FILTER (WHERE event_type = 'view') AS views,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e GROUP BY channel)
SELECT channel, views, purchases,
  CASE WHEN views <> 0 THEN ((2000 * purchases + views) // (2 * views))::DOUBLE / 10 END
    AS conversion_pct
FROM a
"""


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Abandons against abandons plus purchases, per month and channel.

    -> ym, channel, cart_adds, abandons, purchases, abandon_pct
    """
    e = distinct_rows(events, "session_id", year_month("session_date").alias("ym"),
                      "channel", "event_type")
    agg = e.groupBy("ym", "channel").agg(
        _count_type("add_to_cart", "cart_adds"), _count_type("abandon", "abandons"),
        _count_type("purchase", "purchases"))
    return agg.withColumn("abandon_pct",
                          percent("abandons", F.col("abandons") + F.col("purchases")))


CART_ABANDONMENT_SQL = """
WITH e AS (SELECT DISTINCT session_id, channel, event_type,
    CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(session_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_events),
a AS (SELECT ym, channel, count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e GROUP BY ym, channel)
SELECT ym, channel, cart_adds, abandons, purchases,
  CASE WHEN abandons + purchases <> 0 THEN
    ((2000 * abandons + abandons + purchases) // (2 * (abandons + purchases)))::DOUBLE / 10
  END AS abandon_pct
FROM a
"""


def category_funnel(events: DataFrame) -> DataFrame:
    """View, cart and purchase steps per month and category, with step rates.

    -> ym, category, views, cart_adds, purchases, cart_rate_pct, purchase_rate_pct
    """
    e = distinct_rows(events, "session_id", year_month("session_date").alias("ym"),
                      "category", "event_type").where(F.col("ym").isNotNull())
    agg = e.groupBy("ym", "category").agg(
        _count_type("view", "views"), _count_type("add_to_cart", "cart_adds"),
        _count_type("purchase", "purchases"))
    return (agg.withColumn("cart_rate_pct", percent("cart_adds", "views"))
            .withColumn("purchase_rate_pct", percent("purchases", "cart_adds")))


CATEGORY_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT session_id, category, event_type,
    CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(session_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_events),
a AS (SELECT ym, category, count(*) FILTER (WHERE event_type = 'view') AS views,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM e WHERE ym IS NOT NULL GROUP BY ym, category)
SELECT ym, category, views, cart_adds, purchases,
  CASE WHEN views <> 0 THEN ((2000 * cart_adds + views) // (2 * views))::DOUBLE / 10 END
    AS cart_rate_pct,
  CASE WHEN cart_adds <> 0 THEN ((2000 * purchases + cart_adds) // (2 * cart_adds))::DOUBLE / 10
  END AS purchase_rate_pct
FROM a
"""


# --------------------------------------------------------------------- row-level views

def order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line with its order's date, status and channel and its product.

    Lines whose order or product is unknown drop out.
    -> item_id, order_id, product_id, quantity, unit_price, subtotal, order_date, status,
    channel, order_category, product_name, category
    """
    li = distinct_rows(lines, "item_id", "order_id", "product_id", "quantity", "unit_price",
                       "subtotal", placed_by="order_id")
    o = distinct_rows(orders, "order_id", parse_date("order_date").alias("order_date"),
                      "status", "channel", F.col("category").alias("order_category"),
                      placed_by="order_id")
    catalog = products.select("product_id", "product_name", "category")
    return (li.join(o, "order_id").join(catalog, "product_id")
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal",
                    "order_date", "status", "channel", "order_category", "product_name",
                    "category"))


ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines),
o AS (SELECT DISTINCT order_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date,
        status, channel, category AS order_category FROM shop_orders)
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.subtotal,
  o.order_date, o.status, o.channel, o.order_category, p.product_name, p.category
FROM l JOIN o ON l.order_id = o.order_id JOIN shop_products p ON l.product_id = p.product_id
"""


def enrich_sessions(events: DataFrame, users: DataFrame, products: DataFrame,
                    hot_keys: list | None = None) -> DataFrame:
    """One row per event with its member's profile and age band and its product.

    Events of unknown or signed-out members and of unknown products drop out. Members
    with a large share of all events are joined by broadcast (see
    ``join_hot_keys_apart``), so one account's traffic never lands on one task.
    -> session_id, user_id, product_id, category, event_type, channel, session_date, ym,
    product_name, price, age, gender, prefecture, age_group
    """
    e = distinct_rows(events.where(F.col("user_id").isNotNull()),
                      "session_id", "user_id", "product_id", "category", "event_type",
                      "channel", parse_date("session_date").alias("session_date"))
    members = distinct_rows(users, "user_id", "age", "gender", "prefecture")
    catalog = products.select("product_id", "product_name", "price")
    hot = find_hot_keys(events, "user_id") if hot_keys is None else hot_keys
    joined = join_hot_keys_apart(e, members, "user_id", hot)
    return (joined.join(catalog, "product_id")
            .select("session_id", "user_id", "product_id", "category", "event_type", "channel",
                    "session_date", F.date_format("session_date", "yyyy-MM").alias("ym"),
                    "product_name", "price", "age", "gender", "prefecture",
                    age_group("age").alias("age_group")))


ENRICH_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, product_id, category, event_type, channel,
        CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(session_date, '%Y-%m-%d')::DATE END AS session_date
      FROM shop_events),
u AS (SELECT DISTINCT user_id, age, gender, prefecture FROM shop_users)
SELECT e.session_id, e.user_id, e.product_id, e.category, e.event_type, e.channel,
  e.session_date, strftime(e.session_date, '%Y-%m') AS ym, p.product_name, p.price,
  u.age, u.gender, u.prefecture,
  CASE WHEN age < 20 THEN '10代' WHEN age < 30 THEN '20代' WHEN age < 40 THEN '30代'
       WHEN age < 50 THEN '40代' ELSE '50代以上' END AS age_group
FROM e JOIN u ON e.user_id = u.user_id JOIN shop_products p ON e.product_id = p.product_id
"""


def order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total differs from the sum of their lines, or that have no lines.

    -> order_id, total_amount, lines_total, line_count
    """
    li = distinct_rows(lines, "item_id", "order_id", "subtotal", placed_by="order_id")
    per_order = li.groupBy("order_id").agg(F.sum("subtotal").alias("lines_total"),
                                           F.count("*").alias("line_count"))
    o = distinct_rows(orders, "order_id", "total_amount", placed_by="order_id")
    joined = o.join(per_order, "order_id", "left")
    return (joined.where(F.col("line_count").isNull()
                         | ~F.col("lines_total").eqNullSafe(F.col("total_amount")))
            .select("order_id", "total_amount", "lines_total", _zero("line_count")))


ORDER_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, subtotal FROM shop_order_lines),
a AS (SELECT order_id, sum(subtotal)::BIGINT AS lines_total, count(*) AS line_count
      FROM l GROUP BY order_id),
o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders)
SELECT o.order_id, o.total_amount, a.lines_total, coalesce(a.line_count, 0) AS line_count
FROM o LEFT JOIN a ON o.order_id = a.order_id
WHERE a.line_count IS NULL OR a.lines_total IS DISTINCT FROM o.total_amount
"""


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again k months later.

    A buyer's cohort is the month of their first completed order (valid dates only);
    ``months_since`` counts calendar months from it. ``buyers`` counts the cohort's members
    with a completed order in that month; ``retention_pct`` divides by the cohort size.
    Orders are reduced to one row per (buyer, month) before the per-buyer window, so a
    buyer's window holds at most one row per month.
    -> cohort_ym, months_since, buyers, cohort_size, retention_pct
    """
    o = distinct_rows(orders.where(_is("status", COMPLETED) & F.col("user_id").isNotNull()),
                      "order_id", "user_id", year_month("order_date").alias("ym")).where(
        F.col("ym").isNotNull())
    active = o.select("user_id", "ym").distinct()
    first = F.min("ym").over(Window.partitionBy("user_id"))
    tagged = active.withColumn("cohort_ym", first).withColumn(
        "months_since", (month_index("ym") - month_index("cohort_ym")).cast("int"))
    counts = tagged.groupBy("cohort_ym", "months_since").agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_ym"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention_pct", percent("buyers", "cohort_size"))
            .transform(lambda d: sort_small(d, "cohort_ym", "months_since")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT user_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed' AND user_id IS NOT NULL),
a AS (SELECT user_id, ym, min(ym) OVER (PARTITION BY user_id) AS cohort_ym
      FROM o WHERE ym IS NOT NULL),
c AS (SELECT cohort_ym,
        (CAST(substr(ym, 1, 4) AS INT) * 12 + CAST(substr(ym, 6, 2) AS INT))
        - (CAST(substr(cohort_ym, 1, 4) AS INT) * 12 + CAST(substr(cohort_ym, 6, 2) AS INT))
          AS months_since,
        count(*) AS buyers FROM a GROUP BY 1, 2),
s AS (SELECT *, max(CASE WHEN months_since = 0 THEN buyers END)
        OVER (PARTITION BY cohort_ym) AS cohort_size FROM c)
SELECT cohort_ym, months_since, buyers, cohort_size,
  ((2000 * buyers + cohort_size) // (2 * cohort_size))::DOUBLE / 10 AS retention_pct
FROM s ORDER BY cohort_ym, months_since
"""
