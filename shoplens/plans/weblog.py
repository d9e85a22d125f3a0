"""The storefront's web log: visits, campaigns that bring orders, floods of requests, held stock.

Re-sent clicks count once. What a click means depends on the clicks before or after it, by the same
browser, from the same address or on the same product, and one of these may have a large share of
the log. Time is therefore cut into spans: windows run over one key and span, and what goes over
from one span to the next is worked out on one row per key and span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.functions import microseconds
from shoplens.operators.dedupe import distinct_rows

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def _campaign() -> Column:
    """The campaign's name without outer blanks and in lower case; NULL if empty."""
    return F.nullif(F.lower(F.trim("campaign")), F.lit("")).alias("campaign")


def _is(action: str) -> Column:
    return F.coalesce(F.col("action") == action, F.lit(False))


def _running(value: Column, keys: list[str], span: str, order: str) -> tuple[Column, Column]:
    """``value`` over a key and span so far, rows of the same time included, and the window over
    the key's spans before."""
    inside = Window.partitionBy(*keys, span).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return value.over(inside), Window.partitionBy(*keys).orderBy(span).rowsBetween(
        Window.unboundedPreceding, -1)


def storefront_visits(clicks: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits: a browser's clicks with no pause of more than ``pause_minutes`` between them.

    The visitor counts as the member of the latest click that has one, and as brought by the
    campaign of the earliest click that has one.
    -> visitor_id, started_at, ended_at, clicks, user_id, campaign, products, cart_adds, orders
    """
    c = distinct_rows(clicks.where(F.col("visitor_id").isNotNull()), "click_id", "clicked_at",
                      "visitor_id", "user_id", "action", "product_id", "order_id", _campaign())
    c = c.withColumn("at", microseconds("clicked_at"))
    c = c.withColumn("hour", F.floor(F.col("at") / HOUR))
    spans = c.groupBy("visitor_id", "hour").agg(F.max("at").alias("last"))
    before = Window.partitionBy("visitor_id").orderBy("hour")
    spans = spans.select("visitor_id", "hour", F.lag("last").over(before).alias("last_before"))
    in_hour = Window.partitionBy("visitor_id", "hour").orderBy("at")
    c = c.join(spans, ["visitor_id", "hour"])
    previous = F.coalesce(F.lag("at").over(in_hour), F.col("last_before"))
    pause = F.col("at") - previous
    opens = previous.isNull() | (pause > pause_minutes * 60 * SECOND)
    c = c.withColumn("opened", F.when(opens, F.col("clicked_at")))
    # A click belongs to the latest opening so far, in its hour or in an earlier one.
    opened, earlier = _running(F.max("opened"), ["visitor_id"], "hour", "at")
    carried = c.groupBy("visitor_id", "hour").agg(F.max("opened").alias("opened")).select(
        "visitor_id", "hour", F.max("opened").over(earlier).alias("carried"))
    visits = c.withColumn("opened", opened).join(carried, ["visitor_id", "hour"]).withColumn(
        "started_at", F.coalesce("opened", "carried"))
    member = F.when(F.col("user_id").isNotNull(), F.struct("clicked_at", "user_id"))
    brought = F.when(F.col("campaign").isNotNull(), F.struct("clicked_at", "campaign"))
    return visits.groupBy("visitor_id", "started_at").agg(
        F.max("clicked_at").alias("ended_at"), F.count("*").alias("clicks"),
        F.max(member)["user_id"].alias("user_id"), F.min(brought)["campaign"].alias("campaign"),
        F.count_distinct("product_id").alias("products"), F.count_if(_is("add_to_cart")).alias("cart_adds"),
        F.count_distinct(F.when(_is("purchase"), F.col("order_id"))).alias("orders"))


_CLICKS_CTE = """
c AS (SELECT DISTINCT click_id, clicked_at, visitor_id, user_id, address, action, product_id, order_id,
        nullif(lower(trim(campaign, ' ')), '') AS campaign FROM shop_clicks)"""

STOREFRONT_VISITS_SQL = "WITH" + _CLICKS_CTE + """,
g AS (SELECT *, coalesce(clicked_at - lag(clicked_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM c WHERE visitor_id IS NOT NULL WINDOW w AS (PARTITION BY visitor_id ORDER BY clicked_at)),
v AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY visitor_id ORDER BY clicked_at
  ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT visitor_id, min(clicked_at) AS started_at, max(clicked_at) AS ended_at, count(*) AS clicks,
  first(user_id ORDER BY clicked_at DESC, user_id DESC) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  first(campaign ORDER BY clicked_at, campaign) FILTER (WHERE campaign IS NOT NULL) AS campaign,
  count(DISTINCT product_id) AS products, count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds,
  count(DISTINCT order_id) FILTER (WHERE action = 'purchase') AS orders
FROM v GROUP BY visitor_id, visit
"""


def attribute_orders(clicks: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Completed orders credited to the campaign that last brought the buyer, on any browser.

    The buyer's browsers are those of the purchase and those on which the member was signed in.
    Their clicks with a campaign in the ``days`` before the purchase touch the order; the latest
    wins it. Orders without one are credited to NULL.
    -> campaign, orders, sales, assisted_orders (touched, but won by another campaign)
    """
    c = distinct_rows(clicks, "click_id", "clicked_at", "visitor_id", "user_id", "action", "order_id",
                      _campaign()).withColumn("at", microseconds("clicked_at"))
    done = distinct_rows(orders.where(F.col("status") == "completed"), "order_id",
                         F.col("user_id").alias("buyer"), "total_amount")
    bought = c.where(_is("purchase") & F.col("order_id").isNotNull())
    sales = bought.groupBy("order_id").agg(F.min("at").alias("bought_at")).join(done, "order_id")
    browsers = bought.select("order_id", "visitor_id").unionByName(
        sales.select("order_id", "buyer").join(
            c.select(F.col("user_id").alias("buyer"), "visitor_id").distinct(), "buyer")
        .select("order_id", "visitor_id")).where(F.col("visitor_id").isNotNull()).distinct()

    # For each campaign a browser ever came by: its latest click up to the purchase. Clicks and
    # purchases are put in one order, so nothing is paired with all clicks of a busy browser.
    came = c.where(F.col("campaign").isNotNull() & F.col("visitor_id").isNotNull()).select(
        "visitor_id", "campaign", "at").distinct()
    asked = (browsers.join(sales.select("order_id", F.col("bought_at").alias("at")), "order_id")
             .join(came.select("visitor_id", "campaign").distinct(), "visitor_id"))
    line = came.withColumn("touch", F.col("at")).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("visitor_id", "campaign").orderBy("at").rangeBetween(
        Window.unboundedPreceding, 0)
    touches = (line.withColumn("touch", F.max("touch").over(so_far))
               .where(F.col("order_id").isNotNull() & (F.col("at") - F.col("touch") <= days * DAY))
               .groupBy("order_id", "campaign").agg(F.max("touch").alias("touch")))
    winners = touches.groupBy("order_id").agg(
        F.min(F.struct((-F.col("touch")).alias("age"), "campaign"))["campaign"].alias("winner"))
    won = (sales.join(winners, "order_id", "left").groupBy(F.col("winner").alias("campaign")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("sales"))
        .withColumn("assisted_orders", F.lit(0)))
    assisted = (touches.join(winners, "order_id").where("campaign <> winner").groupBy("campaign").agg(
        F.count("*").alias("assisted_orders")).select(
        "campaign", F.lit(0).alias("orders"), F.lit(0).alias("sales"), "assisted_orders"))
    return won.unionByName(assisted).groupBy("campaign").agg(
        *[F.sum(x).alias(x) for x in ("orders", "sales", "assisted_orders")])


ATTRIBUTE_ORDERS_SQL = "WITH" + _CLICKS_CTE + """,
b AS (SELECT * FROM c WHERE action = 'purchase' AND order_id IS NOT NULL),
s AS (SELECT o.order_id, o.user_id, o.total_amount, min(b.clicked_at) AS t
  FROM (SELECT DISTINCT order_id, user_id, total_amount FROM shop_orders WHERE status = 'completed') o
  JOIN b ON b.order_id = o.order_id GROUP BY ALL),
v AS (SELECT order_id, visitor_id FROM b WHERE visitor_id IS NOT NULL
  UNION SELECT s.order_id, c.visitor_id FROM s JOIN c ON c.user_id = s.user_id WHERE c.visitor_id IS NOT NULL),
t AS (SELECT s.order_id, c.campaign, max(c.clicked_at) AS touch FROM s JOIN v ON v.order_id = s.order_id
  JOIN c ON c.visitor_id = v.visitor_id AND c.campaign IS NOT NULL
    AND c.clicked_at BETWEEN s.t - INTERVAL 30 DAY AND s.t GROUP BY ALL),
w AS (SELECT order_id, first(campaign ORDER BY touch DESC, campaign) AS campaign FROM t GROUP BY order_id),
r AS (SELECT w.campaign, 1 AS orders, s.total_amount AS sales, 0 AS assisted
  FROM s LEFT JOIN w ON w.order_id = s.order_id
  UNION ALL SELECT t.campaign, 0, 0, 1 FROM t JOIN w ON w.order_id = t.order_id WHERE t.campaign <> w.campaign)
SELECT campaign, sum(orders)::BIGINT AS orders, sum(sales)::BIGINT AS sales,
  sum(assisted)::BIGINT AS assisted_orders FROM r GROUP BY campaign
"""


def flooding_addresses(clicks: DataFrame, min_peak: int = 60, seconds: int = 60) -> DataFrame:
    """Network addresses that send ``min_peak`` clicks or more within ``seconds``, by account.

    ``peak_clicks`` is the address's largest number of clicks in such a time, of all accounts
    together. The other figures cover all clicks of one account from the address; signed-out clicks
    are an account of their own.
    -> address, user_id, peak_clicks, clicks, cart_adds, purchases, first_at, last_at
    """
    c = distinct_rows(clicks.where(F.col("address").isNotNull()), "click_id", "clicked_at", "address",
                      "user_id", "action")
    length = seconds * SECOND
    moments = c.groupBy("address", microseconds("clicked_at").alias("at")).agg(F.count("*").alias("n"))
    # What starts in a span ends in the next one at the latest, so each span also gets the next.
    span = F.floor(F.col("at") / length)
    doubled = moments.select("address", "at", "n", span.alias("own"),
                             F.explode(F.array(span, span - 1)).alias("span"))
    ahead = Window.partitionBy("address", "span").orderBy("at").rangeBetween(0, length - 1)
    peaks = (doubled.withColumn("peak", F.sum("n").over(ahead)).where("own = span")
             .groupBy("address").agg(F.max("peak").alias("peak_clicks"))
             .where(F.col("peak_clicks") >= min_peak))
    figures = c.groupBy("address", "user_id").agg(
        F.count("*").alias("clicks"), F.count_if(_is("add_to_cart")).alias("cart_adds"),
        F.count_if(_is("purchase")).alias("purchases"), F.min("clicked_at").alias("first_at"),
        F.max("clicked_at").alias("last_at"))
    return figures.join(peaks, "address").select(
        "address", "user_id", "peak_clicks", "clicks", "cart_adds", "purchases", "first_at", "last_at")


FLOODING_ADDRESSES_SQL = "WITH" + _CLICKS_CTE + """,
p AS (SELECT address, count(*) OVER (PARTITION BY address ORDER BY clicked_at
    RANGE BETWEEN CURRENT ROW AND INTERVAL '59.999999' SECOND FOLLOWING) AS n
  FROM c WHERE address IS NOT NULL),
f AS (SELECT address, max(n) AS peak_clicks FROM p GROUP BY address HAVING max(n) >= 60)
SELECT c.address, user_id, peak_clicks, count(*) AS clicks,
  count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds,
  count(*) FILTER (WHERE action = 'purchase') AS purchases,
  min(clicked_at) AS first_at, max(clicked_at) AS last_at
FROM c JOIN f ON c.address = f.address GROUP BY c.address, user_id, peak_clicks
"""


def cart_stock_holds(clicks: DataFrame, timeout_hours: int = 24) -> DataFrame:
    """How much stock lies in open carts, per product.

    Each unit put in a cart is held until the browser's next purchase, or until the timeout. Try a
    shorter one to see what it would free.
    -> product_id, cart_adds, held_hours, peak_held (most units held at once), peak_at
    """
    c = distinct_rows(clicks.where(_is("add_to_cart") | _is("purchase")), "click_id", "clicked_at",
                      "visitor_id", "action", "product_id").withColumn("at", microseconds("clicked_at"))
    timeout = timeout_hours * HOUR
    adds = c.where(_is("add_to_cart") & F.col("product_id").isNotNull())
    # A purchase ends holds of its own span and of the one before; earlier ones have timed out.
    span = F.floor(F.col("at") / timeout)
    line = adds.select("visitor_id", "product_id", "clicked_at", "at", span.alias("span")).unionByName(
        c.where(_is("purchase") & F.col("visitor_id").isNotNull()).select(
            "visitor_id", "at", F.col("at").alias("bought"), F.explode(F.array(span, span - 1)).alias("span"))
        .distinct(), allowMissingColumns=True)
    # Holds without a browser have no purchases and need not meet: they are dealt out by time.
    alone = F.when(F.col("visitor_id").isNull(), F.col("at"))
    later = Window.partitionBy("visitor_id", "span", alone).orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, -1)
    ends = F.least(F.min("bought").over(later), F.col("at") + timeout)
    holds = line.withColumn("until", ends).where(F.col("bought").isNull()).select(
        "product_id", "clicked_at", "at", "until")
    totals = holds.groupBy("product_id").agg(
        F.count("*").alias("cart_adds"), (F.sum(F.col("until") - F.col("at")) / HOUR).alias("held_hours"))

    changes = (holds.select("product_id", "at", "clicked_at", F.lit(1).alias("units")).unionByName(
        holds.select("product_id", F.col("until").alias("at"), F.lit(-1).alias("units")),
        allowMissingColumns=True).groupBy("product_id", "at").agg(
        F.sum("units").alias("units"), F.min("clicked_at").alias("clicked_at"))
        .withColumn("hour", F.floor(F.col("at") / HOUR)))
    inside, earlier = _running(F.sum("units"), ["product_id"], "hour", "at")
    carried = changes.groupBy("product_id", "hour").agg(F.sum("units").alias("units")).select(
        "product_id", "hour", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("carried"))
    held = changes.withColumn("held", inside).join(carried, ["product_id", "hour"]).withColumn(
        "held", F.col("held") + F.col("carried"))
    # The most units are held right after a click, so the moment has one.
    top = held.where(F.col("clicked_at").isNotNull()).groupBy("product_id").agg(
        F.min(F.struct((-F.col("held")).alias("less"), "clicked_at")).alias("top"))
    return totals.join(top, "product_id").select(
        "product_id", "cart_adds", "held_hours", (-F.col("top.less")).alias("peak_held"),
        F.col("top.clicked_at").alias("peak_at"))


CART_STOCK_HOLDS_SQL = "WITH" + _CLICKS_CTE + """,
h AS (SELECT a.product_id, a.clicked_at AS s, least(a.clicked_at + INTERVAL 24 HOUR,
    (SELECT min(p.clicked_at) FROM c p WHERE p.action = 'purchase' AND p.visitor_id = a.visitor_id
       AND p.clicked_at > a.clicked_at)) AS e
  FROM c a WHERE a.action = 'add_to_cart' AND a.product_id IS NOT NULL),
d AS (SELECT product_id, t, sum(n) AS n FROM (SELECT product_id, s AS t, 1 AS n FROM h
  UNION ALL SELECT product_id, e, -1 FROM h) GROUP BY ALL),
r AS (SELECT product_id, t, sum(n) OVER (PARTITION BY product_id ORDER BY t) AS held FROM d),
k AS (SELECT product_id, max(held)::BIGINT AS peak_held, first(t ORDER BY held DESC, t) AS peak_at
  FROM r GROUP BY product_id)
SELECT h.product_id, count(*) AS cart_adds, sum(epoch_us(e) - epoch_us(s)) / 3.6e9::DOUBLE AS held_hours,
  peak_held, peak_at FROM h JOIN k ON h.product_id = k.product_id GROUP BY h.product_id, peak_held, peak_at
"""
