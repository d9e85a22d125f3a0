"""What completed orders hold: products bought together, and the profit made on them.

Re-sent rows count once. Orders and their lines are shuffled by order once, for removing copies
and for joining. An order is small, so its pairs of products are formed where it lies; pairs are
then counted in two steps, so that a popular pair reaches the last task as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.functions import percent, year_month
from shoplens.operators.dedupe import distinct_rows


def _completed(orders: DataFrame, *cols) -> DataFrame:
    return distinct_rows(orders.where(F.col("status") == "completed"), "order_id", *cols,
                         placed_by="order_id")


def products_bought_together(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """How often two products of a category are in one completed order, for bundles.

    Products missing from the catalog are ignored, and a product on two lines counts once.
    ``lift`` compares the orders that hold both with what chance would give: above 1, the two are
    bought together more often than that. Every pair that occurs is returned.
    -> category, product_a, product_b, baskets, a_to_b_pct, b_to_a_pct, lift
    """
    bought = distinct_rows(lines, "item_id", "order_id", "product_id", placed_by="order_id")
    baskets = (bought.join(_completed(orders, "category"), "order_id")
               .join(products.select("product_id"), "product_id", "left_semi")
               .groupBy("order_id", "category")
               .agg(F.array_sort(F.collect_set("product_id")).alias("held")))
    # A basket forms its pairs, each product alone (as a pair with itself) and, without
    # products, the count of all baskets, so one grouping counts them all.
    pairs = F.flatten(F.transform("held", lambda a, i: F.transform(
        F.slice("held", i + 1, F.size("held")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nothing = F.lit(None).cast("long")
    every = F.array(F.struct(nothing.alias("a"), nothing.alias("b")))
    counts = (baskets.select("category", F.inline(F.concat(pairs, every)))
              .groupBy("category", "a", "b").agg(F.count("*").alias("baskets")))
    total = counts.where(F.col("a").isNull()).select("category", F.col("baskets").alias("n"))
    alone = counts.where(F.col("a") == F.col("b")).select("category", "a", "baskets")
    n_a = alone.select("category", "a", F.col("baskets").alias("n_a"))
    n_b = alone.select("category", F.col("a").alias("b"), F.col("baskets").alias("n_b"))
    found = (counts.where(F.col("a") < F.col("b")).join(n_a, ["category", "a"])
             .join(n_b, ["category", "b"]).join(total, "category"))
    both = F.col("baskets").cast("double")
    return found.select(
        "category", F.col("a").alias("product_a"), F.col("b").alias("product_b"), "baskets",
        (both * 100 / F.col("n_a")).alias("a_to_b_pct"),
        (both * 100 / F.col("n_b")).alias("b_to_a_pct"),
        (both * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT o.category, o.order_id, l.product_id
  FROM shop_order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN shop_products p ON l.product_id = p.product_id WHERE o.status = 'completed'),
n AS (SELECT category, count(DISTINCT order_id) AS n FROM b GROUP BY category),
s AS (SELECT category, product_id, count(*) AS n FROM b GROUP BY category, product_id),
c AS (SELECT a.category, a.product_id AS pa, b.product_id AS pb, count(*) AS n_ab
  FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT c.category, pa AS product_a, pb AS product_b, n_ab AS baskets,
  n_ab * 100.0::DOUBLE / sa.n AS a_to_b_pct, n_ab * 100.0::DOUBLE / sb.n AS b_to_a_pct,
  n_ab::DOUBLE * n.n / (sa.n::DOUBLE * sb.n) AS lift
FROM c JOIN n ON c.category = n.category
JOIN s sa ON sa.category = c.category AND sa.product_id = pa
JOIN s sb ON sb.category = c.category AND sb.product_id = pb
"""


def monthly_category_profit(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Gross profit of completed orders per month and the order's category.

    Lines without a known cost count in ``revenue`` and ``uncosted_revenue`` alone; ``margin_pct``
    is the profit's share of the other revenue, NULL if there is none. An invalid order date gives
    a NULL month. -> ym, category, revenue, uncosted_revenue, cost, profit, margin_pct
    """
    sold = distinct_rows(lines, "item_id", "order_id", "product_id", "quantity", "subtotal",
                         placed_by="order_id")
    dated = _completed(orders, year_month("order_date").alias("ym"), "category")
    # Months, categories and products are few: one row for each goes on to the catalog.
    per_product = sold.join(dated, "order_id").groupBy("ym", "category", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    unknown = F.col("unit_cost").isNull()
    sums = (per_product.join(products.select("product_id", F.col("cost").alias("unit_cost")),
                             "product_id", "left")
            .groupBy("ym", "category").agg(
                F.sum("revenue").alias("revenue"),
                F.sum(F.when(unknown, F.col("revenue")).otherwise(0)).alias("uncosted_revenue"),
                F.sum(F.when(unknown, 0).otherwise(F.col("units") * F.col("unit_cost"))).alias("cost")))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    profit = costed - F.col("cost")
    return sums.select("ym", "category", "revenue", "uncosted_revenue", "cost",
                       profit.alias("profit"), percent(profit, costed).alias("margin_pct"))


MONTHLY_CATEGORY_PROFIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_order_lines),
o AS (SELECT DISTINCT order_id, category,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed'),
s AS (SELECT ym, o.category, sum(subtotal)::BIGINT AS revenue,
    coalesce(sum(subtotal) FILTER (WHERE p.cost IS NULL), 0)::BIGINT AS uncosted_revenue,
    coalesce(sum(quantity * p.cost), 0)::BIGINT AS cost
  FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN shop_products p ON l.product_id = p.product_id
  GROUP BY ym, o.category),
t AS (SELECT *, revenue - uncosted_revenue AS costed, revenue - uncosted_revenue - cost AS profit FROM s)
SELECT ym, category, revenue, uncosted_revenue, cost, profit,
  CASE WHEN costed <> 0 THEN
    (sign(profit) * ((2000 * abs(profit) + costed) // (2 * costed)))::DOUBLE / 10 END AS margin_pct
FROM t
"""
