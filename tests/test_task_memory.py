"""No task holds more of a table than its share of the session's shuffle partitions."""

import contextlib
import io

import pytest

from shoplens.plans import anomalies, baskets, growth, quality, recommend
from shoplens.sources.landing import LANDING

# made-up rows, one per table
ROWS = {
    "shop_users": (1, "Sato", 30, "M", "北海道", "2024-01-01", None),
    "shop_products": (1, "lamp", "electronics", 40000, 300),
    "shop_orders": (1, 1, "2025-01-01", "completed", 40000, "web", "electronics"),
    "shop_order_lines": (1, 1, 1, 1, 40000, 40000),
    "shop_events": (1, 1, 1, "electronics", "view", "2025-01-01", "web"),
}
# Query -> its plan over the tables, and how many sets of rows it places by a key of their own.
QUERIES = {
    "product_performance": (lambda t: growth.product_performance(
        t["shop_products"], t["shop_events"], t["shop_order_lines"], t["shop_orders"]), 2),
    "inject_cart_bots": (lambda t: anomalies.inject_cart_bots(
        t["shop_users"], t["shop_events"], t["shop_products"])[1], 1),
    "inject_funnel_break": (lambda t: anomalies.inject_funnel_break(t["shop_events"]), 1),
    "order_total_mismatches": (lambda t: growth.order_total_mismatches(
        t["shop_orders"], t["shop_order_lines"]), 2),
    "monthly_category_profit": (lambda t: baskets.monthly_category_profit(
        t["shop_order_lines"], t["shop_orders"], t["shop_products"]), 2),
    # five tables, and for each of five references the ids that are counted by it and its parents
    "validate_landing": (quality.validate_landing, 15),
    "recommend_products": (lambda t: recommend.member_products(
        t["shop_events"], t["shop_users"]), 2),
}


@pytest.mark.parametrize("query", QUERIES)
def test_rows_are_spread_over_all_partitions(spark, query):
    plan, tables = QUERIES[query]
    landed = {name: spark.createDataFrame([row], LANDING[name].schema) for name, row in ROWS.items()}
    with contextlib.redirect_stdout(io.StringIO()) as text:
        plan(landed).explain()
    # Shuffles with a number of their own are the ones that adaptive execution leaves as they are.
    assert text.getvalue().count("REPARTITION_BY_NUM") >= tables
