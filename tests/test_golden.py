"""Small hand-written shop tables: boundaries, NULLs, ties, zero denominators."""

import datetime

import pytest

from shoplens.plans import bots, growth, quality, sales
from shoplens.sources.landing import LANDING

# Made-up members, products, orders and events for the test.
USERS = [(1, "Aoi", 19, "F", "北海道", "2023-01-01", "u1@shop.example"),
         (2, "Ren", 20, "M", "東京都", "2023-06-30", "u2@shop.example"),
         (3, "Mio", 49, "F", "大阪府", "2024-02-29", "u3@shop.example"),
         (4, "Sora", 50, "M", "福岡県", "2024-03-01", "u4@shop.example"),
         (5, "Kai", None, "M", "東京都", "2024-04-01", "u5@shop.example"),
         (991, "Bot A", 30, "M", "埼玉県", "2024-11-15", "u991@shop.example"),
         (998, "Bot B", 39, "M", "埼玉県", "2024-11-15", "u998@shop.example"),
         (998, "Bot B", 39, "M", "埼玉県", "2024-11-15", "u998@shop.example")]
PRODUCTS = [(1, "phone", "electronics", 30000, 18000), (2, "mouse", "electronics", 5000, 2500),
            (3, "tea", "food", 1000, 400)]
ORDERS = [(1, 1, "2025-06-01", "completed", 35000, "web", "electronics"),
          (2, 2, "2025-06-30", "returned", 2000, "mobile", "food"),
          (3, 2, "2025-07-01", "cancelled", 30000, "mobile", "electronics"),
          (3, 2, "2025-07-01", "cancelled", 30000, "mobile", "electronics"),
          (4, 3, "2025-07-02", "cancelled", 1000, "mobile", "food"),
          (5, 4, "2025-07-03", "completed", 10000, "mobile", "electronics"),
          (6, 991, "2025-07-31", "completed", 1000, "app", "food"),
          (7, 4, "2025-02-30", "completed", 500, "web", "food")]
LINES = [(1, 1, 1, 1, 30000, 30000), (2, 1, 2, 1, 5000, 5000), (3, 2, 3, 2, 1000, 2000),
         (4, 3, 1, 1, 30000, 30000), (5, 4, 3, 1, 1000, 1000), (6, 5, 2, 2, 5000, 10000),
         (7, 6, 3, 1, 1000, 1000), (7, 6, 3, 1, 1000, 1000)]
EVENTS = [(1, 1, 1, "electronics", "view", "2025-06-01", "web"),
          (2, 1, 1, "electronics", "add_to_cart", "2025-06-01", "web"),
          (3, 1, 1, "electronics", "purchase", "2025-06-01", "web"),
          (4, 2, 3, "food", "view", "2025-07-01", "mobile"),
          (5, 5, 3, "food", "purchase", "2025-07-02", "app"),
          (6, 991, 1, "electronics", "add_to_cart", "2025-07-03", "web"),
          (7, 991, 1, "electronics", "add_to_cart", "2025-07-03", "web"),
          (8, 991, 1, "electronics", "abandon", "2025-07-04", "web"),
          (9, 991, 2, "electronics", "view", "2025-07-05", "web"),
          (10, 998, 1, "electronics", "add_to_cart", "2025-07-05", "web"),
          (10, 998, 1, "electronics", "add_to_cart", "2025-07-05", "web")]


@pytest.fixture(scope="module")
def shop(spark):
    def df(name, rows):
        return spark.createDataFrame(rows, LANDING[name].schema)
    return {"users": df("shop_users", USERS), "products": df("shop_products", PRODUCTS),
            "orders": df("shop_orders", ORDERS), "lines": df("shop_order_lines", LINES),
            "events": df("shop_events", EVENTS)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_age_group_distribution(shop):
    assert rows(growth.age_group_distribution(shop["users"])) == [
        ("10代", 1), ("20代", 1), ("30代", 2), ("40代", 1), ("50代以上", 2)]


def test_monthly_sales_counts_each_order_once_and_keeps_bad_dates(shop):
    assert rows(sales.monthly_sales(shop["orders"])) == [
        (None, 1, 500), ("2025-06", 1, 35000), ("2025-07", 2, 11000)]


def test_monthly_cancel_rate(shop):
    got = rows(sales.monthly_cancel_rate(shop["orders"]))
    assert ("2025-07", "mobile", 3, 2, 66.7) in got
    assert ("2025-06", "mobile", 1, 0, 0.0) in got


def test_top_session_users_ties_by_id(shop):
    assert rows(bots.top_session_users(shop["events"])) == [
        (991, 4, 2, 0, 1, 1), (1, 3, 1, 1, 0, 1), (2, 1, 0, 0, 0, 1), (5, 1, 0, 1, 0, 0),
        (998, 1, 1, 0, 0, 0)]


def test_suspect_order_counts_has_no_row_without_orders(shop):
    assert rows(bots.suspect_order_counts(shop["orders"])) == [(991, 1)]


def test_cart_without_purchase(shop):
    assert sorted(rows(bots.cart_without_purchase(shop["events"]))) == [(991, 2, 1), (998, 1, 0)]


def test_top_products_counts_each_line_once(shop):
    assert rows(growth.top_products(shop["lines"], shop["products"])) == [
        (3, "tea", "food", 4), (2, "mouse", "electronics", 3), (1, "phone", "electronics", 2)]


def test_channel_conversion_zero_views_gives_null(shop):
    assert sorted(rows(growth.channel_conversion(shop["events"]))) == [
        ("app", 0, 1, None), ("mobile", 1, 0, 0.0), ("web", 2, 1, 50.0)]


def test_session_outliers_median_of_even_count(shop):
    # activity: 991->4, 1->3, 2->1, 5->1, 998->1; median 1.0; factor 3 keeps 991 and 1
    got = sorted(rows(bots.session_outliers(shop["events"])))
    assert got == [(1, 3, 1.0), (991, 4, 1.0)]


# An order before the split month, for the comparisons of two periods.
EARLY_ORDER = [(8, 1, "2024-05-05", "completed", 1500, "web", "food")]


@pytest.fixture(scope="module")
def two_periods(spark, shop):
    return shop["orders"].unionByName(spark.createDataFrame(EARLY_ORDER, shop["orders"].schema))


def check(df, columns, expected, ordered=False):
    """Names, types and rows are as expected, in order if the query sorts."""
    assert ", ".join(f"{name} {kind}" for name, kind in df.dtypes) == columns
    got = rows(df)
    assert got == expected if ordered else sorted(map(str, got)) == sorted(map(str, expected))


def test_monthly_region_sales(shop):
    check(sales.monthly_region_sales(shop["orders"], shop["users"]),
          "ym string, prefecture string, order_count bigint, sales bigint",
          [("2025-06", "北海道", 1, 35000), ("2025-06", "東京都", 1, 2000),
           ("2025-07", "大阪府", 1, 1000), ("2025-07", "東京都", 1, 30000)], ordered=True)


def test_order_cube(shop):
    cube = sales.order_cube(shop["orders"], shop["users"])
    check(cube.where("grouping_id in (7, 13, 15)"),
          "category string, channel string, prefecture string, status string, "
          "grouping_id bigint, order_count bigint, amount bigint",
          [(None, None, None, None, 15, 7, 79500), ("electronics", None, None, None, 7, 3, 75000),
           ("food", None, None, None, 7, 4, 4500), (None, None, "北海道", None, 13, 1, 35000),
           (None, None, "東京都", None, 13, 2, 32000), (None, None, "大阪府", None, 13, 1, 1000),
           (None, None, "福岡県", None, 13, 2, 10500), (None, None, "埼玉県", None, 13, 1, 1000)])
    assert cube.where("grouping_id = 0").count() == 7


def test_segment_change(shop, two_periods):
    check(sales.segment_change(two_periods, shop["users"]),
          "prefecture string, before_avg double, after_avg double, change_pct double",
          [("北海道", 1 / 15, 1 / 9, 66.7), ("東京都", 0.0, 2 / 9, None), ("大阪府", 0.0, 1 / 9, None),
           ("福岡県", 0.0, 1 / 9, None), ("埼玉県", 0.0, 1 / 9, None)])


def test_sales_change_drivers(shop, two_periods):
    df = sales.sales_change_drivers(two_periods, shop["users"])
    assert df.dtypes == [("dimension", "string"), ("segment", "string"), ("delta", "double"),
                         ("contribution_pct", "double")]
    got = {(r.dimension, r.segment): (round(r.delta, 3), r.contribution_pct) for r in df.collect()}
    assert got == {
        ("channel", "web"): (3788.889, 75.6), ("channel", "mobile"): (1111.111, 22.2),
        ("channel", "app"): (111.111, 2.2), ("prefecture", "北海道"): (3788.889, 75.6),
        ("prefecture", "福岡県"): (1111.111, 22.2), ("prefecture", "埼玉県"): (111.111, 2.2),
        ("category", "electronics"): (5000.0, 99.8), ("category", "food"): (11.111, 0.2)}


def test_customer_360(shop):
    day = datetime.date
    check(growth.customer_360(shop["users"], shop["orders"], shop["events"]),
          "user_id bigint, age_group string, prefecture string, orders bigint, "
          "completed_orders bigint, total_spent bigint, first_order_date date, last_order_date date, "
          "events bigint, cart_adds bigint, purchases bigint, last_event_date date",
          [(1, "10代", "北海道", 1, 1, 35000, day(2025, 6, 1), day(2025, 6, 1), 3, 1, 1, day(2025, 6, 1)),
           (2, "20代", "東京都", 2, 0, 0, day(2025, 6, 30), day(2025, 7, 1), 1, 0, 0, day(2025, 7, 1)),
           (3, "40代", "大阪府", 1, 0, 0, day(2025, 7, 2), day(2025, 7, 2), 0, 0, 0, None),
           (4, "50代以上", "福岡県", 2, 2, 10500, day(2025, 7, 3), day(2025, 7, 3), 0, 0, 0, None),
           (5, "50代以上", "東京都", 0, 0, 0, None, None, 1, 0, 1, day(2025, 7, 2)),
           (991, "30代", "埼玉県", 1, 1, 1000, day(2025, 7, 31), day(2025, 7, 31), 4, 2, 0, day(2025, 7, 5)),
           (998, "30代", "埼玉県", 0, 0, 0, None, None, 1, 1, 0, day(2025, 7, 5))])


def test_product_performance(shop):
    check(growth.product_performance(shop["products"], shop["events"], shop["lines"], shop["orders"]),
          "product_id bigint, category string, views bigint, cart_adds bigint, "
          "purchase_events bigint, abandons bigint, units_sold bigint, revenue bigint, "
          "conversion_pct double",
          [(1, "electronics", 1, 4, 1, 1, 1, 30000, 100.0), (2, "electronics", 1, 0, 0, 0, 3, 15000, 0.0),
           (3, "food", 1, 0, 1, 0, 1, 1000, 100.0)])


def test_bot_sales_overlap(spark, shop):
    suspects = spark.createDataFrame([(991,)], "user_id long")
    check(bots.bot_sales_overlap(shop["events"], shop["orders"], suspects),
          "ym string, category string, bot_cart_adds bigint, other_sales bigint",
          [("2025-06", "electronics", 0, 35000), ("2025-07", "electronics", 2, 10000)])


def test_top_customer_traits(shop):
    check(growth.top_customer_traits(shop["orders"], shop["users"], k=1),
          "attribute string, value string, members bigint, cohort_pct double, population_pct double",
          [("age_group", "10代", 1, 100.0, 14.3), ("prefecture", "北海道", 1, 100.0, 14.3),
           ("top_channel", "web", 1, 100.0, 14.3)])


def test_validate_landing(shop):
    names = {"users": "shop_users", "products": "shop_products", "orders": "shop_orders",
             "lines": "shop_order_lines", "events": "shop_events"}
    failing = {("shop_users", "repeated_row"): 1, ("shop_orders", "repeated_row"): 1,
               ("shop_order_lines", "repeated_row"): 1, ("shop_events", "repeated_row"): 1,
               ("shop_orders", "bad_date"): 1}
    checks = {"shop_users": ["repeated_row", "bad_date", "unknown_value"], "shop_products": ["repeated_row"],
              "shop_orders": ["repeated_row", "bad_date", "unknown_value", "orphan_ref"],
              "shop_order_lines": ["repeated_row", "orphan_ref"],
              "shop_events": ["repeated_row", "bad_date", "unknown_value", "orphan_ref"]}
    check(quality.validate_landing({names[n]: df for n, df in shop.items()}),
          "table_name string, check_name string, failing_rows bigint",
          [(t, c, failing.get((t, c), 0)) for t, cs in checks.items() for c in cs])
