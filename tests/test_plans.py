"""Physical plans: filters and column pruning reach the scan, top-k avoids a full sort,
and the SQL-shaped queries run without Python workers."""

import pytest

from compare import assert_same_rows, data_dir
from shoplens import jobs
from shoplens.plans import bots
from shoplens.sources.landing import LANDING


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_sales", "monthly_category_sales", "channel_growth",
                                  "top_customers"])
def test_status_filter_is_pushed_to_the_scan(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EqualTo(status,completed)" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.monthly_sales(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<order_id:bigint,order_date:string,status:string," \
           "total_amount:bigint>" in text


@pytest.mark.parametrize("name", ["top_session_users", "top_products", "top_customers"])
def test_top_k_uses_take_ordered(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("name", ["monthly_sales", "detect_cart_bots", "customer_360",
                                  "sales_change_drivers", "order_cube", "events_by_age_group"])
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name, shuffles", [("order_lines", 2), ("order_total_mismatches", 2)])
def test_orders_and_lines_shuffle_once(spark, name, shuffles):
    """Placing rows by order serves both removing copies and the join."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.1")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Exchange hashpartitioning") == shuffles



@pytest.mark.parametrize("name", ["suspect_targets", "suspect_timeline"])
def test_suspect_queries_remove_copies_once(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    df.collect()
    assert "ReusedExchange" in plan(df)


def test_few_suspects_filter_events_and_orders_before_any_shuffle(spark):
    # made-up rows: member 9 hoards carts; some rows are sent twice or lack a date, member or category
    events = [(i, i, 1, "food", "view", "2025-07-01", "web") for i in (1, 2, 3)]
    events += [(i, 9, 1, "food", "add_to_cart", "2025-07-01", "web") for i in (*range(10, 18), 10)]
    events += [(18, 9, 1, "food", "add_to_cart", "soon", "web"),
               (19, 9, 1, None, "add_to_cart", "2025-07-01", "web"),
               (20, None, 1, "food", "add_to_cart", "2025-07-01", "web")]
    orders = [(i, user, date, "completed", 10 ** i, "web", category) for i, user, date, category in [
        (1, None, "2025-07-01", "food"), (1, None, "2025-07-01", "food"), (2, 9, "2025-07-01", "food"),
        (3, 1, "soon", "food"), (4, 2, "2025-07-02", None)]]
    found = bots.bot_sales_overlap(spark.createDataFrame(events, LANDING["shop_events"].schema),
                                   spark.createDataFrame(orders, LANDING["shop_orders"].schema))
    assert_same_rows(found.collect(), [("2025-07", "food", 8, 10), ("2025-07", None, 1, 10_000)])
    lines = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    for key, join in (("session_id", "LeftSemi"), ("order_id", "LeftAnti")):
        [scan] = [i for i, line in enumerate(lines) if "Scan" in line and key in line]
        joined = max(i for i, line in enumerate(lines[:scan]) if join in line)
        assert not any("Exchange" in line or "Aggregate" in line for line in lines[joined:scan])
