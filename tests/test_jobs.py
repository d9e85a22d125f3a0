"""Jobs that write keep their folders: reruns replace tables and streams go on."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck_for
from shoplens import jobs
from shoplens.functions import parse_date
from shoplens.plans import anomalies
from shoplens.session import job_dir
from shoplens.sources.landing import LANDING, Shop, landing_path
from shoplens.streaming import jobs as streams


@pytest.fixture()
def landing():
    """A landing folder whose tables are folders of part files, the last part not yet landed."""
    source, folder, late = data_dir("odd"), tempfile.mkdtemp(), tempfile.mkdtemp()
    for name in LANDING:
        table = pq.read_table(landing_path(source, name))
        os.makedirs(f"{folder}/{name}.parquet")
        step = -(-table.num_rows // 3)
        for part in range(3):
            target = late if part == 2 else folder
            os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
            pq.write_table(table.slice(part * step, step), f"{target}/{name}.parquet/part-{part}.parquet")

    def land():
        for name in LANDING:
            shutil.copy(f"{late}/{name}.parquet/part-2.parquet", f"{folder}/{name}.parquet")
    return folder, land


def test_streams_read_folders_and_resume(spark, landing):
    folder, land = landing
    runs = {jobs.stream_monthly_sales: streams.STREAM_MONTHLY_SALES_SQL,
            jobs.stream_daily_event_counts: streams.STREAM_DAILY_EVENT_COUNTS_SQL,
            jobs.stream_cart_bot_watch: streams.STREAM_CART_BOT_WATCH_SQL,
            jobs.stream_dedupe_events: streams.STREAM_DEDUPE_EVENTS_SQL,
            jobs.incremental_refresh: streams.INCREMENTAL_REFRESH_SQL}
    for job in runs:
        assert job(spark, folder).count() > 0
    land()
    duck = duck_for(data_dir("odd"))
    for job, sql in runs.items():
        assert_same_rows(job(spark, folder).collect(), duck.sql(sql).fetchall(), job.__name__)


def test_reruns_replace_tables(spark, landing):
    folder, land = landing
    first = jobs.refresh_silver(spark, folder).collect()
    jobs.export_landing_csv(spark, folder).collect()
    jobs.quarantine_invalid_rows(spark, folder).count()
    land()
    shop = Shop(spark, folder)
    second = {r.table_name: r.silver_rows for r in jobs.refresh_silver(spark, folder).collect()}
    assert second["orders"] == shop.orders.count() > {r.table_name: r.silver_rows for r in first}["orders"]
    orders = spark.table("shop.orders")
    assert orders.count() == second["orders"] and dict(orders.dtypes)["order_date"] == "date"
    bronze = {r.table_name: r["rows"] for r in jobs.ingest_bronze(spark, folder).collect()}
    assert bronze["raw_orders"] == spark.table("shop.raw_orders").count() == shop.orders.count()
    # The audit reports what was exported, not what has landed since.
    audited = {r.dataset: r["rows"] for r in jobs.audit_landing(spark, folder).collect()}
    assert audited["shop_orders"] < shop.orders.count()
    exported = {r.table_name: r.rows_written for r in jobs.export_landing_csv(spark, folder).collect()}
    assert exported["shop_orders"] == shop.orders.count()
    held = jobs.quarantine_invalid_rows(spark, folder)
    clean = spark.read.parquet(f"{job_dir(spark, 'quarantine', folder)}/clean_orders")
    assert clean.count() + held.where("table_name = 'shop_orders'").count() == shop.orders.select(
        "order_id").distinct().count()


def test_planting_jobs_write_both_tables(spark):
    folder = data_dir("sf0.01")
    shop = Shop(spark, folder)
    orders = jobs.inject_order_drop(spark, folder)
    lines = spark.read.parquet(f"{job_dir(spark, 'order_drop', folder)}/shop_order_lines")
    removed = shop.orders.join(orders, "order_id", "left_anti")
    assert removed.count() > 0 and lines.join(removed, "order_id", "left_semi").count() == 0
    assert lines.count() == shop.order_lines.distinct().join(removed, "order_id", "left_anti").count()
    hokkaido = shop.users.where("prefecture = '北海道'")
    assert removed.join(hokkaido, "user_id", "left_anti").count() == 0
    assert removed.where(parse_date("order_date") < "2025-04-01").count() == 0
    events = jobs.inject_cart_bots(spark, folder)
    assert events.count() > shop.events.distinct().count()
    users = spark.read.parquet(f"{job_dir(spark, 'cart_bots', folder)}/shop_users")
    ring = users.where(F.col("user_id").between(991, 998)).collect()
    assert len(ring) == 8 and users.count() == shop.users.select("user_id").distinct().count()
    for member in ring:
        assert {c: member[c] for c in anomalies.BOT_PROFILE} == anomalies.BOT_PROFILE
        assert 25 <= member.age <= 40


def test_synthetic_shop_is_written(spark):
    folder = data_dir("sf0.01")
    summary = {r.table_name: r for r in jobs.generate_test_shop(spark, folder, scale=0.5).collect()}
    assert all(r.violations == 0 for r in summary.values())
    made = Shop(spark, job_dir(spark, "test_shop", folder))
    orders = spark.read.parquet(f"{made.data_dir}/shop_orders")
    assert orders.count() == summary["orders"]["rows"] == Shop(spark, folder).orders.count() // 2
