"""Streaming jobs: results equal the batch queries after all files land, across restarts."""

import contextlib
import io
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, data_dir, duck_for
from shoplens.plans import bots, sales
from shoplens.plans.pipeline import LAYERS
from shoplens.sources.landing import LANDING, landing_path
from shoplens.streaming import jobs as streams

PARTS = 3


@pytest.fixture(scope="module")
def split_landing():
    """The odd landing tables cut into arrival files, copies of early rows landing late."""
    src = data_dir("odd")
    first, rest = tempfile.mkdtemp(prefix="arrivals-a-"), tempfile.mkdtemp(prefix="arrivals-b-")
    for name in ["shop_orders", "shop_order_lines", "shop_events"]:
        table = pq.read_table(landing_path(src, name))
        step = table.num_rows // PARTS + 1
        for i in range(PARTS):
            part = table.slice(i * step, step)
            folder = first if i == 0 else rest
            pq.write_table(part, f"{folder}/{name}-{i:04d}.parquet")
        # a late copy of the first rows, landing with the last batch
        pq.write_table(table.slice(0, 50), f"{rest}/{name}-{PARTS:04d}.parquet")
    return first, rest


def _landing_with(spark, first, rest, upto_rest):
    """A fresh landing folder holding the first arrivals and optionally the rest."""
    import shutil
    folder = tempfile.mkdtemp(prefix="landing-")
    for src in [first] + ([rest] if upto_rest else []):
        for f in sorted(__import__("os").listdir(src)):
            shutil.copy(f"{src}/{f}", f"{folder}/{f}")
    return folder


def test_stream_jobs_survive_restart(spark, split_landing):
    first, rest = split_landing
    folder = _landing_with(spark, first, rest, False)
    work = tempfile.mkdtemp(prefix="streams-")
    runs = {
        "monthly": lambda: streams.monthly_sales_stream(spark, folder, f"{work}/monthly",
                                                        f"{work}/ck_monthly",
                                                        max_files_per_trigger=1),
        "daily": lambda: streams.daily_event_counts_stream(spark, folder, f"{work}/daily",
                                                           f"{work}/ck_daily",
                                                           max_files_per_trigger=1),
        "bots": lambda: streams.cart_bot_watch_stream(spark, folder, f"{work}/bots",
                                                      f"{work}/ck_bots",
                                                      max_files_per_trigger=1),
        "dedupe": lambda: streams.dedupe_events(spark, folder, f"{work}/dedupe",
                                                f"{work}/ck_dedupe", max_files_per_trigger=1),
        "refresh": lambda: streams.incremental_refresh(spark, folder, f"{work}/silver",
                                                       f"{work}/ck_silver",
                                                       max_files_per_trigger=1),
    }
    for run in runs.values():
        run()
    # the rest lands (late copies included); the same jobs restart from their checkpoints
    import os
    import shutil
    for f in sorted(os.listdir(rest)):
        shutil.copy(f"{rest}/{f}", f"{folder}/{f}")
    for run in runs.values():
        run()

    duck = duck_for(data_dir("odd"))
    assert_same_rows(spark.read.parquet(f"{work}/monthly").collect(),
                     duck.sql(streams.STREAM_MONTHLY_SALES_SQL).fetchall())
    assert_same_rows(spark.read.parquet(f"{work}/daily").collect(),
                     duck.sql(streams.STREAM_DAILY_EVENT_COUNTS_SQL).fetchall())
    assert_same_rows(streams.watched_cart_bots(spark, f"{work}/bots").collect(),
                     duck.sql(bots.DETECT_CART_BOTS_SQL).fetchall())
    assert_same_rows(spark.read.parquet(f"{work}/dedupe").collect(),
                     duck.sql(streams.STREAM_DEDUPE_EVENTS_SQL).fetchall())
    report = streams.refresh_report(spark, folder, f"{work}/silver").collect()
    assert all(r.rows == r.distinct_ids for r in report)
    assert_same_rows(report, duck.sql(streams.INCREMENTAL_REFRESH_SQL).fetchall())
    monthly_batch = duck.sql(sales.MONTHLY_SALES_SQL).fetchall()
    assert len(monthly_batch) == spark.read.parquet(f"{work}/monthly").count()


def test_bot_watch_writes_changed_members_and_agrees_after_each_batch(spark, split_landing):
    """After each arrival the watch flags whom the batch detector flags in all that has landed."""
    folder, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="watch-")
    arrivals = sorted(path for part in split_landing for path in Path(part).glob("shop_events-*"))
    seen = None
    for batch, path in enumerate(arrivals):
        shutil.copy(path, folder)
        streams.cart_bot_watch_stream(spark, folder, f"{work}/output", f"{work}/checkpoint")
        landed = spark.read.schema(LANDING["shop_events"].schema).parquet(f"{folder}/*.parquet")
        assert_same_rows(streams.watched_cart_bots(spark, f"{work}/output").collect(),
                         bots.detect_cart_bots(landed).collect())
        new = spark.read.parquet(str(path)).where("user_id IS NOT NULL")
        if seen is not None:
            new = new.join(seen, "session_id", "left_anti")
        changed = spark.read.parquet(f"{work}/output/batch={batch}")
        assert changed.count() == new.select("user_id").distinct().count()
        seen = landed.select("session_id")


def test_report_counts_ids_spread_over_all_partitions(spark, tmp_path):
    """Copies and rows without an id count as one id each, and no task holds all ids of a file."""
    for name in streams.INCREMENTAL_TABLES:
        schema = LANDING[name].schema
        rows = [(i, *[None] * (len(schema) - 1)) for i in (1, 1, 2, None, None)]  # made-up ids
        landed = spark.createDataFrame(rows, schema)
        landed.write.parquet(landing_path(str(tmp_path), name))
        landed.distinct().write.parquet(f"{tmp_path}/silver/{LAYERS[name][1]}")
    report = streams.refresh_report(spark, str(tmp_path), f"{tmp_path}/silver")
    assert_same_rows(report.collect(), [("orders", 3, 3), ("order_lines", 3, 3), ("events", 3, 3)])
    with contextlib.redirect_stdout(io.StringIO()) as text:
        report.explain()
    assert text.getvalue().count("REPARTITION_BY_NUM") >= len(streams.INCREMENTAL_TABLES)
