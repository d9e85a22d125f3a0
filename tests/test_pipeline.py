"""Bronze/silver refresh, CSV landing round trip and audit, and the quarantine split."""

import datetime
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from shoplens import jobs
from shoplens.plans import pipeline, quality
from shoplens.sources.csv import audit_landing, export_csv, read_csv
from shoplens.sources.landing import LANDING, SHOP_TABLES, Shop, landing_path
from shoplens.sources.tables import Lake


@pytest.fixture(scope="module")
def landing(spark):
    shop = Shop(spark, data_dir("odd"))
    return {n: shop.table(n) for n in SHOP_TABLES + ["taxi_trips"]}


def test_refresh_silver_is_repeatable(spark, landing):
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"), database="shop_test")
    tables = {n: landing[n] for n in SHOP_TABLES}
    first = sorted(pipeline.refresh_silver(tables, lake).collect())
    silver_orders = sorted(lake.read("orders").collect())
    second = sorted(pipeline.refresh_silver(tables, lake).collect())
    assert first == second
    assert all(r.bronze_rows == r.silver_rows for r in first)
    assert {r.table_name: r.silver_rows for r in first}["events"] == landing["shop_events"].count()
    assert sorted(lake.read("orders").collect()) == silver_orders
    users = lake.read("users")
    assert users.columns[-1] == "age_group"
    assert dict(users.dtypes)["registration_date"] == "date"
    assert lake.read("orders").columns[-1] == "ym"
    bronze = pipeline.ingest_bronze(tables, lake).collect()
    assert {r.table_name for r in bronze} == {"raw_users", "raw_products", "raw_orders",
                                              "raw_order_lines", "raw_events"}
    assert lake.read("raw_orders").exceptAll(landing["shop_orders"]).count() == 0


def test_csv_round_trip_is_lossless(spark):
    # made-up awkward text: delimiters, quotes, line breaks, ideographic spaces, blanks
    texts = ["a,b", 'say "hi"', "tab\there", "l1\nl2\r\nl3", "　名　", "  x  ", "",
             None, '"', "\\", "null", "#x", "NULL", "\u0001"]
    rows = [(i, t, datetime.datetime(2024, 1, 1, 0, 0, 0, i * 7919 % 1000000))
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, s string, ts timestamp_ntz")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    export_csv(df.repartition(3), path)
    back = read_csv(spark, path, df.schema)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_export_and_audit_landing(spark, landing):
    target = tempfile.mkdtemp(prefix="landing-")
    out = {r.table_name: r.rows_written
           for r in pipeline.export_landing_csv(landing, target).collect()}
    for name, df in landing.items():
        assert out[name] == df.count()
        back = read_csv(spark, f"{target}/{name}", LANDING[name].schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    again = {r.table_name: r.rows_written
             for r in pipeline.export_landing_csv(landing, target).collect()}
    assert again == out
    audit = {r.dataset: r for r in pipeline.audit_landed_csv(spark, target).collect()}
    for name, df in landing.items():
        assert audit[name].rows == df.count() and audit[name].files >= 1
        assert audit[name].bytes > 0


def test_quarantine_splits_every_id(spark, landing):
    target = tempfile.mkdtemp(prefix="quarantine-")
    q = quality.quarantine_invalid_rows(landing, target)
    reasons = {r[0] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "unknown_value", "orphan_ref"}
    for name, clean in quality.CLEAN_NAMES.items():
        key = LANDING[name].key
        clean_df = spark.read.parquet(f"{target}/{clean}")
        held = q.where(F.col("table_name") == name)
        distinct_ids = landing[name].select(key).distinct().count()
        assert clean_df.count() == clean_df.select(key).distinct().count()
        assert clean_df.count() + held.count() == distinct_ids
        assert clean_df.join(held.withColumnRenamed("row_id", key), key, "left_semi").count() == 0


def test_shop_database_has_all_tables_by_name_and_forgets_removed_rows(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    names = ["shop_users", "shop_products", "shop_orders", "shop_order_lines", "shop_events"]
    tables = {name: pq.read_table(landing_path(data_dir("odd"), name)) for name in names}
    for cut in (0, 40):
        for name, table in tables.items():
            pq.write_table(table.slice(cut), landing_path(str(folder), name))
        found = {r.table_name: r for r in jobs.build_shop_database(spark, str(folder), "analysis").collect()}
        assert sorted(r.layer for r in found.values()) == ["bronze"] * 5 + ["report"] * 4 + ["silver"] * 5
        for name, row in found.items():
            assert spark.sql(f"SELECT count(*) FROM analysis.{name}").first()[0] == row.rows > 0
        assert found["raw_orders"].rows == found["orders"].rows == tables["shop_orders"].num_rows - cut
        for name in ("monthly_sales", "monthly_cancel_rate", "monthly_region_sales", "top_session_users"):
            want = getattr(jobs, name)(spark, str(folder))
            have = spark.table(f"analysis.{name}")
            assert have.columns == want.columns
            assert_same_rows(have.collect(), want.collect(), name)


def test_csv_files_hold_a_bounded_number_of_rows(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    export_csv(spark.range(1_200_000).coalesce(1), path)
    back = read_csv(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 3
    assert back.distinct().count() == 1_200_000


def test_audit_reads_large_datasets_in_several_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    export_csv(spark.range(600_000).coalesce(1), f"{folder}/ids")
    [found] = audit_landing(spark, folder, {"ids": spark.range(1).schema}).collect()
    assert (found.files, found.rows) == (2, 600_000)
