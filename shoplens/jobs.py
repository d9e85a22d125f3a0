"""One function per shop query, taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the landing tables as ``<name>.parquet`` datasets.
Each function reads the tables it needs with their declared schemas and returns the
query's lazy DataFrame; nothing runs until the caller acts on it. Jobs that write tables
(refreshes, CSV landing, streams) write under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (anomalies, approx, baskets, bots, decline, explore, forecast, growth,
                            pipeline, quality, recommend, sales, segments, synthetic,
                            weblog)
from shoplens.session import job_dir
from shoplens.streaming import jobs as streams
from shoplens.sources.csv import is_written
from shoplens.sources.landing import SHOP_TABLES, Shop
from shoplens.sources.tables import Lake


def _shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(spark, data_dir)


# ------------------------------------------------------------------------------- sales

def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_order_counts(_shop(spark, data_dir).orders)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_shop(spark, data_dir).orders)


def orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_channel(_shop(spark, data_dir).orders)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_category_sales(_shop(spark, data_dir).orders)


def monthly_cancel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_cancel_rate(_shop(spark, data_dir).orders)


def monthly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.monthly_region_sales(shop.orders, shop.users)


def sales_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.sales_trend_by_segment(shop.orders, shop.users)


def order_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.order_cube(shop.orders, shop.users)


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_status_mix(_shop(spark, data_dir).orders)


def segment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.segment_change(shop.orders, shop.users)


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.sales_change_drivers(shop.orders, shop.users)


def change_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.change_onset(_shop(spark, data_dir).orders)


def region_order_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.region_order_onset(shop.orders, shop.users)


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.channel_growth(_shop(spark, data_dir).orders)


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.monthly_kpi_summary(shop.orders, shop.events)


def registration_cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.registration_cohort_orders(shop.users, shop.orders)


def sales_decline_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return decline.sales_decline_causes(shop.orders, shop.users)


def decline_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return decline.decline_hotspots(shop.orders, shop.users)


def monthly_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return baskets.monthly_category_profit(shop.order_lines, shop.orders, shop.products)


# ------------------------------------------------------------------------------ growth

def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return baskets.products_bought_together(shop.order_lines, shop.orders, shop.products)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return recommend.recommend_products(shop.events, shop.users, shop.products)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return segments.customer_segments(shop.orders, shop.users)


def age_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.age_group_distribution(_shop(spark, data_dir).users)


def events_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.events_by_age_group(shop.events, shop.users)


def users_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.users_without_orders(shop.users, shop.orders)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.top_customers(shop.orders, shop.users)


def top_customer_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.top_customer_traits(shop.orders, shop.users)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.customer_360(shop.users, shop.orders, shop.events)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.top_products(shop.order_lines, shop.products)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.product_performance(shop.products, shop.events, shop.order_lines,
                                      shop.orders)


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.channel_conversion(_shop(spark, data_dir).events)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.cart_abandonment(_shop(spark, data_dir).events)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.category_funnel(_shop(spark, data_dir).events)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.order_lines(shop.order_lines, shop.orders, shop.products)


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.enrich_sessions(shop.events, shop.users, shop.products)


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return growth.order_total_mismatches(shop.orders, shop.order_lines)


# -------------------------------------------------------------------------------- bots

def top_session_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.top_session_users(_shop(spark, data_dir).events)


def suspect_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.suspect_order_counts(_shop(spark, data_dir).orders)


def suspect_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.suspect_profiles(_shop(spark, data_dir).users)


def session_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.session_outliers(_shop(spark, data_dir).events)


def cart_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.cart_without_purchase(_shop(spark, data_dir).events)


def detect_cart_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.detect_cart_bots(_shop(spark, data_dir).events)


def suspect_shared_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return bots.suspect_shared_traits(shop.events, shop.users)


def suspect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return bots.suspect_targets(shop.events, shop.products)


def suspect_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.suspect_timeline(_shop(spark, data_dir).events)


def bot_sales_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return bots.bot_sales_overlap(shop.events, shop.orders)


def clean_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return bots.clean_channel_conversion(_shop(spark, data_dir).events)


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return bots.bot_rings(shop.events, shop.users)


# ----------------------------------------------------------------------------- web log

def storefront_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.storefront_visits(_shop(spark, data_dir).clicks)


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return weblog.attribute_orders(shop.clicks, shop.orders)


def flooding_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.flooding_addresses(_shop(spark, data_dir).clicks)


def cart_stock_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.cart_stock_holds(_shop(spark, data_dir).clicks)


# ------------------------------------------------------------------------- exploration

def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    shop = _shop(spark, data_dir)
    return {n: shop.table(n) for n in names}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.profile_table(_tables(spark, data_dir, explore.PROFILED_TABLES))


def approx_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_profile_table(_tables(spark, data_dir, explore.PROFILED_TABLES))


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_domains(_tables(spark, data_dir, list(explore.CATEGORICAL_COLUMNS)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.check_relationships(_tables(spark, data_dir, SHOP_TABLES))


def valid_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.valid_trip_sample(_shop(spark, data_dir).trips)


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.trips_by_zone(_shop(spark, data_dir).trips)


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_trips(_shop(spark, data_dir).trips)


def distance_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distance_fare_trend(_shop(spark, data_dir).trips)


def preview_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.preview_raw_orders(_shop(spark, data_dir).orders)


# ----------------------------------------------------------------------------- quality

def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_landing(_tables(spark, data_dir, SHOP_TABLES))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    target = job_dir(spark, "quarantine", data_dir)
    return quality.quarantine_invalid_rows(_tables(spark, data_dir, SHOP_TABLES), target)


# ------------------------------------------------------------------------- approximate

def approx_active_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_users_by_month(_shop(spark, data_dir).events)


def approx_session_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_outliers(_shop(spark, data_dir).events)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return approx.approx_top_products(shop.order_lines, shop.products)


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_events(_shop(spark, data_dir).events)


# ---------------------------------------------------------------------------- pipeline

DATABASE = "shop"


def _lake(spark: SparkSession, data_dir: str, database: str = DATABASE) -> Lake:
    """The tables of the latest refresh, which SQL reaches as ``<database>.<table>``."""
    job = "lake" if database == DATABASE else f"lake-{database}"
    return Lake(spark, job_dir(spark, job, data_dir), database)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.ingest_bronze(_tables(spark, data_dir, SHOP_TABLES), _lake(spark, data_dir))


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.refresh_silver(_tables(spark, data_dir, SHOP_TABLES), _lake(spark, data_dir))


def build_shop_database(spark: SparkSession, data_dir: str, database: str = DATABASE) -> DataFrame:
    return pipeline.build_shop_database(_tables(spark, data_dir, SHOP_TABLES),
                                        _lake(spark, data_dir, database))


def export_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir, pipeline.EXPORTED_TABLES)
    return pipeline.export_landing_csv(tables, job_dir(spark, "landing", data_dir))


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the CSV landing area; it is exported first if it was never written."""
    landing_dir = job_dir(spark, "landing", data_dir)
    if not all(is_written(spark, f"{landing_dir}/{name}") for name in pipeline.EXPORTED_TABLES):
        export_landing_csv(spark, data_dir)
    return pipeline.audit_landed_csv(spark, landing_dir)


# --------------------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = job_dir(spark, job, data_dir)
    return f"{base}/output", f"{base}/checkpoint"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    silver_dir, checkpoint = _stream_dirs(spark, "incremental_refresh", data_dir)
    streams.incremental_refresh(spark, data_dir, silver_dir, checkpoint)
    return streams.refresh_report(spark, data_dir, silver_dir)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_monthly_sales", data_dir)
    streams.monthly_sales_stream(spark, data_dir, output, checkpoint)
    return spark.read.parquet(output)


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_daily_event_counts", data_dir)
    streams.daily_event_counts_stream(spark, data_dir, output, checkpoint)
    return spark.read.parquet(output)


def stream_cart_bot_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_cart_bot_watch", data_dir)
    streams.cart_bot_watch_stream(spark, data_dir, output, checkpoint)
    return streams.watched_cart_bots(spark, output)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _stream_dirs(spark, "stream_dedupe_events", data_dir)
    streams.dedupe_events(spark, data_dir, output, checkpoint)
    return spark.read.parquet(output)


# ------------------------------------------------------- anomalies, synthetic, forecasts

def inject_order_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the remaining orders and their lines, and returns the orders."""
    shop, lake = _shop(spark, data_dir), Lake(spark, job_dir(spark, "order_drop", data_dir))
    orders, lines = anomalies.inject_order_drop(shop.orders, shop.users, shop.order_lines)
    lake.overwrite(lines, "shop_order_lines")
    return lake.overwrite(orders, "shop_orders")


def inject_cancel_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.inject_cancel_spike(_shop(spark, data_dir).orders)


def inject_funnel_break(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.inject_funnel_break(_shop(spark, data_dir).events)


def inject_cart_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the members with the ring's profiles and the events, and returns the events."""
    shop, lake = _shop(spark, data_dir), Lake(spark, job_dir(spark, "cart_bots", data_dir))
    users, events = anomalies.inject_cart_bots(shop.users, shop.events, shop.products)
    lake.overwrite(users, "shop_users")
    return lake.overwrite(events, "shop_events")


def generate_test_shop(spark: SparkSession, data_dir: str, scale: float = 1.0) -> DataFrame:
    """Writes a synthetic shop ``scale`` times as large as the landed one; returns its summary.

    Categories, price ranges and prefectures are those of the landed tables.
    """
    landed, lake = _shop(spark, data_dir), Lake(spark, job_dir(spark, "test_shop", data_dir))

    def size(table: DataFrame) -> int:
        return max(1, int(scale * table.count()))

    products = lake.overwrite(
        synthetic.generate_catalog(spark, landed.products, size(landed.products)), "shop_products")
    prefectures = [r[0] for r in landed.users.select("prefecture").na.drop().distinct()
                   .orderBy("prefecture").collect()]
    shop = synthetic.generate_test_shop(spark, products, prefectures, size(landed.users),
                                        size(landed.orders), size(landed.events))
    return synthetic.shop_summary(synthetic.write_shop(shop, lake))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = _shop(spark, data_dir)
    return sales.change_points(shop.orders, shop.users)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.sales_forecast(_shop(spark, data_dir).orders)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.customer_cohort_retention(_shop(spark, data_dir).orders)
