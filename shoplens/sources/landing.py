"""The shop's landing tables.

Seven Parquet tables land in one folder, one ``<name>.parquet`` dataset each. Columns are
as landed: dates are still text, enums are unchecked, and re-sent rows repeat an earlier
row exactly. For the shop's tables a row's id decides the whole row, so copies can be
removed with a plain ``distinct`` over any projection that keeps the id.

Every table is read with a declared schema, so Spark infers nothing and a scan reads only
the columns a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, DoubleType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class LandingTable:
    name: str
    key: str | None
    schema: StructType


LANDING: dict[str, LandingTable] = {t.name: t for t in [
    LandingTable("shop_users", "user_id", _schema(
        ("user_id", LongType()), ("name", StringType()), ("age", IntegerType()),
        ("gender", StringType()), ("prefecture", StringType()),
        ("registration_date", StringType()), ("email", StringType()))),
    LandingTable("shop_products", "product_id", _schema(
        ("product_id", LongType()), ("product_name", StringType()), ("category", StringType()),
        ("price", LongType()), ("cost", LongType()))),
    LandingTable("shop_orders", "order_id", _schema(
        ("order_id", LongType()), ("user_id", LongType()), ("order_date", StringType()),
        ("status", StringType()), ("total_amount", LongType()), ("channel", StringType()),
        ("category", StringType()))),
    LandingTable("shop_order_lines", "item_id", _schema(
        ("item_id", LongType()), ("order_id", LongType()), ("product_id", LongType()),
        ("quantity", IntegerType()), ("unit_price", LongType()), ("subtotal", LongType()))),
    LandingTable("shop_events", "session_id", _schema(
        ("session_id", LongType()), ("user_id", LongType()), ("product_id", LongType()),
        ("category", StringType()), ("event_type", StringType()),
        ("session_date", StringType()), ("channel", StringType()))),
    LandingTable("shop_clicks", "click_id", _schema(
        ("click_id", LongType()), ("clicked_at", TimestampNTZType()), ("visitor_id", LongType()),
        ("user_id", LongType()), ("address", StringType()), ("action", StringType()),
        ("product_id", LongType()), ("order_id", LongType()), ("campaign", StringType()))),
    LandingTable("taxi_trips", None, _schema(
        ("pickup_ts", TimestampNTZType()), ("dropoff_ts", TimestampNTZType()),
        ("trip_distance", DoubleType()), ("fare_amount", DoubleType()),
        ("pickup_zip", IntegerType()), ("dropoff_zip", IntegerType()))),
]}

SHOP_TABLES = ["shop_users", "shop_products", "shop_orders", "shop_order_lines", "shop_events"]


def landing_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landing table with its declared schema."""
    table = LANDING[name]
    return spark.read.schema(table.schema).parquet(landing_path(data_dir, name))


class Shop:
    """Lazy handles on the landing tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.data_dir, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("shop_order_lines")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("shop_events")

    @cached_property
    def clicks(self) -> DataFrame:
        return self.table("shop_clicks")

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("taxi_trips")
