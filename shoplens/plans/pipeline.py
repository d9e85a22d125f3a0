"""Landing -> bronze -> silver: the repeatable full refresh and the CSV landing area.

Bronze tables hold the landing rows unchanged (repeats included); silver tables type the
date text (invalid dates become NULL) and add the age band and year-month columns.
Report tables hold the results of some queries over the silver tables. All are replaced whole
on each run, so a rerun yields the same tables. The tables of a layer don't depend on each other
and are written at the same time. Row counts are taken from the written tables, not from a second
pass over the sources.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shoplens.functions import age_group, parse_date
from shoplens.plans import bots, sales
from shoplens.sources.csv import audit_landing, export_csv, read_csv
from shoplens.sources.landing import LANDING, SHOP_TABLES
from shoplens.sources.tables import Lake

# Landing table -> (bronze name, silver name).
LAYERS = {
    "shop_users": ("raw_users", "users"),
    "shop_products": ("raw_products", "products"),
    "shop_orders": ("raw_orders", "orders"),
    "shop_order_lines": ("raw_order_lines", "order_lines"),
    "shop_events": ("raw_events", "events"),
}
DATE_COLUMNS = {"shop_users": "registration_date", "shop_orders": "order_date",
                "shop_events": "session_date"}
MONTH_TABLES = {"shop_orders", "shop_events"}
EXPORTED_TABLES = SHOP_TABLES + ["taxi_trips"]
# Report table -> the query that fills it and the silver tables that the query takes.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "monthly_sales": (sales.monthly_sales, ("orders",)),
    "monthly_cancel_rate": (sales.monthly_cancel_rate, ("orders",)),
    "monthly_region_sales": (sales.monthly_region_sales, ("orders", "users")),
    "top_session_users": (bots.top_session_users, ("events",)),
}


def silver_schema(landing: str) -> StructType:
    """The fixed silver schema of a landing table."""
    fields = []
    for f in LANDING[landing].schema.fields:
        typ = DateType() if f.name == DATE_COLUMNS.get(landing) else f.dataType
        fields.append(StructField(f.name, typ, True))
    if landing == "shop_users":
        fields.append(StructField("age_group", StringType(), True))
    if landing in MONTH_TABLES:
        fields.append(StructField("ym", StringType(), True))
    return StructType(fields)


def to_silver(landing: str, bronze: DataFrame) -> DataFrame:
    """Type one bronze table: parse its date text, add age_group or ym, keep every row."""
    date_col = DATE_COLUMNS.get(landing)
    df = bronze
    if date_col:
        df = df.withColumn(date_col, parse_date(date_col))
    if landing == "shop_users":
        df = df.withColumn("age_group", age_group("age"))
    if landing in MONTH_TABLES:
        df = df.withColumn("ym", F.date_format(date_col, "yyyy-MM"))
    schema = silver_schema(landing)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("_rows"))


def _at_once(write: Callable[[str], DataFrame], names: Iterable[str]) -> dict[str, DataFrame]:
    """Write tables side by side; each is the result of ``write(name)``."""
    names = list(names)
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(write, names)))


def ingest_bronze(landing: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Write each landing table unchanged as its bronze table -> table_name, rows.

    ``landing`` maps landing names to DataFrames read with the declared schemas.
    """
    tables = _at_once(lambda name: lake.overwrite(landing[name], LAYERS[name][0]), LAYERS)
    out = None
    for name, (bronze_name, _) in LAYERS.items():
        written = tables[name]
        part = _count(written).select(F.lit(bronze_name).alias("table_name"),
                                      F.col("_rows").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def refresh_silver(landing: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Full refresh of five bronze and five silver tables.

    -> table_name (silver name), bronze_rows, silver_rows
    """
    ingest_bronze(landing, lake)
    tables = _at_once(lambda name: lake.overwrite(to_silver(name, lake.read(LAYERS[name][0])),
                                                  LAYERS[name][1]), LAYERS)
    out = None
    for name, (bronze_name, silver_name) in LAYERS.items():
        silver = tables[name]
        bronze_rows = _count(lake.read(bronze_name)).scalar()
        part = _count(silver).select(F.lit(silver_name).alias("table_name"),
                                     bronze_rows.alias("bronze_rows"),
                                     F.col("_rows").alias("silver_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def build_shop_database(landing: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Build all tables that analysts query: five bronze, five silver and four report tables.

    Each layer is built from the one before it. Report tables hold what the query of the same name
    returns for the landing tables. -> layer, table_name, rows (read back by name)
    """
    refresh_silver(landing, lake)

    def report(name: str) -> DataFrame:
        query, inputs = REPORTS[name]
        return lake.overwrite(query(*map(lake.read, inputs)), name)

    _at_once(report, REPORTS)
    layers = {"bronze": [bronze for bronze, _ in LAYERS.values()],
              "silver": [silver for _, silver in LAYERS.values()], "report": list(REPORTS)}
    out = None
    for layer, names in layers.items():
        for name in names:
            part = _count(lake.read(name)).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                F.col("_rows").alias("rows"))
            out = part if out is None else out.unionByName(part)
    return out


def export_landing_csv(tables: dict[str, DataFrame], landing_dir: str) -> DataFrame:
    """Write each table as a CSV dataset named after it -> table_name, rows_written.

    rows_written counts the rows read back from the written dataset with the table's
    schema.
    """
    spark = next(iter(tables.values())).sparkSession
    out = None
    for name, df in tables.items():
        path = f"{landing_dir.rstrip('/')}/{name}"
        export_csv(df, path)
        back = read_csv(spark, path, LANDING[name].schema)
        part = _count(back).select(F.lit(name).alias("table_name"),
                                   F.col("_rows").alias("rows_written"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_landed_csv(spark: SparkSession, landing_dir: str,
                     names: list[str] | None = None) -> DataFrame:
    """Rows, files and bytes of the CSV datasets in ``landing_dir``."""
    names = EXPORTED_TABLES if names is None else names
    return audit_landing(spark, landing_dir, {n: LANDING[n].schema for n in names})
