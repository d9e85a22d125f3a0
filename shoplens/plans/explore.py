"""Exploring and checking the landing tables: profiles, value domains, links, taxi trips.

These queries count rows as landed (repeats included) unless they say otherwise. They
replace a catalog browser's schema and size tabs with tables Spark computes in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.operators.dedupe import distinct_rows
from shoplens.sources.landing import LANDING

PROFILED_TABLES = ["shop_users", "shop_products", "shop_orders", "shop_order_lines",
                   "shop_events", "taxi_trips"]
# Categorical columns whose value domains are listed, per landing table.
CATEGORICAL_COLUMNS = {
    "shop_users": ["gender", "prefecture"],
    "shop_products": ["category"],
    "shop_orders": ["status", "channel", "category"],
    "shop_events": ["event_type", "channel", "category"],
}
# The documented one-to-many links: (name, child table, child id, reference, parent
# table, parent key).
RELATIONSHIPS = [
    ("users_orders", "shop_orders", "order_id", "user_id", "shop_users", "user_id"),
    ("orders_order_lines", "shop_order_lines", "item_id", "order_id", "shop_orders",
     "order_id"),
    ("products_order_lines", "shop_order_lines", "item_id", "product_id", "shop_products",
     "product_id"),
    ("users_events", "shop_events", "session_id", "user_id", "shop_users", "user_id"),
    ("products_events", "shop_events", "session_id", "product_id", "shop_products",
     "product_id"),
]


def sketch_input(df: DataFrame, c: str):
    """A column in a type the HLL sketch accepts; other types go through their exact text."""
    kind = dict(df.dtypes)[c]
    return F.col(c) if kind in ("int", "bigint", "string", "binary") else F.col(c).cast("string")


def profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and exact distinct counts for every column of every given table.

    Each column is grouped by itself: its scan reads that column alone, and copies of a value
    are merged before anything shuffles.
    -> table_name, column_name, row_count, null_count, distinct_count
    """
    out = None
    for name, df in tables.items():
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("_value")).agg(F.count("*").alias("_n"))
            part = values.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), F.lit(0))
                .alias("null_count"),
                F.count("_value").alias("distinct_count")).select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "row_count",
                "null_count", "distinct_count")
            out = part if out is None else out.unionByName(part)
    return out


def profile_table_sql(tables: list[str]) -> str:
    """DuckDB SQL stating the profile of the given landing tables."""
    selects = []
    for t in tables:
        for field in LANDING[t].schema.fields:
            c = field.name
            selects.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) - count(\"{c}\") AS null_count, "
                f"count(DISTINCT \"{c}\") AS distinct_count FROM {t}")
    return "\nUNION ALL\n".join(selects)


PROFILE_TABLE_SQL = profile_table_sql(PROFILED_TABLES)


def approx_profile_table(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """As ``profile_table`` but distinct counts come from HyperLogLog sketches.

    Sketches (``hll_sketch_agg`` with 2^lg_k buckets, about 0.8% standard error at 14) merge
    per partition, so each table is one pass with bounded memory per column. Small counts
    come out exact.
    """
    out = None
    for name, df in tables.items():
        aggs = [F.count("*").alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs += [F.count(F.col(c)).alias(f"_filled{i}"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, c), lg_k))
                     .alias(f"_distinct{i}")]
        stack = ", ".join(f"'{c}', `_filled{i}`, `_distinct{i}`" for i, c in enumerate(df.columns))
        part = df.agg(*aggs).selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack}) AS (column_name, _filled, distinct_count)",
            "_rows AS row_count").select(
            "table_name", "column_name", "row_count",
            (F.col("row_count") - F.col("_filled")).alias("null_count"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"))
        out = part if out is None else out.unionByName(part)
    return out


def value_domains(tables: dict[str, DataFrame],
                  columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Values of categorical columns and how many rows (repeats included) carry each.

    -> table_name, column_name, value, cnt
    """
    columns = CATEGORICAL_COLUMNS if columns is None else columns
    out = None
    for name, cols in columns.items():
        df = tables[name].select(*[F.col(c).cast("string").alias(c) for c in cols])
        long = df.unpivot([], cols, "column_name", "value")
        counts = (long.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
                  .select(F.lit(name).alias("table_name"), "column_name", "value", "cnt"))
        out = counts if out is None else out.unionByName(counts)
    return out


VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, \"{c}\" AS value, count(*) AS cnt "
    f"FROM {t} GROUP BY \"{c}\""
    for t, cols in CATEGORICAL_COLUMNS.items() for c in cols)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows and repeated parent keys for the documented links.

    -> relationship, child_rows, orphan_rows, duplicate_parent_keys
    """
    out = None
    for rel, child, child_id, ref, parent, key in RELATIONSHIPS:
        refs = distinct_rows(tables[child].where(F.col(ref).isNotNull()), child_id, ref)
        per_ref = refs.groupBy(ref).agg(F.count("*").alias("_children"))
        parent_keys = (tables[parent].where(F.col(key).isNotNull())
                       .groupBy(F.col(key).alias(ref)).agg(F.count("*").alias("_copies")))
        linked = per_ref.join(parent_keys, ref, "left")
        child_side = linked.agg(
            F.coalesce(F.sum("_children"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_copies").isNull(), F.col("_children"))), F.lit(0))
            .alias("orphan_rows"))
        dup = parent_keys.agg(F.count_if(F.col("_copies") > 1).alias("duplicate_parent_keys"))
        row = child_side.select(F.lit(rel).alias("relationship"),
                                F.col("child_rows").cast("long"),
                                F.col("orphan_rows").cast("long"),
                                dup.scalar().cast("long").alias("duplicate_parent_keys"))
        out = row if out is None else out.unionByName(row)
    return out


CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relationship,
  (SELECT count(DISTINCT {child_id}) FROM {child} WHERE {ref} IS NOT NULL) AS child_rows,
  (SELECT count(DISTINCT {child_id}) FROM {child} c WHERE {ref} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{ref})) AS orphan_rows,
  (SELECT count(*) FROM (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL GROUP BY {key}
     HAVING count(*) > 1)) AS duplicate_parent_keys"""
    for rel, child, child_id, ref, parent, key in RELATIONSHIPS)


# ------------------------------------------------------------------------------ taxis

def _valid_trip(trips: DataFrame) -> DataFrame:
    return trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))


def valid_trip_sample(trips: DataFrame, n: int = 500) -> DataFrame:
    """Any ``n`` trips with positive distance and fare -> trip_distance, fare_amount."""
    return _valid_trip(trips).select("trip_distance", "fare_amount").limit(n)


def trips_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone (every row) -> pickup_zip, cnt."""
    return trips.groupBy("pickup_zip").agg(F.count("*").alias("cnt"))


TRIPS_BY_ZONE_SQL = "SELECT pickup_zip, count(*) AS cnt FROM taxi_trips GROUP BY pickup_zip"


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trips per pickup month of the stored time -> ym, cnt."""
    return (trips.groupBy(F.date_format("pickup_ts", "yyyy-MM").alias("ym"))
            .agg(F.count("*").alias("cnt")))


MONTHLY_TRIPS_SQL = """
SELECT strftime(pickup_ts, '%Y-%m') AS ym, count(*) AS cnt FROM taxi_trips GROUP BY 1
"""


def distance_fare_trend(trips: DataFrame) -> DataFrame:
    """The fare-against-distance trend over valid trips as numbers.

    -> n, correlation, slope, intercept (least squares fare = intercept + slope * distance)
    """
    t = _valid_trip(trips)
    stats = t.agg(F.count("*").alias("n"),
                  F.corr("trip_distance", "fare_amount").alias("_corr"),
                  F.regr_slope("fare_amount", "trip_distance").alias("_slope"),
                  F.regr_intercept("fare_amount", "trip_distance").alias("_icpt"),
                  F.var_pop("trip_distance").alias("_vx"), F.var_pop("fare_amount").alias("_vy"))
    enough = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return stats.select(
        "n",
        F.when(enough & (F.col("_vy") > 0), F.col("_corr")).alias("correlation"),
        F.when(enough, F.col("_slope")).alias("slope"),
        F.when(enough, F.col("_icpt")).alias("intercept"))


DISTANCE_FARE_TREND_SQL = """
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0 AND var_pop(fare_amount) > 0
       THEN corr(fare_amount, trip_distance) END AS correlation,
  CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0
       THEN regr_slope(fare_amount, trip_distance) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(trip_distance) > 0
       THEN regr_intercept(fare_amount, trip_distance) END AS intercept
FROM taxi_trips WHERE trip_distance > 0 AND fare_amount > 0
"""


def preview_raw_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` landed order rows, all columns, unconverted."""
    return orders.limit(n)
