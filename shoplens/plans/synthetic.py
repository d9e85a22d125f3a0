"""A seeded synthetic shop of any size, built in parallel from ``spark.range``.

Every attribute is a keyed hash draw of (seed, tag, row id), so the generated rows do
not depend on partitioning or on the number of executors. The generated tables keep the
shop's invariants: unique keys, references that resolve, an order's total equal to the
sum of its line subtotals, all lines of an order in the order's category, and events
whose category is their product's.

Mix: statuses completed / cancelled / returned at 4 : 1 : 1, three channels, 1-3 lines of
quantity 1-2 per order, and storefront events view / add_to_cart / purchase / abandon at
40 / 25 / 20 / 15 percent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplens.functions import uniform_draw
from shoplens.sources.tables import Lake

CHANNELS = ["web", "mobile", "app"]
STATUS_WEIGHTS = [("completed", 4), ("cancelled", 1), ("returned", 1)]
EVENT_WEIGHTS = [("view", 40), ("add_to_cart", 25), ("purchase", 20), ("abandon", 15)]
GENDERS = ["M", "F"]
FIRST_DAY, DAYS = "2024-01-01", 731
#: Members signed up in the two years before the shop's first day.
SIGNUP_DAYS = 730


@dataclass(frozen=True)
class TestShop:
    users: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    events: DataFrame


def _pick(values: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _weighted(weights: list[tuple[str, int]], u: Column) -> Column:
    total = sum(w for _, w in weights)
    expr, acc = None, 0
    for value, w in weights[:-1]:
        acc += w
        cond = u < F.lit(acc / total)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(weights[-1][0])


def _int_between(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")


def generate_catalog(spark: SparkSession, landed: DataFrame, n_products: int,
                     seed: int = 42) -> DataFrame:
    """A catalog of ``n_products`` in the categories and price ranges of a landed one.

    Ids run from 1 and take the categories in turn. Prices are whole hundreds; the cost is 50
    to 80 percent of the price. -> product_id, product_name, category, price, cost
    """
    ranges = landed.groupBy("category").agg(F.floor(F.min("price") / 100).alias("low"),
                                            F.ceil(F.max("price") / 100).alias("high"))
    categories = ranges.where(F.col("category").isNotNull()).orderBy("category").collect()
    kinds = spark.createDataFrame([(i, *row) for i, row in enumerate(categories)],
                                  "_kind long, category string, low long, high long")
    span = F.col("high") - F.col("low") + 1
    price = (F.col("low") + F.floor(uniform_draw(seed, "price", "product_id") * span)) * 100
    return (spark.range(1, n_products + 1).withColumnRenamed("id", "product_id")
            .withColumn("_kind", (F.col("product_id") - 1) % len(categories)).join(kinds, "_kind")
            .withColumn("price", price)
            .select("product_id", F.format_string("%s item %d", "category", "product_id")
                    .alias("product_name"), "category", "price",
                    F.floor(F.col("price") * (0.5 + 0.3 * uniform_draw(seed, "cost", "product_id")))
                    .alias("cost")))


def generate_test_shop(spark: SparkSession, products: DataFrame, prefectures: list[str],
                       n_users: int, n_orders: int, n_events: int, seed: int = 42) -> TestShop:
    """Members, orders with lines, and events over the given catalog.

    Sizes are row counts; ids start at 1. Products are drawn within the order's
    category, so the catalog is indexed per category (a dimension-sized window).
    """
    catalog = products.select("product_id", "category", "price")
    indexed = catalog.withColumn(
        "_slot", F.row_number().over(Window.partitionBy("category").orderBy("product_id")) - 1)
    sizes = indexed.groupBy("category").agg(F.count("*").alias("_size"))
    categories = (sizes.withColumn("_cat_slot", F.row_number().over(Window.orderBy("category"))
                                   - 1))
    n_categories = sizes.agg(F.count("*")).scalar()

    users = spark.range(1, n_users + 1).select(
        F.col("id").alias("user_id"),
        F.concat(F.lit("Member "), F.col("id").cast("string")).alias("name"),
        _int_between(uniform_draw(seed, "age", "id"), 18, 70).alias("age"),
        _pick(GENDERS, uniform_draw(seed, "gender", "id")).alias("gender"),
        _pick(prefectures, uniform_draw(seed, "prefecture", "id")).alias("prefecture"),
        F.date_format(F.date_sub(F.lit(FIRST_DAY).cast("date"),
                                 F.floor(uniform_draw(seed, "signup", "id") * SIGNUP_DAYS)
                                 .cast("int")), "yyyy-MM-dd").alias("registration_date"),
        F.concat(F.lit("member"), F.col("id").cast("string"), F.lit("@shop.example"))
        .alias("email"))

    heads = spark.range(1, n_orders + 1).select(
        F.col("id").alias("order_id"),
        (F.floor(uniform_draw(seed, "buyer", "id") * n_users) + 1).cast("long").alias("user_id"),
        F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"),
                                 F.floor(uniform_draw(seed, "order_day", "id") * DAYS)
                                 .cast("int")), "yyyy-MM-dd").alias("order_date"),
        _weighted(STATUS_WEIGHTS, uniform_draw(seed, "status", "id")).alias("status"),
        _pick(CHANNELS, uniform_draw(seed, "channel", "id")).alias("channel"),
        F.floor(uniform_draw(seed, "category", "id") * n_categories).cast("int")
        .alias("_cat_slot"),
        _int_between(uniform_draw(seed, "line_count", "id"), 1, 3).alias("_lines"))
    heads = heads.join(categories, "_cat_slot").drop("_cat_slot")

    lines = heads.select("order_id", "category", "_size",
                         F.explode(F.sequence(F.lit(1), F.col("_lines"))).alias("_line"))
    lines = lines.select(
        (F.col("order_id") * 4 + F.col("_line")).alias("item_id"), "order_id", "category",
        F.floor(uniform_draw(seed, "line_product", "order_id", "_line") * F.col("_size"))
        .cast("int").alias("_slot"),
        _int_between(uniform_draw(seed, "quantity", "order_id", "_line"), 1, 2)
        .alias("quantity"))
    lines = lines.join(indexed, ["category", "_slot"]).select(
        "item_id", "order_id", "product_id", "quantity",
        F.col("price").alias("unit_price"),
        (F.col("price") * F.col("quantity")).alias("subtotal"))
    totals = lines.groupBy("order_id").agg(F.sum("subtotal").alias("total_amount"))
    orders = heads.join(totals, "order_id").select(
        "order_id", "user_id", "order_date", "status", "total_amount", "channel", "category")

    everything = catalog.withColumn("_any", F.row_number().over(Window.orderBy("product_id"))
                                    - 1)
    n_products = catalog.agg(F.count("*")).scalar()
    events = spark.range(1, n_events + 1).select(
        F.col("id").alias("session_id"),
        (F.floor(uniform_draw(seed, "event_user", "id") * n_users) + 1).cast("long")
        .alias("user_id"),
        F.floor(uniform_draw(seed, "event_product", "id") * n_products).cast("int")
        .alias("_any"),
        _weighted(EVENT_WEIGHTS, uniform_draw(seed, "event_type", "id")).alias("event_type"),
        F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"),
                                 F.floor(uniform_draw(seed, "event_day", "id") * DAYS)
                                 .cast("int")), "yyyy-MM-dd").alias("session_date"),
        _pick(CHANNELS, uniform_draw(seed, "event_channel", "id")).alias("channel"))
    events = events.join(everything, "_any").select(
        "session_id", "user_id", "product_id", "category", "event_type", "session_date",
        "channel")
    return TestShop(users, products, orders, lines, events)


def write_shop(shop: TestShop, lake: Lake) -> TestShop:
    """Write the shop's tables beside its catalog, named as they land, and return scans of them."""
    users, orders, lines, events = (
        lake.overwrite(getattr(shop, name), f"shop_{name}")
        for name in ("users", "orders", "order_lines", "events"))
    return TestShop(users, shop.products, orders, lines, events)


def shop_summary(shop: TestShop) -> DataFrame:
    """Row counts and invariant violations of a generated shop.

    -> table_name, rows, violations (repeated keys, unresolved references, totals that
    differ from their lines, categories that differ from the product's)
    """
    def dup(df: DataFrame, key: str) -> Column:
        return df.groupBy(key).count().where(F.col("count") > 1).agg(F.count("*")).scalar()

    def orphans(child: DataFrame, ref: str, parent: DataFrame, key: str) -> Column:
        return (child.select(ref).join(parent.select(F.col(key).alias(ref)), ref, "left_anti")
                .agg(F.count("*")).scalar())

    totals = shop.order_lines.groupBy("order_id").agg(F.sum("subtotal").alias("_s"))
    bad_totals = (shop.orders.join(totals, "order_id", "left")
                  .where(~F.col("_s").eqNullSafe(F.col("total_amount")))
                  .agg(F.count("*")).scalar())
    bad_category = (shop.order_lines.join(shop.orders.select("order_id", "category"), "order_id")
                    .join(shop.products.select("product_id",
                                               F.col("category").alias("_pc")), "product_id")
                    .where(F.col("category") != F.col("_pc")).agg(F.count("*")).scalar())
    rows = [
        ("users", shop.users, dup(shop.users, "user_id")),
        ("products", shop.products, dup(shop.products, "product_id")),
        ("orders", shop.orders, dup(shop.orders, "order_id")
         + orphans(shop.orders, "user_id", shop.users, "user_id") + bad_totals),
        ("order_lines", shop.order_lines, dup(shop.order_lines, "item_id")
         + orphans(shop.order_lines, "order_id", shop.orders, "order_id") + bad_category),
        ("events", shop.events, dup(shop.events, "session_id")
         + orphans(shop.events, "user_id", shop.users, "user_id")),
    ]
    out = None
    for name, df, violations in rows:
        part = df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", violations.cast("long").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out
