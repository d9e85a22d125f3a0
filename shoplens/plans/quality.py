"""Landing checks: counting and holding back rows that fail basic rules.

Checks, per table:
    repeated_row   rows minus distinct ids (all five shop tables)
    bad_date       date text that is not a valid yyyy-MM-dd date
    unknown_value  an enum outside its known values; NULL counts
    orphan_ref     a non-NULL reference with no parent row

Orphan checks aggregate the child ids per reference value before joining the parent
keys, so an account that owns a third of all events is one row per task by the time the
join shuffles. Once a reference is checked, ids are counted without it, so only the first
join is large. The quarantine needs a verdict per row, so it joins row by row and keeps
hot accounts apart (``join_hot_keys_apart``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.functions import parse_date
from shoplens.operators.dedupe import distinct_rows, placed
from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart

STATUSES = ["completed", "cancelled", "returned"]
CHANNELS = ["web", "mobile", "app"]
EVENT_TYPES = ["view", "add_to_cart", "purchase", "abandon"]
GENDERS = ["M", "F"]

# Per landing table: its id, its date column, its unknown-value rule and its references
# as (column, parent table, parent key).
RULES = {
    "shop_users": ("user_id", "registration_date", [("gender", GENDERS)], []),
    "shop_products": ("product_id", None, [], []),
    "shop_orders": ("order_id", "order_date", [("status", STATUSES), ("channel", CHANNELS)],
                    [("user_id", "shop_users", "user_id")]),
    "shop_order_lines": ("item_id", None, [],
                         [("order_id", "shop_orders", "order_id"),
                          ("product_id", "shop_products", "product_id")]),
    "shop_events": ("session_id", "session_date",
                    [("event_type", EVENT_TYPES), ("channel", CHANNELS)],
                    [("user_id", "shop_users", "user_id"),
                     ("product_id", "shop_products", "product_id")]),
}
CHECK_ORDER = ["repeated_row", "bad_date", "unknown_value", "orphan_ref"]


def _bad_date(col: str) -> Column:
    return parse_date(col).isNull()


def _unknown(rules: list[tuple[str, list[str]]]) -> Column:
    flags = [F.col(c).isNull() | ~F.col(c).isin(values) for c, values in rules]
    return reduce(lambda a, b: a | b, flags)


def _parent_keys(tables: dict[str, DataFrame], parent: str, key: str, alias: str) -> DataFrame:
    return (distinct_rows(tables[parent].where(F.col(key).isNotNull()), F.col(key).alias(alias))
            .withColumn(f"_has_{alias}", F.lit(True)))


def _checks_for(name: str) -> list[str]:
    _, date_col, unknown, refs = RULES[name]
    checks = ["repeated_row"]
    if date_col:
        checks.append("bad_date")
    if unknown:
        checks.append("unknown_value")
    if refs:
        checks.append("orphan_ref")
    return checks


def validate_landing(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing rows per table and check, zero counts included.

    -> table_name, check_name, failing_rows
    """
    out = None
    for name, (key, date_col, unknown, refs) in RULES.items():
        df = tables[name]
        ref_cols = [r[0] for r in refs]
        flag_cols = []
        if date_col:
            flag_cols.append(_bad_date(date_col).alias("_bad_date"))
        if unknown:
            flag_cols.append(_unknown(unknown).alias("_unknown"))
        ids = distinct_rows(df, key, *ref_cols, *flag_cols)
        flags = [c for c in ids.columns if c.startswith("_")]
        # Ids grouped by their references and flags: hot references become one row per task.
        grouped = ids.groupBy(*ref_cols, *flags).agg(F.count("*").alias("_ids"))
        orphan = F.lit(False)
        for i, (ref, parent, pkey) in enumerate(refs, start=1):
            orphan = orphan | (F.col(ref).isNotNull() & F.col(f"_has_{ref}").isNull())
            grouped = (placed(grouped, ref)
                       .join(_parent_keys(tables, parent, pkey, ref), ref, "left")
                       .groupBy(*ref_cols[i:], *flags, orphan.alias("_orphan"))
                       .agg(F.sum("_ids").alias("_ids")))
            orphan = F.col("_orphan")
        counted = grouped.agg(
            F.sum("_ids").alias("_distinct"),
            F.sum(F.when(F.col("_bad_date"), F.col("_ids")) if date_col else F.lit(0))
            .alias("bad_date"),
            F.sum(F.when(F.col("_unknown"), F.col("_ids")) if unknown else F.lit(0))
            .alias("unknown_value"),
            F.sum(F.when(orphan, F.col("_ids"))).alias("orphan_ref"))
        rows = df.agg(F.count("*").alias("_rows"))
        checks = _checks_for(name)
        wide = counted.select(
            (rows.scalar() - F.coalesce("_distinct", F.lit(0))).alias("repeated_row"),
            "bad_date", "unknown_value", "orphan_ref")
        stack = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in checks)
        part = wide.selectExpr(f"'{name}' AS table_name",
                               f"stack({len(checks)}, {stack}) AS (check_name, failing_rows)")
        out = part if out is None else out.unionByName(part)
    return out


def _validate_sql() -> str:
    date_ok = ("regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
               "try_strptime({c}, '%Y-%m-%d') IS NOT NULL")
    parts = []
    for name, (key, date_col, unknown, refs) in RULES.items():
        parts.append(f"SELECT '{name}', 'repeated_row', "
                     f"(SELECT count(*) FROM {name}) - (SELECT count(DISTINCT {key}) FROM {name})")
        if date_col:
            ok = date_ok.format(c=date_col)
            parts.append(f"SELECT '{name}', 'bad_date', (SELECT count(DISTINCT {key}) FROM {name}"
                         f" WHERE NOT coalesce({ok}, false))")
        if unknown:
            cond = " OR ".join(
                f"{c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})"
                for c, vals in unknown)
            parts.append(f"SELECT '{name}', 'unknown_value', "
                         f"(SELECT count(DISTINCT {key}) FROM {name} WHERE {cond})")
        if refs:
            cond = " OR ".join(
                f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
                for c, p, pk in refs)
            parts.append(f"SELECT '{name}', 'orphan_ref', "
                         f"(SELECT count(DISTINCT {key}) FROM {name} WHERE {cond})")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS check_name, col2::BIGINT AS failing_rows " \
           f"FROM ({body}) t(col0, col1, col2)"


VALIDATE_LANDING_SQL = _validate_sql()

QUARANTINED = ["shop_orders", "shop_order_lines", "shop_events"]
CLEAN_NAMES = {"shop_orders": "clean_orders", "shop_order_lines": "clean_order_lines",
               "shop_events": "clean_events"}


def verdicts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Each distinct row of ``name`` with ``reason``: the first failing check, or NULL.

    Checks run in the order bad_date, unknown_value, orphan_ref.
    """
    key, date_col, unknown, refs = RULES[name]
    rows = distinct_rows(tables[name])
    for ref, parent, pkey in refs:
        parents = _parent_keys(tables, parent, pkey, ref)
        rows = (join_hot_keys_apart(rows, parents, ref, find_hot_keys(tables[name], ref), "left")
                if parent == "shop_users" else rows.join(parents, ref, "left"))
    orphan = reduce(lambda a, b: a | b,
                    [F.col(r).isNotNull() & F.col(f"_has_{r}").isNull() for r, _, _ in refs],
                    F.lit(False))
    reason = F.when(_bad_date(date_col) if date_col else F.lit(False), "bad_date")
    if unknown:
        reason = reason.when(_unknown(unknown), "unknown_value")
    reason = reason.when(orphan, "orphan_ref")
    landed = tables[name].columns
    return rows.select(*landed, reason.alias("reason"))


def quarantine_invalid_rows(tables: dict[str, DataFrame], target_dir: str,
                            fmt: str = "parquet") -> DataFrame:
    """Write clean tables and a quarantine of invalid ids; return the quarantine.

    Each distinct row is judged once and its verdict is written to a staging table, from
    which the clean table (valid ids with their landed values) and the quarantine rows
    (table_name, row_id, reason) are cut. Clean plus quarantined ids equal the distinct
    ids of each table.
    """
    quarantine_path = f"{target_dir}/quarantine"
    first = True
    for name in QUARANTINED:
        key = RULES[name][0]
        staged_path = f"{target_dir}/_verdicts/{name}"
        verdicts(tables, name).write.mode("overwrite").format(fmt).save(staged_path)
        staged = tables[name].sparkSession.read.format(fmt).load(staged_path)
        (staged.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").format(fmt).save(f"{target_dir}/{CLEAN_NAMES[name]}"))
        (staged.where(F.col("reason").isNotNull())
         .select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reason")
         .write.mode("overwrite" if first else "append").format(fmt).save(quarantine_path))
        first = False
    return tables[QUARANTINED[0]].sparkSession.read.format(fmt).load(quarantine_path)


QUARANTINE_INVALID_ROWS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT DISTINCT * FROM shop_order_lines),
e AS (SELECT DISTINCT * FROM shop_events),
ov AS (SELECT 'shop_orders' AS table_name, order_id AS row_id, CASE
    WHEN NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN status IS NULL OR status NOT IN ('completed', 'cancelled', 'returned')
      OR channel IS NULL OR channel NOT IN ('web', 'mobile', 'app') THEN 'unknown_value'
    WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users
         WHERE user_id IS NOT NULL) THEN 'orphan_ref' END AS reason FROM o),
lv AS (SELECT 'shop_order_lines', item_id, CASE
    WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders
          WHERE order_id IS NOT NULL))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products
          WHERE product_id IS NOT NULL)) THEN 'orphan_ref' END FROM l),
ev AS (SELECT 'shop_events', session_id, CASE
    WHEN NOT coalesce(regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(session_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
    WHEN event_type IS NULL OR event_type NOT IN ('view', 'add_to_cart', 'purchase', 'abandon')
      OR channel IS NULL OR channel NOT IN ('web', 'mobile', 'app') THEN 'unknown_value'
    WHEN (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users
          WHERE user_id IS NOT NULL))
      OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products
          WHERE product_id IS NOT NULL)) THEN 'orphan_ref' END FROM e)
SELECT * FROM (SELECT * FROM ov UNION ALL SELECT * FROM lv UNION ALL SELECT * FROM ev)
WHERE reason IS NOT NULL
"""
