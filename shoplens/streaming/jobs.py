"""Streaming refresh, live aggregates and the streaming cart-bot watch.

All jobs take the landing folder, an output folder and a checkpoint folder, and run
with ``trigger(availableNow=True)`` by default: they process what has landed and stop,
which suits scheduled runs; pass ``trigger={"processingTime": "1 minute"}`` to run
continuously. State lives in the configured state store (RocksDB is recommended for
the id state of large tables, see ``shoplens.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import parse_date, year_month
from shoplens.operators.dedupe import distinct_rows
from shoplens.plans.bots import activity_of, flag_cart_bots
from shoplens.plans.pipeline import LAYERS, to_silver
from shoplens.sources.landing import LANDING

_AVAILABLE_NOW = {"availableNow": True}


def landing_files(landing_dir: str, name: str) -> str:
    """Path pattern of a table's landing data: the first load and later arrivals.

    Each may be one Parquet file or a folder of part files.
    """
    return f"{landing_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"


def landing_stream(spark: SparkSession, landing_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landing table ``name`` with its declared schema.

    A table lands as ``<name>.parquet`` and later arrivals as ``<name>-<batch>.parquet``.
    Files are taken oldest first.
    """
    reader = spark.readStream.schema(LANDING[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_files(landing_dir, name))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _overwrite_each_batch(path: str, fmt: str = "parquet"):
    """foreachBatch sink that publishes a complete result table, replacing the previous one.

    Replaying a batch after a restart rewrites the same table, so the sink is idempotent.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)
    return publish


def dedupe_events(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None,
                  wait: bool = True) -> StreamingQuery:
    """Write each session_id once, the first time it lands, to ``output_dir`` (Parquet)."""
    events = landing_stream(spark, landing_dir, "shop_events", max_files_per_trigger)
    query = (events.dropDuplicates(["session_id"]).writeStream
             .format("parquet").option("path", output_dir)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(**(trigger or _AVAILABLE_NOW)).start())
    return _run(query, wait)


INCREMENTAL_TABLES = ["shop_orders", "shop_order_lines", "shop_events"]


def incremental_refresh(spark: SparkSession, landing_dir: str, silver_dir: str,
                        checkpoint_dir: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        wait: bool = True) -> list[StreamingQuery]:
    """Keep silver orders, order_lines and events current as landing files arrive.

    Per table: de-duplicate on the id in state, type the row as the full refresh does,
    and append to the silver table with exactly-once file commits.
    """
    queries = []
    for name in INCREMENTAL_TABLES:
        key = LANDING[name].key
        silver_name = LAYERS[name][1]
        stream = landing_stream(spark, landing_dir, name, max_files_per_trigger)
        typed = to_silver(name, stream.dropDuplicates([key]))
        query = (typed.writeStream.format("parquet")
                 .option("path", f"{silver_dir}/{silver_name}")
                 .option("checkpointLocation", f"{checkpoint_dir}/{silver_name}")
                 .outputMode("append").trigger(**(trigger or _AVAILABLE_NOW))
                 .queryName(f"incremental_{silver_name}_{id(typed)}").start())
        queries.append(query)
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries


def refresh_report(spark: SparkSession, landing_dir: str, silver_dir: str) -> DataFrame:
    """Rows per incrementally refreshed silver table beside distinct landing ids.

    -> table_name, rows, distinct_ids
    """
    out = None
    for name in INCREMENTAL_TABLES:
        key = LANDING[name].key
        silver_name = LAYERS[name][1]
        rows = spark.read.parquet(f"{silver_dir}/{silver_name}").agg(F.count("*").alias("r"))
        landed = spark.read.schema(LANDING[name].schema).parquet(landing_files(landing_dir, name))
        ids = distinct_rows(landed, key).agg(F.count("*").alias("d"))
        part = rows.select(F.lit(silver_name).alias("table_name"), F.col("r").alias("rows"),
                           ids.scalar().alias("distinct_ids"))
        out = part if out is None else out.unionByName(part)
    return out


def monthly_sales_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Publish monthly completed orders and sales after every batch of landed orders.

    -> table at ``output_dir``: ym, order_count, total_sales
    """
    orders = landing_stream(spark, landing_dir, "shop_orders", max_files_per_trigger)
    completed = (orders.where(F.col("status") == "completed")
                 .select("order_id", year_month("order_date").alias("ym"), "total_amount")
                 .dropDuplicates(["order_id"]))
    monthly = completed.groupBy("ym").agg(F.count("*").alias("order_count"),
                                          F.sum("total_amount").alias("total_sales"))
    query = (monthly.writeStream.outputMode("complete")
             .foreachBatch(_overwrite_each_batch(output_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or _AVAILABLE_NOW)).start())
    return _run(query, wait)


def daily_event_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                              checkpoint: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None,
                              wait: bool = True) -> StreamingQuery:
    """Live counts of distinct events per day, channel and event type.

    Late events update their own day. -> event_date, channel, event_type, events
    """
    events = landing_stream(spark, landing_dir, "shop_events", max_files_per_trigger)
    valid = (events.select("session_id", parse_date("session_date").alias("event_date"),
                           "channel", "event_type")
             .where(F.col("event_date").isNotNull()).dropDuplicates(["session_id"]))
    counts = valid.groupBy("event_date", "channel", "event_type").agg(
        F.count("*").alias("events"))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(_overwrite_each_batch(output_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or _AVAILABLE_NOW)).start())
    return _run(query, wait)


def cart_bot_watch_stream(spark: SparkSession, landing_dir: str, output_dir: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          wait: bool = True) -> StreamingQuery:
    """Keep each member's activity up to date as events land, for ``watched_cart_bots``.

    The state holds the counts of every member, but a batch passes on only the members who had new
    events in it. Their new counts are written under ``output_dir/batch=<n>``; a batch that is run
    again after a failure replaces its own folder.
    """
    events = landing_stream(spark, landing_dir, "shop_events", max_files_per_trigger)
    distinct = (events.select("session_id", "user_id", "event_type")
                .where(F.col("user_id").isNotNull()).dropDuplicates(["session_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    query = (activity_of(distinct).writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(**(trigger or _AVAILABLE_NOW)).start())
    return _run(query, wait)


def watched_cart_bots(spark: SparkSession, output_dir: str, factor: float = 3,
                      min_pct: float = 80) -> DataFrame:
    """The members that the batch detector would flag now, from what the watch has written.

    Counts only grow, so a member's latest ones are the largest.
    -> user_id, total_sessions, cart_adds, purchases, abandons, views, hoarding_pct
    """
    changes = spark.read.parquet(output_dir)
    counts = [c for c in changes.columns if c not in ("user_id", "batch")]
    latest = changes.groupBy("user_id").agg(*[F.max(c).alias(c) for c in counts])
    return flag_cart_bots(latest, factor, min_pct)


# Reference SQL (DuckDB over the landing tables) for the final state of each job.
STREAM_MONTHLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, total_amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m') END AS ym
  FROM shop_orders WHERE status = 'completed')
SELECT ym, count(*) AS order_count, sum(total_amount)::BIGINT AS total_sales
FROM o GROUP BY ym
"""

STREAM_DAILY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT session_id, channel, event_type,
    CASE WHEN regexp_full_match(session_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(session_date, '%Y-%m-%d')::DATE END AS event_date
  FROM shop_events)
SELECT event_date, channel, event_type, count(*) AS events FROM e
WHERE event_date IS NOT NULL GROUP BY event_date, channel, event_type
"""

STREAM_CART_BOT_WATCH_SQL = """
WITH e AS (SELECT DISTINCT session_id, user_id, event_type FROM shop_events
           WHERE user_id IS NOT NULL),
a AS (SELECT user_id, count(*) AS total_sessions,
        count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        count(*) FILTER (WHERE event_type = 'abandon') AS abandons,
        count(*) FILTER (WHERE event_type = 'view') AS views FROM e GROUP BY user_id),
m AS (SELECT median(total_sessions) AS med FROM a)
SELECT user_id, total_sessions, cart_adds, purchases, abandons, views,
  ((2000 * (cart_adds + abandons) + total_sessions) // (2 * total_sessions))::DOUBLE / 10
    AS hoarding_pct
FROM a, m
WHERE total_sessions >= 3 * med AND (cart_adds + abandons) * 100 >= 80 * total_sessions
"""

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

INCREMENTAL_REFRESH_SQL = """
SELECT 'orders' AS table_name, count(DISTINCT order_id) AS rows,
       count(DISTINCT order_id) AS distinct_ids FROM shop_orders
UNION ALL
SELECT 'order_lines', count(DISTINCT item_id), count(DISTINCT item_id) FROM shop_order_lines
UNION ALL
SELECT 'events', count(DISTINCT session_id), count(DISTINCT session_id) FROM shop_events
"""
