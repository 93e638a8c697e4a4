"""Continuous ingest of raw event messages.

The stream is source -> stateless parse -> append sink; each micro-batch is
parsed by executors with built-in expressions (no Python worker), and every
task writes the rows it parsed: no shuffle, but for an optional round-robin
spread of large files before parsing.  Exactly-once
output on restart comes from the checkpoint (source offsets) together with the
file sink's commit log: a restarted query neither loses nor repeats rows.

* :func:`start_event_ingest` appends parsed rows to a declared fact table and
  never creates it or changes its schema.
* :func:`start_reject_sink` writes messages that fail to parse, with the
  reason, from its own query and checkpoint, so a bad message never stops
  the main stream.
* :func:`start_deduplicated_ingest` additionally drops broker redeliveries:
  seen message IDs are kept in the state store, sharded by message_id across
  the shuffle partitions, and survive restarts with the checkpoint.
* :func:`message_stream` reads message files; :func:`kafka_message_stream`
  reads a Kafka topic into the same (message_id, publish_ts, payload) shape.
* :func:`start_daily_activity_upsert` and :func:`start_product_popularity_upsert`
  keep aggregate tables current: a streaming aggregation emits the changed
  groups with their full totals each micro-batch, which are stored as a change
  set of their own.  Replaying a batch after a failure replaces its set, and no
  earlier set is touched.  :func:`shoplens.sources.layout.latest_rows` reads the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from shoplens.functions import parsing
from shoplens.functions.columns import ADD_TO_CART, PURCHASE, VIEW, is_type, revenue_sum
from shoplens.sources.layout import require_table, store_changes
from shoplens.sources.schemas import EVENT_MESSAGES, FACT_EVENTS, REJECTED_MESSAGES

_GLOB_CHARS = set("*?[]{}")


def exact_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source needs a folder or a glob; a single Parquet file
    is named through a one-character class on its last letter.
    """
    head, name = posixpath.split(path.rstrip("/"))
    if not name or _GLOB_CHARS & set(name):
        return path
    return posixpath.join(head, f"{name[:-1]}[{name[-1]}]")


def message_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages as a stream from a folder (or a single file) of Parquet message files.

    Files are taken oldest first, so messages arrive roughly in publish order;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(EVENT_MESSAGES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_pattern(source))


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Raw messages as a stream from a Kafka topic, in the same shape as the file source.

    The record key is the message ID, the broker timestamp the publish time
    and the value the payload bytes.  Needs Spark's Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("key").cast("string").alias("message_id"),
                                F.col("timestamp").alias("publish_ts"),
                                F.col("value").alias("payload"))


def spread(messages: DataFrame, partitions: int | None) -> DataFrame:
    """Spread messages round-robin over ``partitions`` tasks before the CPU-heavy parse.

    A micro-batch made of a few large files would otherwise parse in as many
    tasks as it has files; the shuffle moves only the raw payloads.
    """
    return messages.repartition(partitions) if partitions else messages


def _write(df: DataFrame, checkpoint: str, trigger: dict | None):
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"}))


def start_event_ingest(messages: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None,
                       parse_partitions: int | None = None) -> StreamingQuery:
    """Parse a message stream and append the rows that parse to fact table ``table``.

    Late events are kept whatever their age: there is no watermark.
    """
    spark = messages.sparkSession
    require_table(spark, table, FACT_EVENTS)
    events = parsing.parse_events(spread(messages, parse_partitions))
    return (_write(events, checkpoint, trigger).partitionBy("event_date")
            .queryName(f"ingest_{table}").toTable(table))


def start_reject_sink(messages: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None,
                      parse_partitions: int | None = None) -> StreamingQuery:
    """Write messages that fail to parse, with their reason, to ``table``."""
    spark = messages.sparkSession
    require_table(spark, table, REJECTED_MESSAGES)
    rejects = parsing.quarantine_messages(spread(messages, parse_partitions))
    return _write(rejects, checkpoint, trigger).queryName(f"rejects_{table}").toTable(table)


# The deduplicated fact table keeps the broker's message_id in front of the event columns.
DEDUPLICATED_EVENTS = StructType([StructField("message_id", StringType(), True)]
                                 + list(FACT_EVENTS.fields))


def unique_messages(messages: DataFrame) -> DataFrame:
    """One copy of each message_id, remembered across micro-batches and restarts.

    Every message ID ever seen stays in the state store, on disk, so a late
    message is kept however old it is.
    """
    return messages.dropDuplicates(["message_id"])


def start_deduplicated_ingest(messages: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Like :func:`start_event_ingest`, keeping one row per message_id across restarts.

    Redeliveries repeat the whole message, so the first copy seen is kept and
    later copies, in this or any later micro-batch, are dropped before parsing.
    """
    spark = messages.sparkSession
    require_table(spark, table, DEDUPLICATED_EVENTS)
    unique = unique_messages(messages)
    events = parsing.parsed_events(parsing.parse_messages(unique), keep_message_id=True)
    return (_write(events, checkpoint, trigger).partitionBy("event_date")
            .queryName(f"ingest_dedup_{table}").toTable(table))


# Live per-product totals kept by the popularity stream.
LIVE_POPULARITY = StructType([StructField("product_id", StringType(), True),
                              StructField("views", LongType(), True),
                              StructField("purchases", LongType(), True),
                              StructField("revenue", DecimalType(38, 9), True)])


def _live_events(messages: DataFrame) -> DataFrame:
    return parsing.parsed_events(parsing.parse_messages(unique_messages(messages)))


def start_daily_activity_upsert(messages: DataFrame, target: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep a per (user_id, event_date) activity table current from the message stream.

    Each message_id counts once.  The table belongs to its checkpoint: a new
    checkpoint needs a new ``target``.
    """
    totals = (_live_events(messages).groupBy("user_id", "event_date")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(is_type(VIEW)).alias("views"),
                   F.count_if(is_type(ADD_TO_CART)).alias("adds"),
                   F.count_if(is_type(PURCHASE)).alias("purchases"),
                   revenue_sum().alias("revenue")))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(lambda batch, number: store_changes(batch, target, number)).start())


def start_product_popularity_upsert(messages: DataFrame, target: str, checkpoint: str,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Keep live per-product views, purchases and revenue current from the message stream.

    The table belongs to its checkpoint: a new checkpoint needs a new ``target``.
    """
    totals = (_live_events(messages).groupBy("product_id")
              .agg(F.count_if(is_type(VIEW)).alias("views"),
                   F.count_if(is_type(PURCHASE)).alias("purchases"),
                   revenue_sum().alias("revenue")))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(lambda batch, number: store_changes(batch, target, number)).start())
