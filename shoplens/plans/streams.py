"""Streaming jobs over the stored message table.

Without a ``target`` folder each job starts over in a new one.  With one, a later
run goes on from its checkpoint (``checkpoint``, by default inside ``target``):
it adds the messages that came since and repeats none.  Files are taken by their
modification time, so tables hold messages in publish order only as far as the
files do.

Each job declares its output tables, runs its streaming queries over every
message available now (``availableNow``: the same plan a continuous
deployment runs, drained to the end of the input) and returns the final
table.  A deployment runs the same ``start_*`` functions with a processing
time trigger instead.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions import parsing
from shoplens.plans.jobs import stored_path
from shoplens.sources import layout, schemas
from shoplens.sources.tables import read_table, table_path
from shoplens.streaming import ingest

DRAIN = {"availableNow": True}


def _folders(spark: SparkSession, root: str, name: str, target: str | None,
             checkpoint: str | None) -> tuple[str, str, str]:
    """The folders of a streaming job's tables and checkpoints, and a suffix for its table names."""
    if target is None:
        target = stored_path(spark, posixpath.join("streams", f"{name}_{uuid.uuid4().hex[:12]}"), root)
    suffix = hashlib.sha256(target.encode()).hexdigest()[:12]
    return target, checkpoint or posixpath.join(target, "_checkpoints"), suffix


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def parse_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch parse of every stored message."""
    messages = read_table(spark, root, "event_messages")
    return parsing.parse_events(ingest.spread(messages, _parallelism(spark)))


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.message_stream(spark, table_path(root, "event_messages"))


def ingest_events_job(spark: SparkSession, root: str, target: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream every message into a fact table, rejects into their own table."""
    folder, checkpoint, suffix = _folders(spark, root, "ingest_events", target, checkpoint)
    events, rejects = f"fact_events_{suffix}", f"rejected_messages_{suffix}"
    layout.declare_table(spark, events, schemas.FACT_EVENTS, f"{folder}/fact_events",
                         ["event_date"])
    layout.declare_table(spark, rejects, schemas.REJECTED_MESSAGES, f"{folder}/rejects", [])
    messages = _messages(spark, root)
    n = _parallelism(spark)
    queries = [ingest.start_event_ingest(messages, events, f"{checkpoint}/events", DRAIN,
                                         parse_partitions=n),
               ingest.start_reject_sink(messages, rejects, f"{checkpoint}/rejects", DRAIN,
                                        parse_partitions=n)]
    for q in queries:
        q.awaitTermination()
    return spark.table(events).select(*schemas.FACT_EVENTS.fieldNames())


def quarantine_messages_job(spark: SparkSession, root: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream every message; return the rejects table its own query wrote."""
    folder, checkpoint, suffix = _folders(spark, root, "quarantine", target, checkpoint)
    rejects = f"rejected_messages_{suffix}"
    layout.declare_table(spark, rejects, schemas.REJECTED_MESSAGES, f"{folder}/rejects", [])
    ingest.start_reject_sink(_messages(spark, root), rejects, f"{checkpoint}/rejects",
                             DRAIN, parse_partitions=_parallelism(spark)).awaitTermination()
    return spark.table(rejects).select(*schemas.REJECTED_MESSAGES.fieldNames())


def ingest_events_dedup_job(spark: SparkSession, root: str, target: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream every message, one fact row per message_id."""
    folder, checkpoint, suffix = _folders(spark, root, "ingest_dedup", target, checkpoint)
    events = f"fact_events_dedup_{suffix}"
    layout.declare_table(spark, events, ingest.DEDUPLICATED_EVENTS, f"{folder}/fact_events",
                         ["event_date"])
    ingest.start_deduplicated_ingest(_messages(spark, root), events, f"{checkpoint}/events",
                                     DRAIN).awaitTermination()
    return spark.table(events).select(*ingest.DEDUPLICATED_EVENTS.fieldNames())


def stream_user_daily_activity_job(spark: SparkSession, root: str, target: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Keep the live daily activity table from the stream; return the final table."""
    folder, checkpoint, _ = _folders(spark, root, "live_daily_activity", target, checkpoint)
    table = f"{folder}/user_daily_activity"
    ingest.start_daily_activity_upsert(_messages(spark, root), table, f"{checkpoint}/daily_activity",
                                       DRAIN).awaitTermination()
    return layout.latest_rows(spark, table, ["user_id", "event_date"], schemas.USER_DAILY_ACTIVITY)


def stream_product_popularity_job(spark: SparkSession, root: str, target: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Keep live product popularity from the stream; return the final table."""
    folder, checkpoint, _ = _folders(spark, root, "live_popularity", target, checkpoint)
    table = f"{folder}/product_popularity"
    ingest.start_product_popularity_upsert(_messages(spark, root), table,
                                           f"{checkpoint}/popularity", DRAIN).awaitTermination()
    return layout.latest_rows(spark, table, ["product_id"], ingest.LIVE_POPULARITY)
