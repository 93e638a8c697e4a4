"""Streaming ingest: same rows as the batch parser, exactly once across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions import parsing
from shoplens.operators import features
from shoplens.plans import streams
from shoplens.sources import layout, schemas
from shoplens.streaming import ingest
from tests.conftest import data_root

DRAIN = {"availableNow": True}


def _messages(spark, scale="sf0.01"):
    return spark.read.schema(schemas.EVENT_MESSAGES).parquet(
        f"{data_root(scale)}/event_messages.parquet")


def _split_source(spark, folder, parts=4):
    """Write the stored messages as several files in publish order (one stream batch each)."""
    messages = _messages(spark)
    ranked = messages.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("publish_ts", "message_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _without_ids(df):
    cols = [c for c in parsing.FACT_COLUMNS if c != "event_id"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch_dir, scale):
    table = f"stream_test_events_{scale.replace('.', '_')}"
    rejects = f"stream_test_rejects_{scale.replace('.', '_')}"
    layout.declare_table(spark, table, schemas.FACT_EVENTS, f"{scratch_dir}/events", ["event_date"])
    layout.declare_table(spark, rejects, schemas.REJECTED_MESSAGES, f"{scratch_dir}/rejects", [])
    source = f"{data_root(scale)}/event_messages.parquet"
    for _ in range(2):
        stream = ingest.message_stream(spark, source)
        ingest.start_event_ingest(stream, table, f"{scratch_dir}/ck_events", DRAIN).awaitTermination()
        ingest.start_reject_sink(stream, rejects, f"{scratch_dir}/ck_rejects", DRAIN).awaitTermination()
    got = spark.table(table)
    batch = parsing.parse_events(_messages(spark, scale))
    assert got.count() == batch.count()
    assert _without_ids(got) == _without_ids(batch)
    assert got.count() + spark.table(rejects).count() == _messages(spark, scale).count()


def test_ingest_refuses_undeclared_table(spark, scratch_dir):
    stream = ingest.message_stream(spark, f"{data_root('sf0.001')}/event_messages.parquet")
    try:
        ingest.start_event_ingest(stream, "no_such_table", f"{scratch_dir}/ck", DRAIN)
    except ValueError:
        return
    raise AssertionError("ingest created a missing table")


def test_dedup_ingest_and_live_aggregates_across_batches_and_restart(spark, scratch_dir):
    paths = _split_source(spark, f"{scratch_dir}/source")
    source = f"{scratch_dir}/source/part*"
    table = "dedup_test_events"
    layout.declare_table(spark, table, ingest.DEDUPLICATED_EVENTS, f"{scratch_dir}/dedup",
                         ["event_date"])
    daily, popular = f"{scratch_dir}/daily", f"{scratch_dir}/popular"
    # Two runs: the first sees every file, the second restarts from the checkpoints.
    for _ in range(2):
        stream = ingest.message_stream(spark, source, max_files_per_trigger=1)
        ingest.start_deduplicated_ingest(stream, table, f"{scratch_dir}/ck_dedup",
                                         DRAIN).awaitTermination()
        ingest.start_daily_activity_upsert(stream, daily, f"{scratch_dir}/ck_daily",
                                           DRAIN).awaitTermination()
        ingest.start_product_popularity_upsert(stream, popular, f"{scratch_dir}/ck_pop",
                                               DRAIN).awaitTermination()
    assert len(paths) == 4
    unique = _messages(spark).dropDuplicates(["message_id"])
    batch = parsing.parsed_events(parsing.parse_messages(unique), keep_message_id=True)
    got = spark.table(table)
    assert got.count() == batch.count()
    assert got.select("message_id").distinct().count() == got.count()
    want_daily = features.daily_activity(batch.drop("message_id"))
    got_daily = layout.latest_rows(spark, daily, ["user_id", "event_date"], schemas.USER_DAILY_ACTIVITY)
    assert sorted(map(tuple, got_daily.collect()), key=str) == \
        sorted(map(tuple, want_daily.collect()), key=str)
    want_pop = features.product_event_totals(batch.drop("message_id"))
    got_pop = layout.latest_rows(spark, popular, ["product_id"], ingest.LIVE_POPULARITY)
    assert sorted(map(tuple, got_pop.collect()), key=str) == \
        sorted(map(tuple, want_pop.collect()), key=str)


def test_jobs_go_on_from_their_checkpoint(spark, scratch_dir):
    messages = _messages(spark, "sf0.001")
    source, target = f"{scratch_dir}/event_messages.parquet", f"{scratch_dir}/out"

    def run():
        events = streams.ingest_events_job(spark, scratch_dir, target=f"{target}/events").count()
        live = streams.stream_product_popularity_job(spark, scratch_dir, target=f"{target}/live")
        return events, live.agg({"views": "sum"}).first()[0]

    def expected(rows):
        unique = parsing.parse_events(rows.dropDuplicates(["message_id"]))
        return parsing.parse_events(rows).count(), unique.where("event_type = 'view'").count()

    first = messages.where("publish_ts < '2025-11-01'")
    first.coalesce(1).write.parquet(source)
    assert run() == run() == expected(first)
    messages.where("publish_ts >= '2025-11-01' or publish_ts is null").coalesce(1).write.mode("append").parquet(source)
    assert run() == expected(messages)
