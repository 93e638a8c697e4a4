"""Stored layouts: date folders, the NULL partition, and expiry on a later refresh."""

from __future__ import annotations

import os

from shoplens.plans import jobs
from tests.conftest import data_root


def test_fact_layout_has_date_folders_and_null_partition(spark, scratch_dir):
    root = data_root("sf0.01")
    target = f"{scratch_dir}/fact_events"
    stored = jobs.publish_fact_events_job(spark, root, target=target)
    folders = [f for f in os.listdir(target) if f.startswith("event_date=")]
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders
    source = spark.read.parquet(f"{root}/fact_events.parquet")
    assert len(folders) == source.select("event_date").distinct().count()
    assert stored.count() == source.count()
    # Within a date folder the rows of each file are sorted by user, then product.
    one = spark.read.parquet(os.path.join(target, "event_date=2025-11-09"))
    for path in {r[0] for r in one.selectExpr("input_file_name()").collect()}:
        rows = [(r.user_id is not None, r.user_id or "", r.product_id is not None, r.product_id or "")
                for r in spark.read.parquet(path).select("user_id", "product_id").collect()]
        assert rows == sorted(rows)


def test_later_refresh_drops_expired_dates(spark, scratch_dir):
    root = data_root("sf0.01")
    target = f"{scratch_dir}/daily"
    jobs.user_daily_activity_job(spark, root, as_of="2025-11-20", target=target)
    assert os.path.isdir(os.path.join(target, "event_date=2025-10-21"))
    later = jobs.user_daily_activity_job(spark, root, as_of="2025-11-30", target=target)
    assert not os.path.isdir(os.path.join(target, "event_date=2025-10-21"))
    assert later.where("event_date < DATE'2025-10-31'").count() == 0
