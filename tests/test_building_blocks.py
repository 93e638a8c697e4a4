"""Distributed numbering, dense ID maps and key upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import dimensions, ranking
from shoplens.sources.layout import latest_rows, merge_into


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, numPartitions=13).select(
        (F.col("id") * 7919 % 5003).alias("v"), F.col("id").cast("string").alias("k"))
    ranked = ranking.global_rank(df, [F.col("v").desc(), F.col("k").asc()], "r").collect()
    by_rank = sorted(ranked, key=lambda r: r.r)
    assert [r.r for r in by_rank] == list(range(1, 5001))
    assert [(r.v, r.k) for r in by_rank] == sorted(((r.v, r.k) for r in ranked),
                                                   key=lambda t: (-t[0], t[1]))
    unordered = ranking.global_rank(df, None, "r").collect()
    assert sorted(r.r for r in unordered) == list(range(1, 5001))


def test_merge_replaces_inserts_and_keeps(spark, scratch_dir):
    schema = "product_id string, price int"
    target = f"{scratch_dir}/current"
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    first = spark.createDataFrame([("p1", 1), ("p2", 2)], schema)
    merge_into(spark, first, target, "product_id", struct)
    second = spark.createDataFrame([("p2", 20), ("p3", 30)], schema)
    merge_into(spark, second, target, "product_id", struct)
    got = sorted(tuple(r) for r in latest_rows(spark, target, ["product_id"], struct).collect())
    assert got == [("p1", 1), ("p2", 20), ("p3", 30)]


def test_merge_keeps_newer_rows_and_survives_a_failed_write(spark, scratch_dir):
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL("user_id string, city string, version int")
    target = f"{scratch_dir}/current"

    def merge(rows):
        merge_into(spark, spark.createDataFrame(rows, struct), target, "user_id", struct, "version")

    def stored():
        return sorted(tuple(r) for r in latest_rows(spark, target, ["user_id"], struct).collect())

    merge([("u1", "a", 2), ("u2", "b", 1)])
    merge([("u1", "old", 1), ("u3", "c", 1)])
    assert stored() == [("u1", "a", 2), ("u2", "b", 1), ("u3", "c", 1)]
    failing = spark.createDataFrame([("u2", "x", 5)], struct).selectExpr(
        "user_id", "if(version = 5, raise_error('made to fail'), city) AS city", "version")
    with pytest.raises(Exception, match="made to fail"):
        merge_into(spark, failing, target, "user_id", struct, "version")
    assert stored() == [("u1", "a", 2), ("u2", "b", 1), ("u3", "c", 1)]


def test_current_versions_pick_newest(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # Made-up catalog versions: a NULL update time counts as oldest.
    rows = [("p1", "a", None), ("p1", "b", t), ("p1", "c", t - dt.timedelta(days=1)),
            ("p2", "x", None), ("p2", "y", None)]
    df = spark.createDataFrame(rows, "product_id string, name string, updated_at timestamp")
    got = {r.product_id: r.name
           for r in dimensions.current_versions(df, "product_id", "updated_at").collect()}
    assert got == {"p1": "b", "p2": "y"}
