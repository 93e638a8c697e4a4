"""Plan shape and conservation laws of the feature jobs."""

from __future__ import annotations

import pytest

from shoplens.operators import covisit, features, ranking, reports
from shoplens.sources.tables import read_table
from tests.conftest import data_root

AS_OF = "2025-11-30"


@pytest.fixture(scope="module")
def tables(spark):
    root = data_root("sf0.01")
    return read_table(spark, root, "fact_events"), read_table(spark, root, "dim_products")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda e, p: features.user_daily_activity(e, AS_OF),
    lambda e, p: features.user_product_interactions(e, AS_OF),
    lambda e, p: features.product_popularity(e, p, AS_OF),
    lambda e, p: features.user_features(
        e, read_table(e.sparkSession, data_root("sf0.01"), "dim_users"), AS_OF),
    lambda e, p: covisit.co_visitation(e, AS_OF),
    lambda e, p: ranking.top_popular_products(features.product_popularity(e, p, AS_OF)),
])
def test_window_filter_reaches_scan_and_no_python(tables, build):
    events, products = tables
    plan = _plan(build(events, products))
    assert "GreaterThanOrEqual(event_date,2025-10-31)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(tables):
    events, _ = tables
    plan = _plan(features.user_daily_activity(events, AS_OF))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "attributes" not in read_schema and "session_id" not in read_schema


def test_counts_sum_to_window_rows(tables):
    events, _ = tables
    window = features.window_events(events, AS_OF).count()
    daily = features.user_daily_activity(events, AS_OF).agg({"events": "sum"}).first()[0]
    inter = features.user_product_interactions(events, AS_OF).agg({"interactions": "sum"}).first()[0]
    assert daily == inter == window


def _shuffles(df) -> list[str]:
    """The shuffles of a plan, without those that are used again."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = _plan(df.select("*")).splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return [line for line in lines if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]


def test_co_visitation_shuffles_events_once_per_step(tables):
    events, _ = tables
    # One for each of the two steps and one for the sums; few events are broadcast to the joins.
    assert len(_shuffles(covisit.co_visitation(events, AS_OF))) == 3


def test_sales_cube_never_shuffles_users_of_every_split(tables):
    shuffles = _shuffles(reports.sales_cube(*tables))
    assert shuffles and not [line for line in shuffles if "by_date" in line and "user_id" in line]
