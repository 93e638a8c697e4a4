"""Jobs whose result is not a single SQL statement: estimates, refreshes, logs, versions."""

from __future__ import annotations

import pytest

from shoplens.operators import features
from shoplens.plans import jobs, model_jobs
from tests.conftest import AS_OF, data_root
from tests.sql_check import assert_same, duck, rows_of_spark


def _within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_distinct_counts(spark, scale):
    root = data_root(scale)
    con = duck(root)
    exact = dict(con.execute(features.DAILY_ACTIVE_USERS_EXACT_SQL).fetchall())
    got = {r.event_date: r.active_users for r in jobs.daily_active_users_approx_job(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[d], exact[d]) for d in exact)
    exact = dict(con.execute(features.PRODUCT_REACH_EXACT_SQL).fetchall())
    got = {r.product_id: r.reach for r in jobs.product_reach_approx_job(spark, root, as_of=AS_OF).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[p], exact[p]) for p in exact)


def test_incremental_refresh_equals_full_rebuild(spark, scratch_dir):
    root = data_root("sf0.01")
    for day in ("2025-11-28", AS_OF):
        got = model_jobs.refresh_daily_activity_incremental_job(
            spark, root, as_of=day, days_back=2, target=f"{scratch_dir}/daily")
    assert_same(got, duck(root), features.USER_DAILY_ACTIVITY_SQL)
    assert got.where("event_date < DATE'2025-10-31'").count() == 0


def test_incremental_refresh_takes_late_events_and_missed_days(spark, scratch_dir):
    root = data_root("sf0.001")
    events = spark.read.parquet(f"{root}/fact_events.parquet")
    late = "event_date > '2025-11-26' OR (event_date = '2025-11-12' AND hash(event_id) % 2 = 0)"
    events.where(f"NOT coalesce({late}, false)").write.parquet(f"{scratch_dir}/early/fact_events.parquet")
    for folder, day in ((f"{scratch_dir}/early", "2025-11-26"), (root, AS_OF)):
        got = model_jobs.refresh_daily_activity_incremental_job(spark, folder, as_of=day, target=f"{scratch_dir}/daily")
    assert_same(got, duck(root), features.USER_DAILY_ACTIVITY_SQL)


def test_quality_log_appends(spark, scratch_dir):
    root = data_root("sf0.001")
    first = jobs.dq_results_job(spark, root, as_of=AS_OF, target=f"{scratch_dir}/log").count()
    jobs.dq_results_job(spark, root, as_of="2025-12-01", target=f"{scratch_dir}/log")
    log = spark.read.parquet(f"{scratch_dir}/log")
    by_run = {str(r.run_date): r["count"] for r in log.groupBy("run_date").count().collect()}
    assert by_run == {"2025-11-30": first, "2025-12-01": first}


def test_nightly_refresh_writes_every_table(spark, scratch_dir):
    stored = model_jobs.refresh_features_job(spark, data_root("sf0.001"), as_of=AS_OF, target_root=scratch_dir).collect()
    summary, paths = ({r.table_name: r[column] for r in stored} for column in ("rows", "path"))
    assert set(summary) == {"user_daily_activity", "user_product_interactions",
                            "product_popularity", "co_visitation", "interaction_ratings",
                            "mf_recommender"}
    assert summary["user_daily_activity"] > 0 and summary["mf_recommender"] > 0
    for name in ("user_daily_activity", "co_visitation", "interaction_ratings"):
        assert spark.read.parquet(paths[name]).count() == summary[name]
    # Serving from the stored tables gives what a fresh computation gives.
    root = data_root("sf0.001")
    for stored, fresh in [
            (model_jobs.similar_items_stored_job, jobs.similar_items_job),
            (model_jobs.recommend_blended_stored_job, model_jobs.recommend_blended_trained_job)]:
        got = rows_of_spark(stored(spark, root, target_root=scratch_dir))
        assert got and got == rows_of_spark(fresh(spark, root, as_of=AS_OF))


def test_views_answer_sql(spark):
    root = data_root("sf0.001")
    names = jobs.register_views(spark, root, as_of=AS_OF)
    assert "v_interactions_for_ml" in names
    got = spark.sql("SELECT count(*) FROM v_interactions_for_ml").first()[0]
    assert got == jobs.interaction_ratings_job(spark, root, as_of=AS_OF).count()


def test_conform_casts_to_declared_schema(spark):
    from shoplens.sources.tables import conform

    # A made-up order line with loosely typed values.
    df = spark.createDataFrame([("1.5", "o1", 2, "p1", "BRL")],
                               "unit_price string, order_id string, quantity int, "
                               "product_id string, currency string")
    out = conform(df, "fact_order_items")
    assert out.columns == ["order_id", "product_id", "quantity", "unit_price", "currency"]
    assert str(out.schema["unit_price"].dataType) == "DecimalType(38,9)"


def test_category_term_in_blend(spark):
    from shoplens.operators import ranking, serving

    root = data_root("sf0.01")
    events = spark.read.parquet(f"{root}/fact_events.parquet")
    products = spark.read.parquet(f"{root}/dim_products.parquet")
    users = spark.read.parquet(f"{root}/dim_users.parquet")
    pop = features.product_popularity(events, products, "2025-11-30")
    pool = serving.rated_mean_candidates(features.interaction_ratings(events, "2025-11-30"), 30)
    base = serving.recommend_blended(users, pool, pop)
    zero = serving.recommend_blended(users, pool, pop, category_weight=0.0)
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, zero.collect()), key=repr)
    boosted = serving.recommend_blended(users, pool, pop, category_weight=0.5)
    priors = {r.category: r.prior for r in ranking.category_prior(pop).collect()}
    category = {r.product_id: r.category for r in pop.collect()}
    for r in boosted.where("source = 'mf'").limit(200).collect():
        want = 0.7 * r.predicted_rating + 0.3 * r.pop_score + 0.5 * (priors.get(category.get(r.product_id)) or 0.0)
        assert r.blended_score == pytest.approx(want)


def test_command_line_runs_a_job(spark, scratch_dir, capsys):
    from shoplens.__main__ import available_jobs, main

    names = available_jobs()
    assert {"user_daily_activity", "ingest_events", "train_mf", "recommend"} <= set(names)
    main(["top_popular_products", "--root", data_root("sf0.001"), "--as-of", AS_OF,
          "--output", f"{scratch_dir}/top"])
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 10
