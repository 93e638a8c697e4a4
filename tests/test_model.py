"""Recommender properties: factors, exact scoring, stored models, embeddings, evaluation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.operators import evaluation, features
from shoplens.plans import model_jobs
from tests.conftest import AS_OF, data_root
from tests.sql_check import assert_same, duck


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, root):
    return model_jobs.current_model(spark, root, as_of=AS_OF)


def test_holdout_split_matches_sql(spark, root):
    assert_same(model_jobs.holdout_split_job(spark, root, as_of=AS_OF), duck(root), evaluation.HOLDOUT_SPLIT_SQL)


def test_evaluation_fixed_parts_match_sql(spark, root):
    con = duck(root)
    rmse = model_jobs.evaluate_rmse_job(spark, root, as_of=AS_OF).first()
    want = con.execute(evaluation.EVALUATE_RMSE_FIXED_SQL).fetchall()[0]
    assert (rmse.scored, rmse.unscored) == (want[0], want[1])
    assert rmse.baseline_rmse == pytest.approx(want[2], abs=1e-9)
    assert math.isfinite(rmse.rmse)
    ranking = model_jobs.evaluate_ranking_job(spark, root, as_of=AS_OF).first()
    want = con.execute(evaluation.EVALUATE_RANKING_FIXED_SQL).fetchall()[0]
    assert (ranking.k, ranking.users) == (want[0], want[1])
    assert ranking.popular_precision_at_k == pytest.approx(want[2], abs=1e-9)
    assert ranking.popular_recall_at_k == pytest.approx(want[3], abs=1e-9)
    assert 0 <= ranking.precision_at_k <= 1 and 0 <= ranking.recall_at_k <= 1


def test_trained_recommendations_branches(spark, root):
    recs = model_jobs.recommend_trained_job(spark, root, as_of=AS_OF)
    ratings = features.interaction_ratings(
        spark.read.parquet(f"{root}/fact_events.parquet"), AS_OF)
    rated = {r[0] for r in ratings.select("user_id").distinct().collect()}
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, set()).add(r.source)
    assert all(s == ({"mf"} if u in rated else {"popular"}) for u, s in by_user.items())
    blended = model_jobs.recommend_blended_trained_job(spark, root, as_of=AS_OF).collect()
    assert {r.user_id for r in blended} == set(by_user)
    for r in blended:
        if r.source == "mf":
            assert r.blended_score == pytest.approx(0.7 * r.predicted_rating + 0.3 * r.pop_score)
