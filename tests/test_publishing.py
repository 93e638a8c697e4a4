"""Stored models, whole replacement of stored results, and what is served from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplens.operators import serving, tuning
from shoplens.plans import model_jobs
from tests.conftest import AS_OF, data_root
from tests.sql_check import duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_api_answers_come_from_the_stored_refresh(spark, root, scratch_dir):
    stored = {"target_root": f"{scratch_dir}/refresh", "target": f"{scratch_dir}/answers"}
    answers = model_jobs.refresh_and_publish_job(spark, root, as_of=AS_OF, **stored)
    fixed = answers.where("endpoint != 'recommend'")
    assert rows_of_spark(fixed) == rows_of_sql(duck(root), serving.API_FIXED_ANSWERS_SQL)
    served = model_jobs.recommend_blended_stored_job(spark, root, target_root=stored["target_root"])
    want = served.select("user_id", "rank", "product_id", "blended_score", "source")
    assert rows_of_spark(answers.where("endpoint = 'recommend'").drop("endpoint")) == rows_of_spark(want)
    # Without the events nothing changes, since no answer reads them.
    for name in ("dim_products", "dim_users"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{scratch_dir}/no_events/{name}.parquet")
    again = model_jobs.publish_api_answers_job(spark, f"{scratch_dir}/no_events", **stored)
    assert rows_of_spark(again) == rows_of_spark(answers)


def test_tuning_keeps_the_test_rows_out(spark, scratch_dir):
    """Made-up tastes: users of either group like one half of the products."""
    rows = [(f"u{u}", f"p{p}", 1.0 + (u + p) % 2) for u in range(60) for p in range(u % 2, 40, 2) if (u * 7 + p * 3) % 5]
    ratings = spark.createDataFrame(rows, "user_id string, product_id string, rating double")
    candidates = [tuning.Settings(factors=4, iterations=3), tuning.Settings(factors=4, iterations=5, implicit=True)]
    got, settings = tuning.tune(ratings, candidates)
    got = sorted(got.collect())
    assert [r.candidate for r in got] == [1, 2] and [r.implicit for r in got] == [False, True]
    assert got[0].validation_rmse is not None and got[1].validation_rmse is None
    best = max(got, key=lambda r: (r.validation_recall, -r.candidate))
    assert [r.candidate for r in got if r.chosen] == [best.candidate] and settings == candidates[best.candidate - 1]
    assert all((r.test_recall is not None) == r.chosen for r in got)
    assert best.validation_recall > best.popular_recall
    # Other ratings of the test pairs change no validation figure and not the choice.
    from shoplens.operators.evaluation import split_number
    changed = ratings.withColumn("rating", F.when(split_number() == 0, 3.0).otherwise(F.col("rating")))
    other = sorted(tuning.tune(changed, candidates)[0].collect())
    assert [r[:9] for r in other] == [pytest.approx(r[:9]) for r in got]
