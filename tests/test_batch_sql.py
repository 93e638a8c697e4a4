"""Each batch query against the SQL that states its result, on two table scales."""

from __future__ import annotations

import inspect
from functools import partial

import pytest

from shoplens.operators import (
    attribution,
    baskets,
    catalog_text,
    covisit,
    dimensions,
    features,
    funnels,
    quality,
    ranking,
    reports,
    serving,
    sessions,
)
from shoplens.plans import jobs
from tests.conftest import AS_OF, data_root
from tests.sql_check import assert_same, duck

CASES = {
    "user_daily_activity": (jobs.user_daily_activity_job, features.USER_DAILY_ACTIVITY_SQL),
    "user_product_interactions": (jobs.user_product_interactions_job,
                                  features.USER_PRODUCT_INTERACTIONS_SQL),
    "product_popularity": (jobs.product_popularity_job, features.PRODUCT_POPULARITY_SQL),
    "interaction_ratings": (jobs.interaction_ratings_job, features.INTERACTION_RATINGS_SQL),
    "purchase_ratings": (jobs.purchase_ratings_job, features.PURCHASE_RATINGS_SQL),
    "user_features": (jobs.user_features_job, features.USER_FEATURES_SQL),
    "product_features": (jobs.product_features_job, features.PRODUCT_FEATURES_SQL),
    "top_popular_products": (jobs.top_popular_products_job, ranking.TOP_POPULAR_PRODUCTS_SQL),
    "trending_products": (jobs.trending_products_job, ranking.TRENDING_PRODUCTS_SQL),
    "top_per_category": (jobs.top_per_category_job, ranking.TOP_PER_CATEGORY_SQL),
    "category_prior": (jobs.category_prior_job, ranking.CATEGORY_PRIOR_SQL),
    "top_per_category_trending": (jobs.top_per_category_trending_job,
                                  ranking.TOP_PER_CATEGORY_TRENDING_SQL),
    "top_products_per_user": (jobs.top_products_per_user_job, ranking.TOP_PRODUCTS_PER_USER_SQL),
    "co_visitation": (jobs.co_visitation_job, covisit.CO_VISITATION_SQL),
    "similar_items": (jobs.similar_items_job, covisit.SIMILAR_ITEMS_SQL),
    "similar_items_with_fallback": (jobs.similar_items_with_fallback_job,
                                    covisit.SIMILAR_ITEMS_WITH_FALLBACK_SQL),
    "recommend": (jobs.recommend_job, serving.RECOMMEND_SQL),
    "recommend_blended": (jobs.recommend_blended_job, serving.RECOMMEND_BLENDED_SQL),
    "dq_daily_counts": (jobs.dq_daily_counts_job, quality.DQ_DAILY_COUNTS_SQL),
    "dq_null_rates": (jobs.dq_null_rates_job, quality.DQ_NULL_RATES_SQL),
    "dq_event_mix": (jobs.dq_event_mix_job, quality.DQ_EVENT_MIX_SQL),
    "dq_recency": (jobs.dq_recency_job, quality.DQ_RECENCY_SQL),
    "dim_key_duplicates": (jobs.dim_key_duplicates_job, quality.DIM_KEY_DUPLICATES_SQL),
    "orders_items_check": (jobs.orders_items_check_job, quality.ORDERS_ITEMS_CHECK_SQL),
    "dedupe_events": (jobs.dedupe_events_job, dimensions.DEDUPE_EVENTS_SQL),
    "session_funnel": (jobs.session_funnel_job, funnels.SESSION_FUNNEL_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate_job, funnels.REPEAT_PURCHASE_RATE_SQL),
    "repeat_purchase_gap": (jobs.repeat_purchase_gap_job, funnels.REPEAT_PURCHASE_GAP_SQL),
    "assign_sessions": (jobs.assign_sessions_job, sessions.ASSIGN_SESSIONS_SQL),
    "bought_together": (jobs.bought_together_job, baskets.BOUGHT_TOGETHER_SQL),
    "sales_cube": (jobs.sales_cube_job, reports.SALES_CUBE_SQL),
    "retention_cohorts": (jobs.retention_cohorts_job, reports.RETENTION_COHORTS_SQL),
    "order_funnel": (jobs.order_funnel_job, reports.ORDER_FUNNEL_SQL),
    "abandoned_carts": (jobs.abandoned_carts_job, reports.ABANDONED_CARTS_SQL),
    "referrer_attribution": (jobs.referrer_attribution_job, attribution.REFERRER_ATTRIBUTION_SQL),
    "similar_items_by_text": (jobs.similar_items_by_text_job, catalog_text.SIMILAR_ITEMS_BY_TEXT_SQL),
    "customer_value": (jobs.customer_value_job, reports.CUSTOMER_VALUE_SQL),
    "user_category_affinity": (jobs.user_category_affinity_job,
                               funnels.USER_CATEGORY_AFFINITY_SQL),
}


def _dated(job):
    """The job for the last day of the tables, if it reports on a day."""
    return partial(job, as_of=AS_OF) if "as_of" in inspect.signature(job).parameters else job


def _stored(job, name):
    """Run a storing job against a fresh target folder."""
    import tempfile

    def run(spark, root):
        target = tempfile.mkdtemp(prefix=f"shoplens-{name}-")
        return _dated(job)(spark, root, target=target + "/t")
    return run


CASES.update({
    "dq_results": (_stored(jobs.dq_results_job, "dq"), quality.DQ_RESULTS_SQL),
    "publish_fact_events": (_stored(jobs.publish_fact_events_job, "fe"),
                            jobs.PUBLISH_FACT_EVENTS_SQL),
    "write_fact_orders": (_stored(jobs.write_fact_orders_job, "fo"), jobs.WRITE_FACT_ORDERS_SQL),
    "upsert_products": (_stored(jobs.upsert_products_job, "up"), dimensions.UPSERT_PRODUCTS_SQL),
    "upsert_users": (_stored(jobs.upsert_users_job, "uu"), dimensions.UPSERT_USERS_SQL),
    "popularity_history": (_stored(jobs.popularity_history_job, "ph"), features.POPULARITY_HISTORY_SQL),
    "backfill_products": (_stored(jobs.backfill_products_job, "bp"),
                          dimensions.BACKFILL_PRODUCTS_SQL),
    "backfill_users": (_stored(jobs.backfill_users_job, "bu"), dimensions.BACKFILL_USERS_SQL),
})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(_dated(job)(spark, root), duck(root), sql)
