"""Batch jobs over the stored shop tables.

Every job takes the Spark session and the folder holding the source tables
(``<root>/<name>.parquet``), runs one operator chain and returns the result
DataFrame.  Jobs whose output is a stored table write it first (under
``target``, by default a ``shoplens/<name>`` folder of the session's
warehouse) and return the stored rows.

``as_of`` is the snapshot day the nightly jobs report on; a scheduler passes
its own run date.  The default is today in UTC.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import as_date, window_cutoff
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
from shoplens.session import ensure_checkpoint_dir, warehouse_dir
from shoplens.sources import layout, schemas
from shoplens.sources.tables import append_table, read_stored, read_table, replace_dates, replace_table


def stored_path(spark: SparkSession, name: str, root: str) -> str:
    """Default location of a table the jobs store, apart for each ``root`` it is built from."""
    own = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return posixpath.join(warehouse_dir(spark), "shoplens", own, name)


def register_views(spark: SparkSession, root: str, as_of=None) -> list[str]:
    """Name the stored tables and the rating view as temporary views for SQL users.

    The rating view ``v_interactions_for_ml`` is evaluated when read, like the
    other views; nothing is stored.
    """
    names = list(schemas.TABLE_SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    features.interaction_ratings(read_table(spark, root, "fact_events"), as_of) \
        .createOrReplaceTempView("v_interactions_for_ml")
    return names + ["v_interactions_for_ml"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_events")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_products")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_users")


def _popularity(spark: SparkSession, root: str, as_of) -> DataFrame:
    return features.product_popularity(_events(spark, root), _products(spark, root), as_of)


# -- rolling feature tables ---------------------------------------------------

def user_daily_activity_job(spark: SparkSession, root: str, as_of=None,
                            target: str | None = None) -> DataFrame:
    """Rebuild the 30-day daily activity table, partitioned by event_date."""
    target = target or stored_path(spark, "user_daily_activity", root)
    replace_table(features.user_daily_activity(_events(spark, root), as_of), target,
                  partition_by=["event_date"], sort_by=["user_id"])
    return read_stored(spark, target, schemas.USER_DAILY_ACTIVITY)


def user_product_interactions_job(spark: SparkSession, root: str, as_of=None,
                                  target: str | None = None) -> DataFrame:
    """Rebuild the 30-day user-product interaction table, stamped with partition_date."""
    target = target or stored_path(spark, "user_product_interactions", root)
    replace_table(features.user_product_interactions(_events(spark, root), as_of), target,
                  partition_by=["partition_date"], sort_by=["user_id", "product_id"])
    return read_stored(spark, target, schemas.USER_PRODUCT_INTERACTIONS)


def product_popularity_job(spark: SparkSession, root: str, as_of=None,
                           target: str | None = None) -> DataFrame:
    """Rebuild the 30-day product popularity table, stamped with partition_date."""
    target = target or stored_path(spark, "product_popularity", root)
    replace_table(_popularity(spark, root, as_of), target,
                  partition_by=["partition_date"], sort_by=["product_id", "category"])
    return read_stored(spark, target, schemas.PRODUCT_POPULARITY)


def co_visitation_job(spark: SparkSession, root: str, as_of=None,
                      target: str | None = None) -> DataFrame:
    """Rebuild the co-visitation edge table."""
    target = target or stored_path(spark, "co_visitation", root)
    replace_table(covisit.co_visitation(_events(spark, root), as_of), target,
                  sort_by=["product_a", "product_b"])
    return read_stored(spark, target, schemas.CO_VISITATION)


def interaction_ratings_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The per-event implicit rating view that trains the recommender."""
    return features.interaction_ratings(_events(spark, root), as_of)


def purchase_ratings_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchase-only rating view."""
    return features.purchase_ratings(_events(spark, root), as_of)


def user_features_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-user ranking features."""
    return features.user_features(_events(spark, root), _users(spark, root), as_of)


def product_features_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-product ranking features."""
    return features.product_features(_events(spark, root), _products(spark, root), as_of)


def product_reach_approx_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated distinct users per product over 30 days."""
    return features.product_reach_approx(_events(spark, root), as_of)


def daily_active_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per event date."""
    return features.daily_active_users_approx(_events(spark, root))


def session_funnel_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily session conversion from view to cart add to purchase."""
    return funnels.session_funnel(_events(spark, root), as_of)


def user_category_affinity_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each user's 30-day views and purchases per category, with the category's share."""
    return funnels.user_category_affinity(_events(spark, root), _products(spark, root), as_of)


def repeat_purchase_rate_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per product, the share of 30-day buyers who bought it more than once."""
    return funnels.repeat_purchase_rate(_events(spark, root), as_of)


def repeat_purchase_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the share of buyers who bought it again within 30 days, all history."""
    return funnels.repeat_purchase_gap(_events(spark, root))


# -- popularity lists -----------------------------------------------------------

def top_popular_products_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ten most popular products of the last 30 days."""
    return ranking.top_popular_products(_popularity(spark, root, as_of))


def trending_products_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ten most popular products of the last 7 days."""
    return ranking.trending_products(_events(spark, root), _products(spark, root), as_of)


def top_per_category_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The ten most popular products of every category."""
    return ranking.top_per_category(_popularity(spark, root, as_of))


def top_per_category_trending_job(spark: SparkSession, root: str,
                                  as_of=None) -> DataFrame:
    """The ten most popular products of every category over the last 7 days."""
    return ranking.top_per_category_trending(_events(spark, root), _products(spark, root), as_of)


def category_prior_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Category views relative to the most viewed category."""
    return ranking.category_prior(_popularity(spark, root, as_of))


def top_products_per_user_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each user's ten most interacted-with products."""
    interactions = features.user_product_interactions(_events(spark, root), as_of)
    return ranking.top_products_per_user(interactions)


# -- reports ------------------------------------------------------------------------

def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard totals by date, category and traffic source, with all subtotals."""
    return reports.sales_cube(_events(spark, root), _products(spark, root))


def retention_cohorts_job(spark: SparkSession, root: str, as_of=None, weeks: int = 9) -> DataFrame:
    """Weekly retention over the ``weeks`` weeks that end with the week of ``as_of``."""
    last = as_date(as_of) + dt.timedelta(days=6 - as_date(as_of).weekday())
    return reports.retention_cohorts(_events(spark, root), last - dt.timedelta(days=7 * weeks - 1), last)


def order_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase events against completed orders."""
    return reports.order_funnel(_events(spark, root), read_table(spark, root, "fact_orders"))


def abandoned_carts_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Products of the last 30 days that are still in a cart at the end of ``as_of``."""
    return reports.abandoned_carts(_events(spark, root), _users(spark, root), _products(spark, root), _end_of_day(as_of),
                                   window_cutoff(as_of))


def customer_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spending scores of every customer."""
    return reports.customer_value(read_table(spark, root, "fact_orders"))


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs that share orders, with confidence and lift."""
    return baskets.bought_together(read_table(spark, root, "fact_order_items"))


def assign_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """All events, with sessions derived from pauses where they came without one."""
    return sessions.assign_sessions(_events(spark, root))


def popularity_history_job(spark: SparkSession, root: str, as_of=None, days: int = 31,
                           target: str | None = None) -> DataFrame:
    """Store one popularity snapshot for each of the ``days`` days up to ``as_of`` and return them.

    The table has a partition per snapshot date.  Only those of the dates asked for are replaced.
    """
    target = target or stored_path(spark, "popularity_history", root)
    last = as_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    replace_dates(features.popularity_history(_events(spark, root), _products(spark, root), first, last), target,
                  "partition_date", first, last)
    return (read_stored(spark, target, schemas.POPULARITY_HISTORY)
            .where(F.col("partition_date").between(F.lit(first), F.lit(last))))


def referrer_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day, credited to the referrer that last brought the buyer."""
    return attribution.referrer_attribution(_events(spark, root))


# -- similar items ------------------------------------------------------------------

def similar_items_by_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products with the most similar catalog text for every product."""
    return catalog_text.similar_items_by_text(_products(spark, root))


def similar_items_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top ten co-visited products for every product."""
    return covisit.similar_items(covisit.co_visitation(_events(spark, root), as_of))


def similar_items_with_fallback_job(spark: SparkSession, root: str,
                                    as_of=None) -> DataFrame:
    """Similar items for every catalog product, popular products where none co-occur."""
    events = _events(spark, root)
    products = _products(spark, root)
    return covisit.similar_items_with_fallback(
        covisit.co_visitation(events, as_of), products,
        features.product_popularity(events, products, as_of))


# -- recommendations from rating means --------------------------------------------------

def recommend_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top ten products for every user: rating-mean scores, popularity for the rest."""
    events = _events(spark, root)
    ratings = features.interaction_ratings(events, as_of)
    top = serving.rated_mean_candidates(ratings, ranking.DEFAULT_TOP_K)
    return serving.recommend(_users(spark, root), top,
                             features.product_popularity(events, _products(spark, root), as_of))


def recommend_blended_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Blended top ten for every user from rating-mean candidates and popularity."""
    events = _events(spark, root)
    ratings = features.interaction_ratings(events, as_of)
    pool = serving.rated_mean_candidates(ratings, serving.CANDIDATE_FACTOR * ranking.DEFAULT_TOP_K)
    return serving.recommend_blended(
        _users(spark, root), pool,
        features.product_popularity(events, _products(spark, root), as_of))


# -- data quality ----------------------------------------------------------------------

def _end_of_day(as_of) -> dt.datetime:
    """Midnight UTC after ``as_of``, the check time of the quality jobs."""
    return dt.datetime.combine(as_date(as_of) + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def dq_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per event date."""
    return quality.dq_daily_counts(_events(spark, root))


def dq_null_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """NULL share of each event key column."""
    return quality.dq_null_rates(_events(spark, root))


def dq_event_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each exact event type."""
    return quality.dq_event_mix(_events(spark, root))


def dq_recency_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Newest event time, lag, future and NULL-time events, seen from the end of ``as_of``."""
    return quality.dq_recency(_events(spark, root), _end_of_day(as_of))


def dq_results_job(spark: SparkSession, root: str, as_of=None,
                   target: str | None = None) -> DataFrame:
    """Append this run's quality results to the stored quality log and return them.

    The log is partitioned by run_date (``as_of``) and only ever appended to, so earlier
    runs stay untouched.  The rows are checkpointed before the append, so the
    returned rows are exactly the appended ones.
    """
    ensure_checkpoint_dir(spark)
    target = target or stored_path(spark, "dq_results", root)
    results = quality.dq_results(_events(spark, root), as_date(as_of), _end_of_day(as_of)).checkpoint()
    append_table(results, target, partition_by=["run_date"])
    return results


def dim_key_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys found on more than one row."""
    return quality.dim_key_duplicates(_products(spark, root), _users(spark, root))


def orders_items_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored order totals against the sum of their lines."""
    return quality.orders_items_check(read_table(spark, root, "fact_orders"),
                                      read_table(spark, root, "fact_order_items"))


# -- table layout and dimension upkeep ----------------------------------------------------

# The laid-out tables hold exactly the source rows, so they are stated by the source itself.
PUBLISH_FACT_EVENTS_SQL = "SELECT * FROM fact_events"
WRITE_FACT_ORDERS_SQL = "SELECT * FROM fact_orders"


def publish_fact_events_job(spark: SparkSession, root: str,
                            target: str | None = None) -> DataFrame:
    """Lay out the event facts partitioned by event_date, sorted by user and product."""
    target = target or stored_path(spark, "fact_events", root)
    layout.write_clustered(_events(spark, root), target, "event_date", ["user_id", "product_id"])
    return read_stored(spark, target, schemas.FACT_EVENTS)


def write_fact_orders_job(spark: SparkSession, root: str,
                          target: str | None = None) -> DataFrame:
    """Lay out the order facts partitioned by order_date, sorted by user."""
    target = target or stored_path(spark, "fact_orders", root)
    layout.write_clustered(read_table(spark, root, "fact_orders"), target, "order_date",
                           ["user_id"])
    return read_stored(spark, target, schemas.FACT_ORDERS)


def dedupe_events_job(spark: SparkSession, root: str) -> DataFrame:
    """One event row per event_id."""
    return dimensions.dedupe_events(_events(spark, root))


def upsert_products_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all catalog versions into the current product table, newest update winning."""
    target = target or stored_path(spark, "dim_products_current", root)
    updates = dimensions.current_versions(_products(spark, root), "product_id", "updated_at")
    layout.merge_into(spark, updates, target, "product_id", schemas.DIM_PRODUCTS, "updated_at")
    return layout.latest_rows(spark, target, ["product_id"], schemas.DIM_PRODUCTS)


def upsert_users_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge repeated user registrations into one current row per user."""
    target = target or stored_path(spark, "dim_users_current", root)
    updates = dimensions.current_versions(_users(spark, root), "user_id", "created_at")
    layout.merge_into(spark, updates, target, "user_id", schemas.DIM_USERS, "created_at")
    return layout.latest_rows(spark, target, ["user_id"], schemas.DIM_USERS)


def backfill_products_job(spark: SparkSession, root: str,
                          target: str | None = None) -> DataFrame:
    """Write the catalog extended with stub rows for products only events name."""
    target = target or stored_path(spark, "dim_products_backfilled", root)
    replace_table(dimensions.backfill_products(_events(spark, root), _products(spark, root)),
                  target, sort_by=["product_id"])
    return read_stored(spark, target, schemas.DIM_PRODUCTS)


def backfill_users_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the user table extended with stub rows for users only events name."""
    target = target or stored_path(spark, "dim_users_backfilled", root)
    replace_table(dimensions.backfill_users(_events(spark, root), _users(spark, root)),
                  target, sort_by=["user_id"])
    return read_stored(spark, target, schemas.DIM_USERS)
