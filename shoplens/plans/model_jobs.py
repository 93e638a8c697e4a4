"""Recommender jobs: training, stored models and versions, scoring, evaluation, refresh."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import as_date
from shoplens.operators import covisit, crawlers, evaluation, features, reranking, serving, tuning
from shoplens.operators import model as mf
from shoplens.operators.ranking import DEFAULT_TOP_K
from shoplens.plans.jobs import stored_path
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources import layout, schemas, versions
from shoplens.sources.tables import (
    overwrite_partitions,
    read_stored,
    read_table,
    replace_table,
)


# The settings that every served model is fitted with.
MODEL_SETTINGS = (mf.DEFAULT_RANK, mf.DEFAULT_REG, mf.DEFAULT_MAX_ITER, mf.DEFAULT_SEED, mf.DEFAULT_BLOCKS)


def _ratings(spark: SparkSession, root: str, as_of) -> DataFrame:
    return features.interaction_ratings(read_table(spark, root, "fact_events"), as_of)


def _fitted(ratings: DataFrame, path: str, digest: str | None = None) -> mf.MFModel:
    """Fit the recommender, make it the current model at ``path`` and return it as stored."""
    mf.fit(ratings).save(path, digest or mf.ratings_digest(ratings, *MODEL_SETTINGS))
    return mf.MFModel.load(ratings.sparkSession, path)


def current_model(spark: SparkSession, root: str, as_of=None, path: str | None = None) -> mf.MFModel:
    """The stored model, fitted anew only if the 30-day ratings for ``as_of`` or the settings changed."""
    path = path or stored_path(spark, "models/mf_recommender", root)
    ratings = _ratings(spark, root, as_of)
    digest = mf.ratings_digest(ratings, *MODEL_SETTINGS)
    stored = versions.versions(spark, path)
    if stored and stored[0].digest == digest:
        return mf.MFModel.load(spark, path)
    return _fitted(ratings, path, digest)


def train_mf_job(spark: SparkSession, root: str, as_of=None,
                 target: str | None = None, purchases_only: bool = False) -> DataFrame:
    """Fit on all 30-day ratings, store the model under one name (replacing the previous
    one) and return the stored model's factors as (kind, id, factors) rows.

    ``purchases_only`` trains on the purchase ratings alone instead.
    """
    if purchases_only:
        target = target or stored_path(spark, "models/mf_recommender_purchases", root)
        ratings = features.purchase_ratings(read_table(spark, root, "fact_events"), as_of)
    else:
        target = target or stored_path(spark, "models/mf_recommender", root)
        ratings = _ratings(spark, root, as_of)
    return mf.model_rows(_fitted(ratings, target))


def score_items_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Predicted rating of every trained product for every user of the user table."""
    return mf.score_items(current_model(spark, root, as_of), read_table(spark, root, "dim_users"))


def product_embeddings_job(spark: SparkSession, root: str, as_of=None,
                           target: str | None = None) -> DataFrame:
    """Replace the stored product embedding table with the model's product factors."""
    target = target or stored_path(spark, "product_embeddings", root)
    replace_table(mf.product_embeddings(current_model(spark, root, as_of)), target,
                  sort_by=["product_id"])
    return spark.read.parquet(target).select("product_id", "embedding", "updated_at")


def similar_items_by_embedding_job(spark: SparkSession, root: str,
                                   as_of=None) -> DataFrame:
    """Ten nearest products of every product by cosine similarity of its embedding."""
    return mf.similar_by_embedding(mf.product_embeddings(current_model(spark, root, as_of)))


def _popularity(spark, root, as_of):
    return features.product_popularity(read_table(spark, root, "fact_events"),
                                       read_table(spark, root, "dim_products"), as_of)


def recommend_trained_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Top ten model products for every user, the popular list for users without factors."""
    users = read_table(spark, root, "dim_users")
    top = mf.top_items(current_model(spark, root, as_of), users, DEFAULT_TOP_K)
    return serving.recommend(users, top, _popularity(spark, root, as_of))


def recommend_blended_trained_job(spark: SparkSession, root: str,
                                  as_of=None) -> DataFrame:
    """Blended top ten from the 30 best model candidates and normalized popularity."""
    users = read_table(spark, root, "dim_users")
    pool = mf.top_items(current_model(spark, root, as_of), users,
                        serving.CANDIDATE_FACTOR * DEFAULT_TOP_K)
    return serving.recommend_blended(users, pool, _popularity(spark, root, as_of))


def holdout_split_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every 30-day rating with its repeatable holdout flag."""
    return evaluation.holdout_split(_ratings(spark, root, as_of))


def _holdout_model(spark, root, as_of):
    split = evaluation.holdout_split(_ratings(spark, root, as_of))
    return split, mf.fit(split.where(~F.col("is_holdout")).drop("is_holdout"))


def evaluate_rmse_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Fit on the training side and report the held-out rating error."""
    split, model = _holdout_model(spark, root, as_of)
    return evaluation.evaluate_rmse(split, model)


def evaluate_ranking_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Precision and recall at 10 of the model and of the popular list on the holdout."""
    split, model = _holdout_model(spark, root, as_of)
    return evaluation.evaluate_ranking(split, model, DEFAULT_TOP_K)


def tune_mf_job(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Compare settings of the recommender on held-out ratings, then store a model with the best ones.

    The stored model is fitted on all ratings.  Returns one row per candidate.
    """
    ensure_checkpoint_dir(spark)
    ratings = _ratings(spark, root, as_of)
    found, settings = tuning.tune(ratings)
    settings.fit(ratings).save(target or stored_path(spark, "models/mf_tuned", root))
    return found


def recommend_two_stage_job(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Top ten for every user: the 30 best model candidates, ordered by a second ranker.

    The ranker is trained and stored anew, together with a report of how many purchases of
    users kept out of its training it brings into the first ten, see :func:`ranker_report_job`.
    """
    ensure_checkpoint_dir(spark)
    target = target or stored_path(spark, "models/ranker", root)
    events, products, users = (read_table(spark, root, name) for name in ("fact_events", "dim_products", "dim_users"))
    examples = reranking.ranker_examples(events, users, products, as_of).checkpoint()

    def write(folder: str) -> None:
        path = posixpath.join(folder, "ranker")
        reranking.fit_ranker(examples).save(path)
        # A stored ranker can be sent to the executors; a fresh one still refers to its training data.
        quality = reranking.ranking_quality(PipelineModel.load(path), examples)
        quality.write.parquet(posixpath.join(folder, "quality"))

    ranker = PipelineModel.load(posixpath.join(versions.publish(spark, target, write), "ranker"))
    candidates = mf.top_items(current_model(spark, root, as_of), users, reranking.CANDIDATES)
    ranked = reranking.rank_candidates(ranker, reranking.ranking_features(candidates, events, users, products, as_of))
    return reranking.recommend_ranked(users, ranked, _popularity(spark, root, as_of))


def ranker_report_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How good the stored second-stage ranker is, next to the order of the first stage."""
    folder = versions.current(spark, target or stored_path(spark, "models/ranker", root)).folder
    return spark.read.parquet(posixpath.join(folder, "quality"))


# -- model versions ---------------------------------------------------------------------

def train_mf_versioned_job(spark: SparkSession, root: str, as_of=None,
                           target: str | None = None, keep: int = 3) -> DataFrame:
    """Retrain, store the fit as the newest version of the served model and list its versions.

    The newest ``keep`` versions are marked active for serving and rollback, see
    ``MFModel.load``; older ones are kept on storage but marked inactive.
    """
    target = target or stored_path(spark, "models/mf_recommender", root)
    _fitted(_ratings(spark, root, as_of), target)
    rows = [(v.version, v.folder, v.created_at, age, age <= keep)
            for age, v in enumerate(versions.versions(spark, target), 1)]
    return spark.createDataFrame(rows, "version string, path string, created_at timestamp, age int, active boolean")


# -- nightly refresh ------------------------------------------------------------------------

def refresh_features_job(spark: SparkSession, root: str, as_of=None,
                         target_root: str | None = None, crawler_accounts: DataFrame | None = None) -> DataFrame:
    """Rebuild every feature table for one as_of and retrain the recommender.

    Events of ``crawler_accounts`` stay out of popularity, co-visitation and the ratings.

    All of them go to a new folder, which replaces the previous refresh as a whole once
    everything in it is complete.  Returns one row per stored output: (table_name, path,
    rows); the row counts are observed while writing, so no table is read back to count it.
    """
    target_root = target_root or stored_path(spark, "refresh", root)
    events = read_table(spark, root, "fact_events")
    products = read_table(spark, root, "dim_products")
    shopping = events if crawler_accounts is None else crawlers.without_accounts(events, crawler_accounts)
    outputs = {
        "user_daily_activity": (features.user_daily_activity(events, as_of), ["event_date"],
                                ["user_id"]),
        "user_product_interactions": (features.user_product_interactions(events, as_of),
                                      ["partition_date"], ["user_id", "product_id"]),
        "product_popularity": (features.product_popularity(shopping, products, as_of),
                               ["partition_date"], ["product_id", "category"]),
        "co_visitation": (covisit.co_visitation(shopping, as_of), None,
                          ["product_a", "product_b"]),
        "interaction_ratings": (features.interaction_ratings(shopping, as_of), None, None),
    }
    written = []

    def write(folder: str) -> None:
        for name, (df, partition_by, sort_by) in outputs.items():
            path = posixpath.join(folder, name)
            observed = Observation(name)
            replace_table(df, path, partition_by=partition_by, sort_by=sort_by, observation=observed)
            written.append((name, path, observed.get["rows"]))
        model_path = posixpath.join(folder, "mf_recommender")
        model = _fitted(spark.read.parquet(posixpath.join(folder, "interaction_ratings")), model_path)
        written.append(("mf_recommender", model_path, model.users.count() + model.items.count()))

    versions.publish(spark, target_root, write, details=as_date(as_of).isoformat())
    return spark.createDataFrame(written, "table_name string, path string, rows bigint")


def exclude_crawlers_job(spark: SparkSession, root: str, as_of=None, target_root: str | None = None) -> DataFrame:
    """Find accounts that crawl the shop and refresh all features and the model without their events.

    The refresh goes to ``target_root``, which serving jobs take too.  Returns the accounts left out.
    """
    ensure_checkpoint_dir(spark)
    found = crawlers.find_crawlers(read_table(spark, root, "fact_events"), as_of).checkpoint()
    refresh_features_job(spark, root, as_of, target_root or stored_path(spark, "refresh_without_crawlers", root), found)
    return found


class StoredFeatures:
    """What the last refresh stored below ``target_root``, for jobs that serve from it."""

    def __init__(self, spark: SparkSession, root: str, target_root: str | None = None):
        self._spark = spark
        self._folder = versions.current(spark, target_root or stored_path(spark, "refresh", root)).folder

    def _table(self, name: str, schema) -> DataFrame:
        return read_stored(self._spark, posixpath.join(self._folder, name), schema)

    def co_visitation(self) -> DataFrame:
        """The co-visitation edges."""
        return self._table("co_visitation", schemas.CO_VISITATION)

    def popularity(self) -> DataFrame:
        """The product popularity rows."""
        return self._table("product_popularity", schemas.PRODUCT_POPULARITY)

    def model(self) -> mf.MFModel:
        """The recommender."""
        return mf.MFModel.load(self._spark, posixpath.join(self._folder, "mf_recommender"))


def similar_items_stored_job(spark: SparkSession, root: str,
                             target_root: str | None = None) -> DataFrame:
    """Top ten co-visited products for every product, from the edges the last refresh stored."""
    return covisit.similar_items(StoredFeatures(spark, root, target_root).co_visitation())


def recommend_blended_stored_job(spark: SparkSession, root: str,
                                 target_root: str | None = None) -> DataFrame:
    """Blended top ten for every user, from the model and popularity the last refresh stored."""
    stored = StoredFeatures(spark, root, target_root)
    users = read_table(spark, root, "dim_users")
    pool = mf.top_items(stored.model(), users, serving.CANDIDATE_FACTOR * DEFAULT_TOP_K)
    return serving.recommend_blended(users, pool, stored.popularity())


def publish_api_answers_job(spark: SparkSession, root: str, target_root: str | None = None,
                            target: str | None = None) -> DataFrame:
    """Publish every answer of the recommendation API from what the last refresh stored.

    Nothing is read from the events or trained, so events that came since the refresh change
    no answer.  The new answers replace the published ones as a whole.
    """
    stored = StoredFeatures(spark, root, target_root)
    users, products = read_table(spark, root, "dim_users"), read_table(spark, root, "dim_products")
    popularity = stored.popularity()
    pool = mf.top_items(stored.model(), users, serving.CANDIDATE_FACTOR * DEFAULT_TOP_K)
    answers = serving.api_answers(serving.recommend_blended(users, pool, popularity),
                                  covisit.similar_items_with_fallback(stored.co_visitation(), products, popularity),
                                  popularity)
    target = target or stored_path(spark, "api_answers", root)
    return versions.publish_table(answers, target, ["endpoint", "request_key", "rank"])


def refresh_and_publish_job(spark: SparkSession, root: str, as_of=None, target_root: str | None = None,
                            target: str | None = None) -> DataFrame:
    """The nightly run: refresh every feature table and the model, then publish the API's answers."""
    refresh_features_job(spark, root, as_of, target_root)
    return publish_api_answers_job(spark, root, target_root, target)


def refresh_daily_activity_incremental_job(spark: SparkSession, root: str,
                                           as_of=None, days_back: int = 1,
                                           target: str | None = None) -> DataFrame:
    """Bring the stored daily activity table forward to ``as_of``, or build it if there is none.

    A row count and a digest of the events of each date are stored beside the table.
    Event dates from ``as_of - days_back`` on (future ones included), and earlier
    ones of the 30-day window whose events changed since the last refresh, are
    recomputed, and only those date partitions are overwritten; dates that
    are no longer in the window, or have no events left, are then emptied.
    """
    target = target or stored_path(spark, "user_daily_activity_incremental", root)
    ensure_checkpoint_dir(spark)
    events = features.window_events(read_table(spark, root, "fact_events"), as_of)
    current = _date_digests(events).checkpoint()
    digests = f"{target.rstrip('/')}_digests"
    if not layout.table_exists(spark, target):
        replace_table(features.daily_activity(events), target, partition_by=["event_date"], sort_by=["user_id"])
    else:
        previous = as_date(as_of) - dt.timedelta(days=days_back)
        changed = current.where(F.col("event_date") < F.lit(previous))
        if layout.table_exists(spark, digests):
            changed = changed.join(read_stored(spark, digests, current.schema), current.columns, "left_anti")
        dates = [r[0] for r in changed.select("event_date").collect()]
        fresh = events.where((F.col("event_date") >= F.lit(previous)) | F.col("event_date").isin(dates))
        overwrite_partitions(features.daily_activity(fresh), target, ["event_date"])
        expire_partitions(spark, target, "event_date", [r[0] for r in current.select("event_date").collect()],
                          schemas.USER_DAILY_ACTIVITY)
    replace_table(current, digests)
    return read_stored(spark, target, schemas.USER_DAILY_ACTIVITY)


def _date_digests(events: DataFrame) -> DataFrame:
    """(event_date, rows, digest) of the columns that daily activity depends on."""
    # Nulls are skipped by the hash, so each column is hashed with a mark of whether it is set.
    columns = [c for name in ("user_id", "event_type", "price", "quantity") for c in (F.isnull(name), F.col(name))]
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("digest"))


def expire_partitions(spark: SparkSession, path: str, partition_col: str, kept: list[dt.date],
                      schema) -> None:
    """Empty every date partition of the table at ``path`` that is not in ``kept``.

    Each expired partition is overwritten with no rows through a temporary
    catalog table over the same folder (``INSERT OVERWRITE ... PARTITION``),
    which is how Spark SQL drops a partition's data from a Parquet table.
    """
    stored = read_stored(spark, path, schema)
    expired = [r[0] for r in stored.where(~F.col(partition_col).isin(kept))
               .select(partition_col).distinct().collect()]
    if not expired:
        return
    name = f"expire_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                        for f in schema.fields if f.name != partition_col)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`) "
              f"LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    try:
        for value in expired:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = "
                      f"DATE'{value.isoformat()}') SELECT {no_rows} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
