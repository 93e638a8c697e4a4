"""Batch recommendation lists for whole tables of users.

Every function serves all requested users in one Spark job.  The split
between users the model can score and everyone else is a semi/anti join, not
a driver-side branch; the popularity fallback is a k-row list evaluated once
as a scalar subquery and exploded onto the users that need it.

Model scores come in as data: a per-user candidate table of
(user_id, product_id, predicted_rating, rank) cut to the best N products.
:func:`rated_mean_candidates` builds such a table from the ratings alone (a
deterministic score that needs no trained model) and
:mod:`shoplens.operators.model` builds one from a fitted ALS model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import blend_score
from shoplens.operators.covisit import SIMILAR_ITEMS_WITH_FALLBACK_SQL
from shoplens.operators.features import INTERACTION_RATINGS_SQL, PRODUCT_POPULARITY_SQL
from shoplens.operators.ranking import (
    DEFAULT_TOP_K,
    FALLBACK_ORDER_SQL,
    category_prior,
    fallback_order,
    global_rank,
    top_k,
    top_k_per_key,
)

DEFAULT_ALPHA = 0.7
CANDIDATE_FACTOR = 3


def score_order(score_col: str = "predicted_rating") -> list[Column]:
    """Model order: score descending, then product_id ascending."""
    return [F.col(score_col).desc(), F.col("product_id").asc()]


def rated_mean_candidates(ratings: DataFrame, n: int) -> DataFrame:
    """Each rated user's ``n`` best products under the rating-mean score.

    The score of user u for product p is the mean rating of p over all
    ratings plus u's own mean rating of p (0 when u never rated p), over every
    rated product p.  The full users x products table is never built:

    * a product u rated scores ``mean(p) + mean_u(p)``, computed from the
      user's own rating rows;
    * every other product scores ``mean(p)``, so u's best unrated products are
      the first entries of one global list ranked by ``mean(p)`` that u did not
      rate.  Among the first ``n + r_u`` entries (``r_u`` = products u rated)
      at least ``n`` are unrated, so only those are joined in.

    The rows generated per user are bounded by ``n`` plus the user's own
    distinct rated products, and the answer is exact.
    """
    item_mean = ratings.groupBy("product_id").agg(F.avg("rating").alias("item_mean"))
    pair_mean = (ratings.groupBy("user_id", "product_id")
                 .agg(F.avg("rating").alias("pair_mean")))
    rated = (pair_mean.join(item_mean, "product_id")
             .select("user_id", "product_id",
                     (F.col("item_mean") + F.col("pair_mean")).alias("predicted_rating")))
    ranked = global_rank(item_mean, [F.col("item_mean").desc(), F.col("product_id").asc()],
                         rank_col="grank")
    per_user = pair_mean.groupBy("user_id").agg(F.count(F.lit(1)).alias("r"))
    reach = per_user.select("user_id", F.explode(F.sequence(F.lit(1), F.col("r") + n)).alias("grank"))
    unrated = (reach.join(ranked, "grank")
               .join(pair_mean.select("user_id", "product_id"), ["user_id", "product_id"],
                     "left_anti")
               .select("user_id", "product_id", F.col("item_mean").alias("predicted_rating")))
    return top_k_per_key(rated.unionByName(unrated), ["user_id"], score_order(), n)


def popularity_scores(popularity: DataFrame) -> DataFrame:
    """Popularity rows with ``pop_score = views / largest views``, NULL when that is 0.

    The largest view count is a scalar subquery, not a global window, so no
    partition gathers all rows.
    """
    top = popularity.select(F.max("views")).scalar()
    return popularity.withColumn(
        "pop_score", F.try_divide(F.col("views").cast("double"),
                                  F.nullif(top, F.lit(0)).cast("double")))


def _requested(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def recommend(users: DataFrame, model_top: DataFrame, popularity: DataFrame,
              k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top-k products for every requested user.

    ``model_top`` holds each scorable user's best products ranked from 1 with
    ``predicted_rating``.  A requested user present there gets its first k rows
    (source 'mf'); every other user gets the k most popular products
    (predicted_rating NULL, source 'popular').
    """
    popular = (top_k(popularity, fallback_order(), k)
               .select(F.sort_array(F.collect_list(F.struct(
                   "rank", "product_id", F.lit(None).cast("double").alias("predicted_rating"), F.lit("popular").alias("source")))))
               .scalar())
    own = model_top.where(F.col("rank") <= k).groupBy("user_id").agg(F.collect_list(F.struct(
        F.col("rank").cast("int").alias("rank"), "product_id",
        F.col("predicted_rating").cast("double").alias("predicted_rating"), F.lit("mf").alias("source"))).alias("own"))
    # One join serves both kinds of users, so the model's scores are computed once.
    return (_requested(users).join(own, "user_id", "left")
            .select("user_id", F.explode(F.coalesce("own", popular)).alias("p")).select("user_id", "p.*"))


def recommend_blended(users: DataFrame, candidates: DataFrame, popularity: DataFrame,
                      alpha: float = DEFAULT_ALPHA, k: int = DEFAULT_TOP_K,
                      category_weight: float = 0.0) -> DataFrame:
    """Blend the model's best candidates with normalized popularity, top-k per user.

    ``candidates`` are each scorable user's best ``CANDIDATE_FACTOR * k``
    products (rank from 1).  They are left-joined to the popularity rows by
    product_id, scored ``alpha * prediction + (1 - alpha) * pop_score`` (a
    missing pop_score as 0) and cut to k (source 'mf').  Users without
    candidates get the popularity list ordered by pop_score, purchases and
    revenue, with predicted_rating 0.0 and blended_score = pop_score (source
    'popular').  An item outside the candidate pool cannot be recommended.

    ``category_weight`` adds ``category_weight * prior`` to the blended score,
    where ``prior`` is the candidate category's views relative to the most
    viewed category (see :func:`shoplens.operators.ranking.category_prior`);
    the default 0 leaves the blend unchanged.
    """
    requested = _requested(users)
    pop = popularity_scores(popularity)
    pool = (candidates.where(F.col("rank") <= CANDIDATE_FACTOR * k)
            .select("user_id", "product_id",
                    F.col("predicted_rating").cast("double").alias("predicted_rating")))
    scored = (pool.join(pop.select("product_id", "pop_score", "category"), "product_id", "left")
              .withColumn("pop_score", F.coalesce(F.col("pop_score"), F.lit(0.0)))
              .withColumn("blended_score",
                          blend_score(F.col("predicted_rating"), F.col("pop_score"), alpha)))
    if category_weight:
        priors = category_prior(popularity).select("category", "prior")
        scored = (scored.join(priors, scored["category"].eqNullSafe(priors["category"]), "left")
                  .drop(priors["category"])
                  .withColumn("blended_score", F.col("blended_score")
                              + F.lit(float(category_weight)) * F.coalesce(F.col("prior"),
                                                                          F.lit(0.0))))
    best = top_k_per_key(scored, ["user_id"], [F.col("blended_score").desc(), F.col("product_id").asc()], k)
    own = best.groupBy("user_id").agg(F.collect_list(F.struct(
        "rank", "product_id", "predicted_rating", "pop_score", "blended_score", F.lit("mf").alias("source"))).alias("own"))
    order = [F.col("pop_score").desc_nulls_last(), F.col("purchases").desc_nulls_last(),
             F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
             F.col("category").asc_nulls_first()]
    popular = (top_k(pop, order, k)
               .select(F.sort_array(F.collect_list(F.struct(
                   "rank", "product_id", F.lit(0.0).alias("predicted_rating"), "pop_score",
                   F.col("pop_score").alias("blended_score"), F.lit("popular").alias("source")))))
               .scalar())
    # One join serves both kinds of users, so the candidates are computed once.
    return (requested.join(own, "user_id", "left")
            .select("user_id", F.explode(F.coalesce("own", popular)).alias("p")).select("user_id", "p.*"))


def api_answers(recommended: DataFrame, similar: DataFrame, popularity: DataFrame,
                k: int = DEFAULT_TOP_K) -> DataFrame:
    """All answers of the recommendation API: (endpoint, request_key, rank, product_id, score, source).

    ``recommended`` are the rows of :func:`recommend_blended` and answer 'recommend' by user,
    ``similar`` those of :func:`shoplens.operators.covisit.similar_items_with_fallback`, by product.
    'trending' is the popular list, and 'top-category' that of every category.
    """
    scored = popularity_scores(popularity)
    trending = top_k(scored, fallback_order(), k).withColumn("key", F.lit(None).cast("string"))
    categories = top_k_per_key(scored.where(F.col("category").isNotNull()), ["category"], fallback_order(), k)

    def answers(rows: DataFrame, endpoint: str, key: str, product: str, score: str, source: Column) -> DataFrame:
        return rows.select(F.lit(endpoint).alias("endpoint"), F.col(key).alias("request_key"), F.col("rank").cast("int").alias("rank"),
                           F.col(product).alias("product_id"), F.col(score).cast("double").alias("score"), source.alias("source"))

    popular = F.lit("popular")
    return (answers(recommended, "recommend", "user_id", "product_id", "blended_score", F.col("source"))
            .union(answers(similar, "similar", "product_id", "similar_product", "co_occurrences", F.col("source")))
            .union(answers(trending, "trending", "key", "product_id", "pop_score", popular))
            .union(answers(categories, "top-category", "category", "product_id", "pop_score", popular)))


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL for the default snapshot 2025-11-30.  It builds the full
# users x products score table directly, which is fine at checking scale.

def _rated_mean_scores_sql() -> str:
    return f"""
r AS ({INTERACTION_RATINGS_SQL}),
im AS (SELECT product_id, avg(rating) AS item_mean FROM r GROUP BY product_id),
pm AS (SELECT user_id, product_id, avg(rating) AS pair_mean FROM r GROUP BY user_id, product_id),
ru AS (SELECT DISTINCT user_id FROM r),
sc AS (SELECT ru.user_id, im.product_id,
              im.item_mean + coalesce(pm.pair_mean, 0) AS predicted_rating
       FROM ru CROSS JOIN im
       LEFT JOIN pm ON pm.user_id = ru.user_id AND pm.product_id = im.product_id),
req AS (SELECT DISTINCT user_id FROM dim_users WHERE user_id IS NOT NULL)"""


RECOMMEND_SQL = f"""
WITH {_rated_mean_scores_sql()},
top AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY predicted_rating DESC, product_id) AS rn
        FROM sc QUALIFY rn <= 10),
pop AS (SELECT CAST(row_number() OVER (ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER) AS rank,
               product_id
        FROM ({PRODUCT_POPULARITY_SQL}) p QUALIFY rank <= 10)
SELECT req.user_id, CAST(top.rn AS INTEGER) AS rank, top.product_id,
       top.predicted_rating, 'mf' AS source
FROM req JOIN top ON req.user_id = top.user_id
UNION ALL
SELECT req.user_id, pop.rank, pop.product_id, CAST(NULL AS DOUBLE) AS predicted_rating,
       'popular' AS source
FROM req CROSS JOIN pop
WHERE NOT EXISTS (SELECT 1 FROM ru WHERE ru.user_id = req.user_id)
"""

RECOMMEND_BLENDED_SQL = f"""
WITH {_rated_mean_scores_sql()},
pop AS (SELECT *, views::DOUBLE / NULLIF(max(views) OVER (), 0)::DOUBLE AS pop_score
        FROM ({PRODUCT_POPULARITY_SQL}) p),
pool AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                      ORDER BY predicted_rating DESC, product_id) AS rn
         FROM sc QUALIFY rn <= 30),
blend AS (SELECT pool.user_id, pool.product_id, pool.predicted_rating,
                 coalesce(pop.pop_score, 0.0) AS pop_score,
                 0.7::DOUBLE * pool.predicted_rating
                   + 0.3::DOUBLE * coalesce(pop.pop_score, 0.0) AS blended_score
          FROM pool LEFT JOIN pop ON pool.product_id = pop.product_id),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id
                                      ORDER BY blended_score DESC, product_id) AS rn
         FROM blend QUALIFY rn <= 10),
fb AS (SELECT CAST(row_number() OVER (ORDER BY pop_score DESC NULLS LAST,
                   purchases DESC NULLS LAST, revenue DESC NULLS LAST,
                   product_id ASC NULLS FIRST, category ASC NULLS FIRST) AS INTEGER) AS rank,
              product_id, pop_score
       FROM pop QUALIFY rank <= 10)
SELECT req.user_id, CAST(best.rn AS INTEGER) AS rank, best.product_id, best.predicted_rating,
       best.pop_score, best.blended_score, 'mf' AS source
FROM req JOIN best ON req.user_id = best.user_id
UNION ALL
SELECT req.user_id, fb.rank, fb.product_id, 0.0::DOUBLE AS predicted_rating, fb.pop_score,
       fb.pop_score AS blended_score, 'popular' AS source
FROM req CROSS JOIN fb
WHERE NOT EXISTS (SELECT 1 FROM ru WHERE ru.user_id = req.user_id)
"""

# The answers that don't follow the learned model.
API_FIXED_ANSWERS_SQL = f"""
WITH pop AS (SELECT *, views::DOUBLE / NULLIF(max(views) OVER (), 0)::DOUBLE AS score FROM ({PRODUCT_POPULARITY_SQL}) p)
SELECT 'similar' AS endpoint, product_id AS request_key, rank, similar_product AS product_id,
       co_occurrences::DOUBLE AS score, source
FROM ({SIMILAR_ITEMS_WITH_FALLBACK_SQL}) s
UNION ALL
SELECT 'trending', NULL, CAST(row_number() OVER (ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER) AS rank, product_id, score, 'popular'
FROM pop QUALIFY rank <= 10
UNION ALL
SELECT 'top-category', category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER) AS rank, product_id, score, 'popular'
FROM pop WHERE category IS NOT NULL QUALIFY rank <= 10
"""
