"""Repeatable holdout split and offline evaluation of the recommender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import model as mf
from shoplens.operators.features import INTERACTION_RATINGS_SQL
from shoplens.operators.ranking import top_k

# One rating in HOLDOUT_MODULUS is held out.
HOLDOUT_MODULUS = 10


def split_number(user_col: str = "user_id", product_col: str = "product_id",
                 modulus: int = HOLDOUT_MODULUS) -> Column:
    """The first 8 hex digits of md5(user + '|' + product), as an unsigned integer, modulo
    ``modulus``.  The same pair always gets the same number, whatever the run, order or machine."""
    digest = F.md5(F.concat(F.col(user_col), F.lit("|"), F.col(product_col)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(bucket, F.lit(modulus))


def holdout_flag(user_col: str = "user_id", product_col: str = "product_id",
                 modulus: int = HOLDOUT_MODULUS) -> Column:
    """True for the pairs held out: those with split number 0."""
    return split_number(user_col, product_col, modulus) == 0


def holdout_split(ratings: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Every rating row with ``is_holdout``."""
    return ratings.withColumn("is_holdout", holdout_flag(modulus=modulus))


def evaluate_rmse(split: DataFrame, model: mf.MFModel) -> DataFrame:
    """Rating error of ``model`` (fitted on the training side) on the held-out side.

    scored: held-out rows whose user and product both occur in training;
    unscored: the other held-out rows.  rmse is the model's error over the
    scored rows and baseline_rmse that of predicting the mean training rating.
    """
    train = split.where(~F.col("is_holdout"))
    held = split.where(F.col("is_holdout"))
    mean = train.select(F.avg("rating")).scalar()
    uf = model.user_factors().withColumnRenamed("factors", "_uf")
    itf = model.item_factors().withColumnRenamed("factors", "_if")
    scored = (held.join(train.select("user_id").distinct(), "user_id", "left_semi")
              .join(train.select("product_id").distinct(), "product_id", "left_semi"))
    predicted = (scored.join(uf, "user_id", "left").join(itf, "product_id", "left")
                 .select("rating", mf.dot(F.col("_uf"), F.col("_if")).alias("prediction")))
    held_rows = held.select(F.count(F.lit(1))).scalar()
    metrics = predicted.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(1.0) * mean - F.col("rating"), 2))).alias("baseline_rmse"))
    return metrics.select(F.col("scored").cast("bigint").alias("scored"),
                          (held_rows - F.col("scored")).cast("bigint").alias("unscored"),
                          "rmse", "baseline_rmse")


def evaluate_ranking(split: DataFrame, model: mf.MFModel, k: int = 10) -> DataFrame:
    """Precision and recall at k of the model's lists and of the popular list.

    Evaluated users have held-out rows and training ratings; relevant items are
    a user's distinct held-out products.  The model list is the user's k best
    predictions over all trained products (seen ones included); the popular
    list is the k training products with most ratings.
    """
    train = split.where(~F.col("is_holdout"))
    held = split.where(F.col("is_holdout"))
    users = held.select("user_id").distinct().join(train.select("user_id").distinct(),
                                                   "user_id", "left_semi")
    relevant = held.select("user_id", "product_id").distinct().join(users, "user_id", "left_semi")
    per_user = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"))
    model_top = mf.top_items(model, users, k).select("user_id", "product_id")
    model_hits = model_top.join(relevant, ["user_id", "product_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("model_hits"))
    popular = top_k(train.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")),
                    [F.col("n").desc(), F.col("product_id").asc()], k).select("product_id")
    # The popular list has k rows, so broadcasting it is bounded.
    popular_hits = relevant.join(F.broadcast(popular), "product_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("popular_hits"))
    joined = (per_user.join(model_hits, "user_id", "left").join(popular_hits, "user_id", "left")
              .fillna(0, ["model_hits", "popular_hits"]))
    return joined.agg(
        F.lit(k).cast("int").alias("k"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.avg(F.col("model_hits") / F.lit(float(k))).alias("precision_at_k"),
        F.avg(F.col("model_hits") / F.col("relevant")).alias("recall_at_k"),
        F.avg(F.col("popular_hits") / F.lit(float(k))).alias("popular_precision_at_k"),
        F.avg(F.col("popular_hits") / F.col("relevant")).alias("popular_recall_at_k"))


# -- SQL statements of the fixed parts, for checking the jobs -----------------
# DuckDB SQL for the default snapshot 2025-11-30.

HOLDOUT_SPLIT_SQL = f"""
SELECT user_id, product_id, rating,
       CAST(('0x' || substr(md5(user_id || '|' || product_id), 1, 8)) AS UBIGINT) % 10 = 0
         AS is_holdout
FROM ({INTERACTION_RATINGS_SQL}) r
"""

# scored, unscored and baseline_rmse (the model's own rmse is learned).
EVALUATE_RMSE_FIXED_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE NOT is_holdout),
ho AS (SELECT * FROM s WHERE is_holdout),
sc AS (SELECT * FROM ho
       WHERE user_id IN (SELECT user_id FROM tr) AND product_id IN (SELECT product_id FROM tr))
SELECT (SELECT count(*) FROM sc) AS scored,
       (SELECT count(*) FROM ho) - (SELECT count(*) FROM sc) AS unscored,
       (SELECT sqrt(avg(pow((SELECT avg(rating) FROM tr) - rating, 2))) FROM sc) AS baseline_rmse
"""

# k, users and the popular-list metrics (the model's own metrics are learned).
EVALUATE_RANKING_FIXED_SQL = f"""
WITH s AS ({HOLDOUT_SPLIT_SQL}),
tr AS (SELECT * FROM s WHERE NOT is_holdout),
ho AS (SELECT * FROM s WHERE is_holdout),
u AS (SELECT DISTINCT user_id FROM ho WHERE user_id IN (SELECT user_id FROM tr)),
rel AS (SELECT DISTINCT user_id, product_id FROM ho WHERE user_id IN (SELECT user_id FROM u)),
pop AS (SELECT product_id FROM tr GROUP BY product_id
        ORDER BY count(*) DESC, product_id LIMIT 10),
per AS (SELECT user_id, count(*) AS relevant,
               count(*) FILTER (WHERE product_id IN (SELECT product_id FROM pop)) AS hits
        FROM rel GROUP BY user_id)
SELECT 10 AS k, count(*) AS users, avg(hits / 10.0) AS popular_precision_at_k,
       avg(hits::DOUBLE / relevant) AS popular_recall_at_k
FROM per
"""
