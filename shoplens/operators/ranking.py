"""Ordering rules and top-k cuts shared by the recommendation lists.

Global lists use ``orderBy().limit(k)``, which Spark runs as a per-partition
top-k followed by one small merge (``TakeOrderedAndProject``); the rank is
numbered only on the k surviving rows.  Per-key lists use ``row_number`` over
a window partitioned by the key with a ``rank <= k`` filter, which Spark turns
into a ``WindowGroupLimit`` that discards rows beyond k before and after the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.features import (
    PRODUCT_POPULARITY_SQL,
    USER_PRODUCT_INTERACTIONS_SQL,
    popularity_sql,
    product_popularity,
)

DEFAULT_TOP_K = 10


def fallback_order() -> list[Column]:
    """Popularity order: views, purchases, revenue descending (NULL last), then product_id
    ascending (NULL first).  A product listed under two categories is ordered by
    category last, so the cut is deterministic."""
    return [F.col("views").desc_nulls_last(), F.col("purchases").desc_nulls_last(),
            F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
            F.col("category").asc_nulls_first()]


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered from 1."""
    head = df.orderBy(*order).limit(k)
    # The numbering runs over at most k rows, so its single partition is bounded.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column] | None, rank_col: str = "rank") -> DataFrame:
    """Number all rows of ``df`` from 1 in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by ``order``; each row's position
    inside its partition comes from ``monotonically_increasing_id`` and each
    partition's offset from a running total of the partition sizes (one row
    per partition).  The placed rows are checkpointed first, so both passes
    see the same partitioning.  ``order`` must be total for a repeatable rank;
    without an order the rows are numbered densely as they lie, with no sort.
    """
    from shoplens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    arranged = df.orderBy(*order) if order else df
    placed = (arranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    first_pos = (F.col("_part").cast("long") * F.lit(2 ** 33))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0))
                                   + F.col("_pos") - first_pos + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def top_k_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group of ``keys`` in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def top_popular_products(popularity: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most popular products: the default list for new users and the home page."""
    return (top_k(popularity, fallback_order(), k)
            .select("rank", "product_id", "category", "views", "purchases", "revenue"))


def trending_products(events: DataFrame, products: DataFrame, as_of: str | dt.date,
                      days: int = 7, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most popular products over a short recent window."""
    return top_popular_products(product_popularity(events, products, as_of, days), k)


def top_per_category(popularity: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most popular products of every non-NULL category (exact text)."""
    return (top_k_per_key(popularity.where(F.col("category").isNotNull()), ["category"],
                          fallback_order(), k)
            .select("rank", "product_id", "category", "views", "purchases", "revenue"))


def top_per_category_trending(events: DataFrame, products: DataFrame, as_of: str | dt.date,
                              days: int = 7, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most popular products of every category over a short recent window."""
    return top_per_category(product_popularity(events, products, as_of, days), k)


def category_prior(popularity: DataFrame) -> DataFrame:
    """Each category's views relative to the most viewed category.

    The maximum is a scalar subquery over the per-category totals, evaluated
    once and shared with every task; no global window moves rows together.
    """
    per_category = popularity.groupBy("category").agg(F.sum("views").alias("views"))
    top = per_category.select(F.max("views")).scalar()
    return per_category.select("category", "views",
                               F.try_divide(F.col("views").cast("double"),
                                            F.nullif(top, F.lit(0)).cast("double")).alias("prior"))


def top_products_per_user(interactions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each user's ``k`` most interacted-with products, for 'buy again' lists.

    ``interactions`` is the per (user_id, product_id) table with
    ``interactions`` and ``last_event_ts``.  Ties go to the more recent
    product, then to the smaller product_id.
    """
    order = [F.col("interactions").desc(), F.col("last_event_ts").desc_nulls_last(),
             F.col("product_id").asc()]
    rows = interactions.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return (top_k_per_key(rows, ["user_id"], order, k)
            .select("user_id", "rank", "product_id", "interactions", "last_event_ts"))


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL for the default snapshot 2025-11-30.

FALLBACK_ORDER_SQL = ("views DESC NULLS LAST, purchases DESC NULLS LAST, revenue DESC NULLS LAST, "
                      "product_id ASC NULLS FIRST, category ASC NULLS FIRST")


def top_popular_sql(cutoff: str = "2025-10-31") -> str:
    """First ten popularity rows in fallback order, for window events from ``cutoff``."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER) AS rank,
       product_id, category, views, purchases, revenue
FROM ({popularity_sql(cutoff)}) pop
QUALIFY rank <= 10
"""


TOP_POPULAR_PRODUCTS_SQL = top_popular_sql()

TRENDING_PRODUCTS_SQL = top_popular_sql("2025-11-23")


TOP_PER_CATEGORY_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY category ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER)
         AS rank,
       product_id, category, views, purchases, revenue
FROM ({PRODUCT_POPULARITY_SQL}) pop
WHERE category IS NOT NULL
QUALIFY rank <= 10
"""

TOP_PER_CATEGORY_TRENDING_SQL = f"""
SELECT CAST(row_number() OVER (PARTITION BY category ORDER BY {FALLBACK_ORDER_SQL}) AS INTEGER)
         AS rank,
       product_id, category, views, purchases, revenue
FROM ({popularity_sql("2025-11-23")}) pop
WHERE category IS NOT NULL
QUALIFY rank <= 10
"""

CATEGORY_PRIOR_SQL = f"""
WITH c AS (SELECT category, CAST(sum(views) AS BIGINT) AS views
           FROM ({PRODUCT_POPULARITY_SQL}) pop GROUP BY category)
SELECT category, views, views::DOUBLE / NULLIF(max(views) OVER (), 0)::DOUBLE AS prior FROM c
"""


TOP_PRODUCTS_PER_USER_SQL = f"""
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY interactions DESC,
                               last_event_ts DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank,
       product_id, interactions, last_event_ts
FROM ({USER_PRODUCT_INTERACTIONS_SQL}) i
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY rank <= 10
"""
