"""Conversion funnels and category affinity over the rolling window.

Both are two-level aggregations: events are first reduced to one row per
(date, session) or (user, product), with map-side partial aggregation, and
only those rows are regrouped, so a hot session or user never gathers its raw
events in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ADD_TO_CART, DEFAULT_WINDOW_DAYS, PURCHASE, VIEW, is_type
from shoplens.operators.dimensions import current_versions
from shoplens.operators.features import window_events


def session_funnel(events: DataFrame, as_of: str | dt.date,
                   days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per event_date: sessions, and those with a view, a cart add and a purchase.

    A session counts on every date it has window events; NULL sessions are
    left out.  The rates are carted / viewed and purchased / carted sessions,
    NULL when the denominator is 0.
    """
    per_session = (window_events(events, as_of, days)
                   .where(F.col("session_id").isNotNull())
                   .groupBy("event_date", "session_id")
                   .agg(F.max(is_type(VIEW).cast("int")).alias("v"),
                        F.max(is_type(ADD_TO_CART).cast("int")).alias("c"),
                        F.max(is_type(PURCHASE).cast("int")).alias("p")))
    daily = (per_session.groupBy("event_date")
             .agg(F.count(F.lit(1)).alias("sessions"),
                  F.count_if(F.col("v") == 1).alias("viewed"),
                  F.count_if(F.col("c") == 1).alias("carted"),
                  F.count_if(F.col("p") == 1).alias("purchased")))
    return daily.select(
        "event_date", "sessions", "viewed", "carted", "purchased",
        F.try_divide(F.col("carted").cast("double"), F.col("viewed").cast("double"))
        .alias("view_to_cart_rate"),
        F.try_divide(F.col("purchased").cast("double"), F.col("carted").cast("double"))
        .alias("cart_to_purchase_rate"))


def user_category_affinity(events: DataFrame, products: DataFrame, as_of: str | dt.date,
                           days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per (user, category): views, purchases and the category's share of the user's views.

    Products take the category of their current catalog row (latest
    updated_at), so a product listed twice counts once; unknown products fall
    under a NULL category.  share is NULL for a user without views.
    """
    per_pair = (window_events(events, as_of, days)
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "product_id")
                .agg(F.count_if(is_type(VIEW)).alias("views"),
                     F.count_if(is_type(PURCHASE)).alias("purchases")))
    catalog = current_versions(products, "product_id", "updated_at").select("product_id",
                                                                            "category")
    per_category = (per_pair.join(catalog, "product_id", "left")
                    .groupBy("user_id", "category")
                    .agg(F.sum("views").alias("views"), F.sum("purchases").alias("purchases")))
    # One row per category of a user: the window is bounded by the category count.
    user_views = F.sum("views").over(Window.partitionBy("user_id"))
    return per_category.select(
        "user_id", "category", "views", "purchases",
        F.try_divide(F.col("views").cast("double"), user_views.cast("double")).alias("share"))


def repeat_purchase_rate(events: DataFrame, as_of: str | dt.date,
                         days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per product: buyers in the window, those who bought it at least twice, and the share.

    A buyer is a non-NULL user with a purchase event of the product; repeated
    deliveries count as purchases, as in the other purchase counts.
    """
    per_buyer = (window_events(events, as_of, days)
                 .where(is_type(PURCHASE) & F.col("user_id").isNotNull()
                        & F.col("product_id").isNotNull())
                 .groupBy("product_id", "user_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_buyer.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers").cast("double")
                        / F.col("buyers").cast("double")))


def repeat_purchase_gap(events: DataFrame, days: int = 30) -> DataFrame:
    """Per product: buyers over the whole history and those who bought again within ``days``.

    A buyer repeats when two of their consecutive purchases of the product,
    by event time, are at most ``days`` days apart (purchases without a time
    are left out).  Purchases are first reduced to one row per (user,
    product, UTC day) with that day's first and last purchase time, so the
    ordered step runs over purchase days, whose number the calendar bounds,
    never over a hot pair's raw rows.  Two purchases on one day are 0 days
    apart; across days, consecutive purchases are the last of one purchase
    day and the first of the next.
    """
    limit_us = days * 86_400_000_000
    per_day = (events.where(is_type(PURCHASE) & F.col("user_id").isNotNull()
                            & F.col("product_id").isNotNull() & F.col("event_ts").isNotNull())
               .withColumn("_day", F.floor(F.unix_micros("event_ts") / F.lit(86_400_000_000)))
               .groupBy("product_id", "user_id", "_day")
               .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts"),
                    F.max("event_ts").alias("last_ts")))
    previous_last = F.lag("last_ts").over(Window.partitionBy("product_id", "user_id")
                                          .orderBy("_day"))
    gaps = per_day.withColumn(
        "_repeat", (F.col("n") >= 2)
        | ((F.unix_micros("first_ts") - F.unix_micros(previous_last)) <= F.lit(limit_us)))
    per_buyer = (gaps.groupBy("product_id", "user_id")
                 .agg(F.max(F.coalesce(F.col("_repeat"), F.lit(False))).alias("_repeat")))
    return (per_buyer.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_repeat")).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers").cast("double")
                        / F.col("buyers").cast("double")))


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL for the default snapshot 2025-11-30.

SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT event_date, session_id,
         bool_or(event_type = 'view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'purchase') AS p
  FROM fact_events
  WHERE event_date >= DATE '2025-10-31' AND session_id IS NOT NULL
  GROUP BY event_date, session_id)
SELECT event_date, count(*) AS sessions,
       count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted,
       count(*) FILTER (WHERE p) AS purchased,
       (count(*) FILTER (WHERE c))::DOUBLE / NULLIF(count(*) FILTER (WHERE v), 0)::DOUBLE
         AS view_to_cart_rate,
       (count(*) FILTER (WHERE p))::DOUBLE / NULLIF(count(*) FILTER (WHERE c), 0)::DOUBLE
         AS cart_to_purchase_rate
FROM s GROUP BY event_date
"""

USER_CATEGORY_AFFINITY_SQL = """
WITH cur AS (
  SELECT product_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        updated_at DESC NULLS LAST, sku DESC NULLS LAST, name DESC NULLS LAST,
        description DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
        price DESC NULLS LAST, currency DESC NULLS LAST, image_url DESC NULLS LAST,
        is_active DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM dim_products) WHERE rn = 1),
c AS (
  SELECT e.user_id, cur.category,
         count(*) FILTER (WHERE e.event_type = 'view') AS views,
         count(*) FILTER (WHERE e.event_type = 'purchase') AS purchases
  FROM fact_events e LEFT JOIN cur ON e.product_id = cur.product_id
  WHERE e.event_date >= DATE '2025-10-31' AND e.user_id IS NOT NULL
  GROUP BY e.user_id, cur.category)
SELECT user_id, category, views, purchases,
       views::DOUBLE / NULLIF(sum(views) OVER (PARTITION BY user_id), 0)::DOUBLE AS share
FROM c
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH b AS (
  SELECT product_id, user_id, count(*) AS n FROM fact_events
  WHERE event_date >= DATE '2025-10-31' AND event_type = 'purchase'
    AND user_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY product_id, user_id)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*)::DOUBLE AS repeat_rate
FROM b GROUP BY product_id
"""

REPEAT_PURCHASE_GAP_SQL = """
WITH p AS (
  SELECT product_id, user_id, epoch_us(event_ts) AS us,
         lag(epoch_us(event_ts)) OVER (PARTITION BY product_id, user_id
                                       ORDER BY event_ts) AS prev_us
  FROM fact_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_ts IS NOT NULL),
b AS (SELECT product_id, user_id, bool_or(us - prev_us <= 30 * 86400000000) AS repeat
      FROM p GROUP BY product_id, user_id)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE repeat) AS repeat_buyers,
       (count(*) FILTER (WHERE repeat))::DOUBLE / count(*)::DOUBLE AS repeat_rate
FROM b GROUP BY product_id
"""
