"""Rolling feature tables built from the event fact table.

Each function takes the event DataFrame (and a dimension where needed) plus
the snapshot date ``as_of`` and returns the feature rows.  The window filter
is applied first on the bare ``event_date`` column so Spark prunes date
partitions and pushes the predicate into the Parquet scan; every aggregation
is a plain ``groupBy`` whose partial stage runs before the shuffle, so a hot
user or product is pre-aggregated map-side.

Grouping follows SQL: NULL keys form their own groups and repeated rows count
each time.  Event types are matched exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    ADD_TO_CART,
    DEFAULT_WINDOW_DAYS,
    PURCHASE,
    VIEW,
    as_date,
    event_weight,
    in_window,
    is_type,
    revenue_sum,
    safe_ratio,
    window_cutoff,
)


def window_events(events: DataFrame, as_of: str | dt.date,
                  days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Events dated on or after ``as_of - days``; later dates count, NULL dates do not."""
    return events.where(in_window(as_of, days))


def user_daily_activity(events: DataFrame, as_of: str | dt.date,
                        days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per (user_id, event_date): events, views, adds, purchases and revenue."""
    return daily_activity(window_events(events, as_of, days))


def daily_activity(events: DataFrame) -> DataFrame:
    """Per (user_id, event_date) counts and exact purchase revenue of ``events``."""
    return (events.groupBy("user_id", "event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_type(VIEW)).alias("views"),
                 F.count_if(is_type(ADD_TO_CART)).alias("adds"),
                 F.count_if(is_type(PURCHASE)).alias("purchases"),
                 revenue_sum().alias("revenue")))


def user_product_interactions(events: DataFrame, as_of: str | dt.date,
                              days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per (user_id, product_id): interactions, purchases, last event time, snapshot date."""
    return (window_events(events, as_of, days)
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("interactions"),
                 F.count_if(is_type(PURCHASE)).alias("purchases"),
                 F.max("event_ts").alias("last_event_ts"))
            .withColumn("partition_date", F.lit(as_date(as_of))))


def product_event_totals(events: DataFrame) -> DataFrame:
    """Per product_id: views, purchases and exact purchase revenue."""
    return (events.groupBy("product_id")
            .agg(F.count_if(is_type(VIEW)).alias("views"),
                 F.count_if(is_type(PURCHASE)).alias("purchases"),
                 revenue_sum().alias("revenue")))


def product_popularity(events: DataFrame, products: DataFrame, as_of: str | dt.date,
                       days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per (product_id, category): views, purchases, revenue and snapshot date.

    Window events are left-joined to the catalog on product_id, so an unknown
    product gets a NULL category and a product with several catalog rows counts
    once per row.  Events are first reduced to one row per product and only
    then joined: the join sees one row per product instead of one per event,
    and the per-catalog-row multiplication is a sum of the product totals.
    """
    totals = product_event_totals(window_events(events, as_of, days))
    catalog = products.select("product_id", "category")
    joined = totals.join(catalog, on="product_id", how="left")
    return (joined.groupBy("product_id", "category")
            .agg(F.sum("views").alias("views"),
                 F.sum("purchases").alias("purchases"),
                 F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
            .withColumn("partition_date", F.lit(as_date(as_of))))


def popularity_history(events: DataFrame, products: DataFrame, first: dt.date, last: dt.date,
                       days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One :func:`product_popularity` snapshot for every date from ``first`` to ``last``.

    Each snapshot counts the events dated from ``days`` before it up to the date itself.  The
    events are read once and reduced to a row per date and product, which then counts in each
    snapshot that it belongs to.
    """
    daily = (events.where(F.col("event_date").between(F.lit(window_cutoff(first, days)), F.lit(last)))
             .groupBy("event_date", "product_id")
             .agg(F.count_if(is_type(VIEW)).alias("views"), F.count_if(is_type(PURCHASE)).alias("purchases"),
                  revenue_sum().alias("revenue")))
    sums = [F.sum("views").alias("views"), F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast("decimal(38,9)").alias("revenue")]
    snapshots = F.sequence(F.greatest(F.col("event_date"), F.lit(first)),
                           F.least(F.date_add("event_date", days), F.lit(last)))
    totals = (daily.withColumn("partition_date", F.explode(snapshots))
              .groupBy("partition_date", "product_id").agg(*sums))
    return (totals.join(products.select("product_id", "category"), "product_id", "left")
            .groupBy("partition_date", "product_id", "category").agg(*sums))


def interaction_ratings(events: DataFrame, as_of: str | dt.date,
                        days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One implicit rating per window event that has a user and a product.

    Repeated events and repeated user-product pairs stay separate rows; the
    rating is 3.0 for a purchase, 1.5 for a cart add and 1.0 otherwise.
    """
    return (window_events(events, as_of, days)
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id", event_weight().alias("rating")))


def purchase_ratings(events: DataFrame, as_of: str | dt.date,
                     days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Purchase-only ratings (3.0 each) for training on buying signals alone."""
    return (window_events(events, as_of, days)
            .where(is_type(PURCHASE) & F.col("user_id").isNotNull()
                   & F.col("product_id").isNotNull())
            .select("user_id", "product_id", F.lit(3.0).alias("rating")))


def latest_row(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row greatest by ``order_cols``.

    Struct comparison orders NULL fields lowest, so a NULL timestamp counts as
    oldest.  ``max`` of a struct is an ordinary hash aggregate with a map-side
    partial stage; no per-key sort or window is needed.
    """
    fields = order_cols + [c for c in value_cols if c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def user_features(events: DataFrame, users: DataFrame, as_of: str | dt.date,
                  days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per user: 30-day totals, active days, distinct products, last event, country, device.

    Events are first reduced to one row per (user, date, product); the two
    distinct counts are then taken over that much smaller table.
    """
    cells = (window_events(events, as_of, days)
             .groupBy("user_id", "event_date", "product_id")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.count_if(is_type(VIEW)).alias("views"),
                  F.count_if(is_type(ADD_TO_CART)).alias("adds"),
                  F.count_if(is_type(PURCHASE)).alias("purchases"),
                  revenue_sum().alias("revenue"),
                  F.max("event_ts").alias("last_event_ts")))
    per_user = (cells.groupBy("user_id")
                .agg(F.sum("events").alias("events"),
                     F.sum("views").alias("views"),
                     F.sum("adds").alias("adds"),
                     F.sum("purchases").alias("purchases"),
                     F.sum("revenue").cast("decimal(38,9)").alias("revenue"),
                     F.count_distinct("event_date").alias("active_days"),
                     F.count_distinct("product_id").alias("distinct_products"),
                     F.max("last_event_ts").alias("last_event_ts")))
    profile = latest_row(users, "user_id", ["created_at", "country", "device_type"],
                         ["country", "device_type"])
    return (per_user.join(profile, on="user_id", how="left")
            .select("user_id", "events", "views", "adds", "purchases", "revenue",
                    "active_days", "distinct_products", "last_event_ts",
                    "country", "device_type"))


def product_features(events: DataFrame, products: DataFrame, as_of: str | dt.date,
                     days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Per product: 30-day views, purchases, revenue, distinct users, conversion, category, brand."""
    cells = (window_events(events, as_of, days)
             .groupBy("product_id", "user_id")
             .agg(F.count_if(is_type(VIEW)).alias("views"),
                  F.count_if(is_type(PURCHASE)).alias("purchases"),
                  revenue_sum().alias("revenue")))
    per_product = (cells.groupBy("product_id")
                   .agg(F.sum("views").alias("views"),
                        F.sum("purchases").alias("purchases"),
                        F.sum("revenue").cast("decimal(38,9)").alias("revenue"),
                        F.count("user_id").alias("distinct_users")))
    current = latest_row(products, "product_id", ["updated_at", "category", "brand"],
                         ["category", "brand"])
    return (per_product.join(current, on="product_id", how="left")
            .select("product_id", "views", "purchases", "revenue", "distinct_users",
                    safe_ratio(F.col("purchases"), F.col("views")).alias("purchase_rate"),
                    "category", "brand"))


def product_reach_approx(events: DataFrame, as_of: str | dt.date,
                         days: int = DEFAULT_WINDOW_DAYS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per product over the window (HyperLogLog++).

    The sketch is merged map-side, so the shuffle carries one sketch per
    product and partition instead of the user IDs themselves.
    """
    return (window_events(events, as_of, days)
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("reach")))


def daily_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event date over the whole history."""
    return (events.where(F.col("event_date").isNotNull())
            .groupBy("event_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users")))


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL over views named like the stored tables, for the default snapshot
# 2025-11-30 (30-day cutoff 2025-10-31).

WINDOW_EVENTS_SQL = "SELECT * FROM fact_events WHERE event_date >= DATE '2025-10-31'"

REVENUE_SQL = ("CAST(sum(CASE WHEN event_type = 'purchase' THEN price * quantity ELSE 0 END) "
               "AS DECIMAL(38,9))")

USER_DAILY_ACTIVITY_SQL = f"""
SELECT user_id, event_date,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       {REVENUE_SQL} AS revenue
FROM ({WINDOW_EVENTS_SQL}) w
GROUP BY user_id, event_date
"""

USER_PRODUCT_INTERACTIONS_SQL = f"""
SELECT user_id, product_id,
       count(*) AS interactions,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       max(event_ts) AS last_event_ts,
       DATE '2025-11-30' AS partition_date
FROM ({WINDOW_EVENTS_SQL}) w
GROUP BY user_id, product_id
"""


def popularity_sql(cutoff: str = "2025-10-31") -> str:
    """Popularity rows of window events dated on or after ``cutoff``."""
    return f"""
SELECT e.product_id, p.category,
       count(*) FILTER (WHERE e.event_type = 'view') AS views,
       count(*) FILTER (WHERE e.event_type = 'purchase') AS purchases,
       CAST(sum(CASE WHEN e.event_type = 'purchase' THEN e.price * e.quantity ELSE 0 END)
            AS DECIMAL(38,9)) AS revenue,
       DATE '2025-11-30' AS partition_date
FROM fact_events e LEFT JOIN dim_products p ON e.product_id = p.product_id
WHERE e.event_date >= DATE '{cutoff}'
GROUP BY e.product_id, p.category
"""


PRODUCT_POPULARITY_SQL = popularity_sql()

POPULARITY_HISTORY_SQL = """
SELECT CAST(s.day AS DATE) AS partition_date, e.product_id, p.category,
       count(*) FILTER (WHERE e.event_type = 'view') AS views,
       count(*) FILTER (WHERE e.event_type = 'purchase') AS purchases,
       CAST(sum(CASE WHEN e.event_type = 'purchase' THEN e.price * e.quantity ELSE 0 END)
            AS DECIMAL(38,9)) AS revenue
FROM range(DATE '2025-10-31', DATE '2025-12-01', INTERVAL 1 DAY) s(day)
JOIN fact_events e ON e.event_date BETWEEN s.day - INTERVAL 30 DAY AND s.day
LEFT JOIN dim_products p ON e.product_id = p.product_id
GROUP BY s.day, e.product_id, p.category
"""

INTERACTION_RATINGS_SQL = f"""
SELECT user_id, product_id,
       CASE WHEN event_type = 'purchase' THEN 3.0
            WHEN event_type = 'add_to_cart' THEN 1.5
            ELSE 1.0 END::DOUBLE AS rating
FROM ({WINDOW_EVENTS_SQL}) w
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""

PURCHASE_RATINGS_SQL = f"""
SELECT user_id, product_id, 3.0::DOUBLE AS rating
FROM ({WINDOW_EVENTS_SQL}) w
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
"""

USER_FEATURES_SQL = f"""
WITH f AS (
  SELECT user_id,
         count(*) AS events,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {REVENUE_SQL} AS revenue,
         count(DISTINCT event_date) AS active_days,
         count(DISTINCT product_id) AS distinct_products,
         max(event_ts) AS last_event_ts
  FROM ({WINDOW_EVENTS_SQL}) w GROUP BY user_id),
u AS (
  SELECT user_id, country, device_type FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST,
                                 country DESC NULLS LAST, device_type DESC NULLS LAST) AS rn
    FROM dim_users) WHERE rn = 1)
SELECT f.*, u.country, u.device_type FROM f LEFT JOIN u ON f.user_id = u.user_id
"""

PRODUCT_FEATURES_SQL = f"""
WITH f AS (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {REVENUE_SQL} AS revenue,
         count(DISTINCT user_id) AS distinct_users
  FROM ({WINDOW_EVENTS_SQL}) w GROUP BY product_id),
p AS (
  SELECT product_id, category, brand FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST,
                                 category DESC NULLS LAST, brand DESC NULLS LAST) AS rn
    FROM dim_products) WHERE rn = 1)
SELECT f.product_id, f.views, f.purchases, f.revenue, f.distinct_users,
       f.purchases::DOUBLE / NULLIF(f.views, 0)::DOUBLE AS purchase_rate,
       p.category, p.brand
FROM f LEFT JOIN p ON f.product_id = p.product_id
"""

# Exact counts that the estimates above approximate (within 5%, or 1 below 20).
DAILY_ACTIVE_USERS_EXACT_SQL = """
SELECT event_date, count(DISTINCT user_id) AS active_users
FROM fact_events WHERE event_date IS NOT NULL GROUP BY event_date
"""

PRODUCT_REACH_EXACT_SQL = f"""
SELECT product_id, count(DISTINCT user_id) AS reach
FROM ({WINDOW_EVENTS_SQL}) w WHERE product_id IS NOT NULL GROUP BY product_id
"""
