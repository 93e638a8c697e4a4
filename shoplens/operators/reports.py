"""Dashboard and marketing reports over events, orders and customers."""

from __future__ import annotations

import datetime as dt
from itertools import product as combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ADD_TO_CART, PURCHASE, VIEW, as_date, exact_product, is_type, revenue_sum
from shoplens.operators.dimensions import UPSERT_PRODUCTS_SQL, UPSERT_USERS_SQL, current_versions


def _money(total: Column) -> Column:
    return total.cast("decimal(38,9)")


def sales_cube(events: DataFrame, products: DataFrame) -> DataFrame:
    """Totals by every combination of event date, category and traffic source.

    Returns (by_date, by_category, by_source, event_date, category, source, events, users,
    views, purchases, revenue); the first three tell what a row is split by, and a column not
    split by is null.  The category is that of the product's current catalog row.

    Sums are expanded to the eight splits from one row per date, category and source.  Users
    are counted exactly: all events of a user meet in one task, which gives one row for each
    group that the user occurs in, and these rows are added up.
    """
    catalog = current_versions(products, "product_id", "updated_at").select("product_id", "category")
    sums = [F.sum(c).alias(c) for c in ("events", "views", "purchases")] + [_money(F.sum("revenue")).alias("revenue")]
    names = {"by_date": "event_date", "by_category": "category", "by_source": "source"}
    keys = [*names, *names.values()]
    splits = list(combinations([True, False], repeat=3))

    def group(split: tuple[bool, ...]) -> Column:
        return F.struct(*[F.lit(on).alias(flag) for flag, on in zip(names, split)],
                        *[F.when(F.lit(on), F.col(name)).alias(name) for name, on in zip(names.values(), split)])

    per_product = events.groupBy("event_date", "source", "product_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(PURCHASE)).alias("purchases"), revenue_sum().alias("revenue"))
    cells = per_product.join(catalog, "product_id", "left").groupBy(*names.values()).agg(*sums)
    totals = cells.withColumn("group", F.explode(F.array(*map(group, splits)))).select(
        "group.*", "events", F.lit(0).cast("long").alias("users"), "views", "purchases", "revenue")
    active = (events.where("user_id is not null").select("user_id", "product_id", "event_date", "source")
              .join(catalog, "product_id", "left").select("user_id", *names.values()).repartition("user_id"))
    groups = active.groupBy("user_id").agg(*[F.collect_set(group(s)).alias(f"split_{i}") for i, s in enumerate(splits)])
    none = F.lit(0).cast("long")
    users = groups.select(F.explode(F.concat(*[f"split_{i}" for i in range(len(splits))])).alias("group")).select(
        "group.*", none.alias("events"), F.lit(1).cast("long").alias("users"), none.alias("views"), none.alias("purchases"),
        _money(F.lit(None)).alias("revenue"))
    return (totals.unionByName(users).groupBy(*keys).agg(*sums, F.sum("users").alias("users"))
            .select(*keys, "events", "users", "views", "purchases", "revenue"))


def retention_cohorts(events: DataFrame, first_monday: dt.date, last_sunday: dt.date) -> DataFrame:
    """How many of the users first active in a week come back in each later week of the period.

    Returns (cohort_week, week_number, cohort_users, active_users, retention), also for weeks in
    which nobody came back.  Events without a user or a date in the period don't count.
    """
    weeks = ((last_sunday - first_monday).days + 1) // 7
    week = F.floor(F.datediff("event_date", F.lit(first_monday)) / 7).cast("int")
    active = events.where(F.col("event_date").between(F.lit(first_monday), F.lit(last_sunday)) & F.col("user_id").isNotNull())
    # A user has one set of active weeks, no longer than the period.
    users = active.groupBy("user_id").agg(F.collect_set(week).alias("weeks")).withColumn("cohort", F.array_min("weeks"))
    back = users.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = back.where("cohort = week").select("cohort", F.col("active_users").alias("cohort_users"))
    grid = cohorts.withColumn("week", F.explode(F.sequence(F.col("cohort"), F.lit(weeks - 1))))
    count = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.join(back, ["cohort", "week"], "left").select(
        F.date_add(F.lit(first_monday), F.col("cohort") * 7).alias("cohort_week"), (F.col("week") - F.col("cohort")).alias("week_number"),
        "cohort_users", count.alias("active_users"), (count / F.col("cohort_users")).alias("retention"))


def order_funnel(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, purchase events and their revenue against completed orders and their totals.

    Returns (day, purchase_events, purchase_revenue, completed_orders, orders_total, difference).
    Repeated rows count once.  An order is completed if any of its rows says so; it counts on the
    earliest date of those rows with their largest total.  A null day has a row of its own.
    """
    # Grouping by all columns drops repeated rows before the shuffle and spreads a hot day.
    purchases = events.where(is_type(PURCHASE)).distinct()
    bought = purchases.groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchase_events"), _money(F.sum(exact_product("price", "quantity"))).alias("purchase_revenue"))
    completed = (orders.where("status = 'completed'").groupBy("order_id")
                 .agg(F.min("order_date").alias("day"), F.max("order_total").alias("total")))
    ordered = completed.groupBy("day").agg(F.count(F.lit(1)).alias("completed_orders"), _money(F.sum("total")).alias("orders_total"))
    both = bought.alias("b").join(ordered.alias("o"), F.col("b.day").eqNullSafe(F.col("o.day")), "full")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return both.select(F.coalesce("b.day", "o.day").alias("day"), count("purchase_events"), "purchase_revenue", count("completed_orders"),
                       "orders_total", _money(F.col("purchase_revenue") - F.col("orders_total")).alias("difference"))


def abandoned_carts(events: DataFrame, users: DataFrame, products: DataFrame, check_time: dt.datetime,
                    since: str | dt.date) -> DataFrame:
    """Products left in the carts of users who agreed to marketing: (user_id, email, product_id, name, added_ts).

    A product is in the cart if it was added on or after ``since`` and neither bought nor removed
    at or after the last such add.  Events after ``check_time`` don't count.
    """
    known = events.where((F.col("event_ts") <= F.lit(check_time)) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    added = F.max(F.when(is_type(ADD_TO_CART) & (F.col("event_date") >= F.lit(as_date(since))), F.col("event_ts")))
    gone = F.max(F.when(F.col("event_type").isin(PURCHASE, "remove_from_cart"), F.col("event_ts")))
    left = (known.groupBy("user_id", "product_id").agg(added.alias("added_ts"), gone.alias("gone_ts"))
            .where("added_ts is not null and (gone_ts is null or gone_ts < added_ts)"))
    reachable = current_versions(users, "user_id", "created_at").where("marketing_opt_in and email is not null").select("user_id", "email")
    catalog = current_versions(products, "product_id", "updated_at").select("product_id", "name")
    return left.join(reachable, "user_id").join(catalog, "product_id", "left").select("user_id", "email", "product_id", "name", "added_ts")


def customer_value(orders: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 by how recently, how often and for how much they ordered.

    Returns (user_id, last_order_ts, orders, spent, recency_score, frequency_score, spend_score).
    An order counts once per user, with the latest time and largest total of its completed rows.
    A score is 1 plus five times the share of customers with a lower value, rounded down.

    The number of customers below each value comes from running totals over the distinct values:
    first inside ranges of values, then over one row per range, so no task holds all customers.
    """
    completed = orders.where("status = 'completed' and user_id is not null").groupBy("user_id", "order_id").agg(
        F.max("order_ts").alias("order_ts"), F.max("order_total").alias("total"))
    customers = completed.groupBy("user_id").agg(
        F.max("order_ts").alias("last_order_ts"), F.count(F.lit(1)).alias("orders"),
        _money(F.coalesce(F.sum("total"), F.lit(0))).alias("spent"))
    total = customers.select(F.count(F.lit(1))).scalar()
    scored = customers
    for value, score in (("last_order_ts", "recency_score"), ("orders", "frequency_score"), ("spent", "spend_score")):
        scored = scored.join(_lower_counts(customers, value), value).withColumn(score, (1 + F.floor(5 * F.col("lower") / total)).cast("int")).drop("lower")
    return scored.select("user_id", "last_order_ts", "orders", "spent", "recency_score", "frequency_score", "spend_score")


def _lower_counts(df: DataFrame, value: str) -> DataFrame:
    """(value, lower): for each distinct value, how many rows of ``df`` have a lower one."""
    from shoplens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).orderBy(value)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per partition.
    parts = counts.groupBy("part").agg(F.sum("n").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(F.broadcast(parts), "part").select(
        value, (F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("lower"))


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL over views named like the stored tables, for the default snapshot 2025-11-30.

SALES_CUBE_SQL = f"""
WITH e AS (
  SELECT e.*, p.category FROM fact_events e LEFT JOIN ({UPSERT_PRODUCTS_SQL}) p ON e.product_id = p.product_id)
SELECT grouping(event_date) = 0 AS by_date, grouping(category) = 0 AS by_category, grouping(source) = 0 AS by_source,
       event_date, category, source, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN price * quantity ELSE 0 END) AS DECIMAL(38,9)) AS revenue
FROM e GROUP BY CUBE (event_date, category, source)
"""

RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM fact_events
  WHERE event_date BETWEEN DATE '2025-09-29' AND DATE '2025-11-30' AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_users, CAST(unnest(range(0, (DATE '2025-11-30' - cohort_week) // 7 + 1)) AS INTEGER) AS week_number FROM sizes),
back AS (SELECT cohort_week, (week - cohort_week) // 7 AS week_number, count(*) AS active_users
         FROM active JOIN cohorts USING (user_id) GROUP BY ALL)
SELECT g.cohort_week, g.week_number, cohort_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0)::DOUBLE / cohort_users AS retention
FROM grid g LEFT JOIN back b ON g.cohort_week = b.cohort_week AND g.week_number = b.week_number
"""

ORDER_FUNNEL_SQL = """
WITH bought AS (
  SELECT event_date AS day, count(*) AS purchase_events, CAST(sum(price * quantity) AS DECIMAL(38,9)) AS purchase_revenue
  FROM (SELECT DISTINCT * FROM fact_events WHERE event_type = 'purchase') GROUP BY event_date),
ordered AS (
  SELECT day, count(*) AS completed_orders, CAST(sum(total) AS DECIMAL(38,9)) AS orders_total
  FROM (SELECT order_id, min(order_date) AS day, max(order_total) AS total FROM fact_orders
        WHERE status = 'completed' GROUP BY order_id) GROUP BY day)
SELECT coalesce(b.day, o.day) AS day, coalesce(purchase_events, 0) AS purchase_events, purchase_revenue,
       coalesce(completed_orders, 0) AS completed_orders, orders_total,
       CAST(purchase_revenue - orders_total AS DECIMAL(38,9)) AS difference
FROM bought b FULL JOIN ordered o ON b.day IS NOT DISTINCT FROM o.day
"""

ABANDONED_CARTS_SQL = f"""
WITH known AS (
  SELECT * FROM fact_events WHERE event_ts <= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND user_id IS NOT NULL AND product_id IS NOT NULL),
added AS (
  SELECT user_id, product_id, max(event_ts) AS added_ts FROM known
  WHERE event_type = 'add_to_cart' AND event_date >= DATE '2025-10-31' GROUP BY user_id, product_id)
SELECT a.user_id, u.email, a.product_id, p.name, a.added_ts
FROM added a JOIN ({UPSERT_USERS_SQL}) u ON u.user_id = a.user_id AND u.marketing_opt_in AND u.email IS NOT NULL
LEFT JOIN ({UPSERT_PRODUCTS_SQL}) p ON p.product_id = a.product_id
WHERE NOT EXISTS (
  SELECT 1 FROM known k WHERE k.user_id = a.user_id AND k.product_id = a.product_id
    AND k.event_type IN ('purchase', 'remove_from_cart') AND k.event_ts >= a.added_ts)
"""

CUSTOMER_VALUE_SQL = """
WITH c AS (
  SELECT user_id, max(order_ts) AS last_order_ts, count(*) AS orders, CAST(coalesce(sum(total), 0) AS DECIMAL(38,9)) AS spent
  FROM (SELECT user_id, order_id, max(order_ts) AS order_ts, max(order_total) AS total FROM fact_orders
        WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY user_id, order_id) GROUP BY user_id)
SELECT user_id, last_order_ts, orders, spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
