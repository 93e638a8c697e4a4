"""Data-quality checks on the event fact table, the dimensions and the orders.

Each check is one aggregation pass with a map-side partial stage; totals used
for shares are scalar subqueries over already-aggregated rows, so no check
gathers the raw table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import exact_product

# Key columns of the event fact table whose NULL share is tracked.
EVENT_KEY_COLUMNS = ["event_id", "user_id", "session_id", "product_id", "event_type",
                     "event_ts", "event_date"]


def _check_time(check_time: str | dt.datetime):
    """The check time as a timestamp literal.

    Give an aware datetime (or text with an offset) so the instant does not
    depend on the session time zone.
    """
    return F.lit(check_time).cast("timestamp")


def dq_daily_counts(events: DataFrame) -> DataFrame:
    """Rows per event_date, NULL date as its own row."""
    return events.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def dq_null_rates(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL rows and NULL share of each key column, from one aggregation pass."""
    columns = columns or EVENT_KEY_COLUMNS
    counts = events.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot("_rows", columns, "column_name", "null_rows")
    return long.select("column_name", "null_rows",
                       F.try_divide(F.col("null_rows").cast("double"),
                                    F.col("_rows").cast("double")).alias("null_rate"))


def dq_event_mix(events: DataFrame) -> DataFrame:
    """Count and share of each exact event_type, NULL as its own row."""
    per_type = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
    total = per_type.select(F.sum("rows")).scalar()
    return per_type.select("event_type", "rows",
                           F.try_divide(F.col("rows").cast("double"), total.cast("double"))
                           .alias("share"))


def dq_recency(events: DataFrame, check_time: str | dt.datetime) -> DataFrame:
    """Newest event time, its lag in whole minutes behind ``check_time``, future and NULL-time rows.

    The lag truncates toward zero and is negative when the newest event is
    later than the check time.
    """
    check = _check_time(check_time)
    summary = events.agg(F.max("event_ts").alias("newest_event_ts"),
                         F.count_if(F.col("event_ts") > check).alias("future_events"),
                         F.count_if(F.col("event_ts").isNull()).alias("null_ts_events"))
    lag = F.expr("(unix_micros(_check) - unix_micros(newest_event_ts)) div 60000000")
    return (summary.withColumn("_check", check)
            .select("newest_event_ts", lag.cast("bigint").alias("lag_minutes"),
                    "future_events", "null_ts_events"))


def dq_results(events: DataFrame, run_date: str | dt.date,
               check_time: str | dt.datetime) -> DataFrame:
    """The four event checks as (run_date, check_name, item, value) rows for the quality log."""
    run = F.lit(run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date))
    daily = dq_daily_counts(events).select(
        F.lit("daily_count").alias("check_name"),
        F.date_format("event_date", "yyyy-MM-dd").alias("item"),
        F.col("rows").cast("double").alias("value"))
    nulls = dq_null_rates(events).select(
        F.lit("null_rate").alias("check_name"), F.col("column_name").alias("item"),
        F.col("null_rate").alias("value"))
    mix = dq_event_mix(events).select(
        F.lit("event_mix").alias("check_name"), F.col("event_type").alias("item"),
        F.col("share").alias("value"))
    recency = dq_recency(events, check_time).select(
        F.explode(F.array(
            F.struct(F.lit("lag_minutes").alias("item"),
                     F.col("lag_minutes").cast("double").alias("value")),
            F.struct(F.lit("future_events").alias("item"),
                     F.col("future_events").cast("double").alias("value")))).alias("r")
    ).select(F.lit("recency").alias("check_name"), "r.item", "r.value")
    return (daily.unionByName(nulls).unionByName(mix).unionByName(recency)
            .select(run.alias("run_date"), "check_name", "item", "value"))


def dim_key_duplicates(products: DataFrame, users: DataFrame) -> DataFrame:
    """Product and user IDs found on two or more dimension rows.

    ``rows`` counts the rows that carry the key and ``distinct_rows`` the
    different versions among them (NULLs equal to each other).  Rows are first
    grouped by all their columns, so exact repeats collapse before the
    per-key count.
    """
    def per_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (versions.groupBy(key)
                .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("rows") >= 2)
                .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key"),
                        "rows", "distinct_rows"))

    return (per_key(products, "product_id", "dim_products")
            .unionByName(per_key(users, "user_id", "dim_users")))


def orders_items_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order_id of either table: stored total, lines, exact line sum and the difference.

    Both tables are tagged and unioned, then aggregated once by order_id: one
    shuffle instead of two aggregations and a full outer join.
    """
    line_amount = exact_product("unit_price", "quantity")
    from_orders = orders.select(
        "order_id", F.lit(1).alias("order_row"), F.col("order_total").alias("total"),
        F.lit(0).alias("line"), F.lit(None).cast("decimal(38,9)").alias("amount"))
    from_items = items.select(
        "order_id", F.lit(0).alias("order_row"), F.lit(None).cast("decimal(38,9)").alias("total"),
        F.lit(1).alias("line"), line_amount.cast("decimal(38,9)").alias("amount"))
    per_order = (from_orders.unionByName(from_items)
                 .groupBy("order_id")
                 .agg(F.sum("order_row").cast("bigint").alias("order_rows"),
                      F.max("total").alias("order_total"),
                      F.sum("line").cast("bigint").alias("lines"),
                      F.sum("amount").cast("decimal(38,9)").alias("lines_total")))
    difference = (F.col("order_total").cast("decimal(37,9)")
                  - F.col("lines_total").cast("decimal(37,9)")).cast("decimal(38,9)")
    return per_order.select("order_id", "order_rows", "order_total", "lines", "lines_total",
                            difference.alias("difference"))


# -- SQL statements of the same results, for checking the jobs -----------------

DQ_DAILY_COUNTS_SQL = "SELECT event_date, count(*) AS rows FROM fact_events GROUP BY event_date"

DQ_NULL_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*)::DOUBLE AS null_rate "
    f"FROM fact_events" for c in EVENT_KEY_COLUMNS)

DQ_EVENT_MIX_SQL = """
SELECT event_type, count(*) AS rows,
       count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS share
FROM fact_events GROUP BY event_type
"""

DQ_RECENCY_SQL = """
SELECT max(event_ts) AS newest_event_ts,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch_us(max(event_ts)))
                  / 60000000.0) AS BIGINT) AS lag_minutes,
       count(*) FILTER (WHERE event_ts > TIMESTAMPTZ '2025-12-01 00:00:00+00') AS future_events,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_ts_events
FROM fact_events
"""

DQ_RESULTS_SQL = f"""
SELECT DATE '2025-11-30' AS run_date, check_name, item, value FROM (
  SELECT 'daily_count' AS check_name, strftime(event_date, '%Y-%m-%d') AS item,
         rows::DOUBLE AS value FROM ({DQ_DAILY_COUNTS_SQL}) d
  UNION ALL SELECT 'null_rate', column_name, null_rate FROM ({DQ_NULL_RATES_SQL}) n
  UNION ALL SELECT 'event_mix', event_type, share FROM ({DQ_EVENT_MIX_SQL}) m
  UNION ALL SELECT 'recency', 'lag_minutes', lag_minutes::DOUBLE FROM ({DQ_RECENCY_SQL}) r
  UNION ALL SELECT 'recency', 'future_events', future_events::DOUBLE FROM ({DQ_RECENCY_SQL}) r
) q
"""

DIM_KEY_DUPLICATES_SQL = """
SELECT 'dim_products' AS table_name, product_id AS key, sum(n)::BIGINT AS rows,
       count(*) AS distinct_rows
FROM (SELECT product_id, count(*) AS n FROM dim_products
      GROUP BY product_id, sku, name, description, category, brand, price, currency,
               image_url, is_active, created_at, updated_at) v
GROUP BY product_id HAVING sum(n) >= 2
UNION ALL
SELECT 'dim_users', user_id, sum(n)::BIGINT, count(*)
FROM (SELECT user_id, count(*) AS n FROM dim_users
      GROUP BY user_id, created_at, first_seen_ts, email, country, city, device_type,
               marketing_opt_in) v
GROUP BY user_id HAVING sum(n) >= 2
"""

ORDERS_ITEMS_CHECK_SQL = """
WITH o AS (SELECT order_id, count(*) AS order_rows, max(order_total) AS order_total
           FROM fact_orders GROUP BY order_id),
i AS (SELECT order_id, count(*) AS lines,
             CAST(sum(unit_price * quantity) AS DECIMAL(38,9)) AS lines_total
      FROM fact_order_items GROUP BY order_id)
SELECT coalesce(o.order_id, i.order_id) AS order_id,
       coalesce(o.order_rows, 0) AS order_rows, o.order_total,
       coalesce(i.lines, 0) AS lines, i.lines_total,
       CAST(o.order_total - i.lines_total AS DECIMAL(38,9)) AS difference
FROM o FULL OUTER JOIN i ON o.order_id = i.order_id
"""
