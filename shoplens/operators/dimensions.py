"""Keeping the event facts and the dimensions consistent.

Deduplication and "newest version wins" merges are per-key ``min``/``max``
aggregates over a struct of the ordering columns followed by the values, a
hash aggregate with a map-side partial stage; a hot key costs one buffer per
partition, never a sort of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(cols: list[str]) -> list[Column]:
    """Struct fields that sort a column ascending with NULLs last."""
    fields = []
    for c in cols:
        fields.append(F.col(c).isNull().alias(f"_null_{c}"))
        fields.append(F.col(c).alias(c))
    return fields


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the one first by event_ts, then the other columns, NULLs last."""
    others = [c for c in events.columns if c not in ("event_id", "event_ts")]
    order = ["event_ts"] + others
    first = F.min(F.struct(*_nulls_last(order))).alias("_first")
    return (events.groupBy("event_id").agg(first)
            .select(*[F.col("event_id") if c == "event_id" else F.col(f"_first.{c}").alias(c)
                      for c in events.columns]))


def current_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the latest ``version_col`` (NULL oldest), then the row last
    by the other columns in table order, NULLs lowest."""
    others = [c for c in df.columns if c not in (key, version_col)]
    latest = F.max(F.struct(*[F.col(c) for c in [version_col] + others])).alias("_latest")
    return (df.groupBy(key).agg(latest)
            .select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c)
                      for c in df.columns]))


def merge_by_key(current: DataFrame | None, updates: DataFrame, key: str,
                 version_col: str | None = None) -> DataFrame:
    """Upsert: every row of ``updates`` plus the rows of ``current`` whose key it lacks.

    With a ``version_col`` the latest version of each key stays, stored or new.
    """
    if current is None:
        return updates
    if version_col:
        return current_versions(updates.unionByName(current.select(*updates.columns)), key, version_col)
    kept = current.join(updates.select(key), key, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def backfill_products(events: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog plus one stub row for each event product it lacks."""
    seen = events.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    missing = seen.join(products.select("product_id"), "product_id", "left_anti")
    stubs = missing.select(*[F.col(f.name) if f.name == "product_id"
                             else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in products.schema.fields])
    return products.unionByName(stubs)


def backfill_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """The user table plus one stub row, with its first event time, per event user it lacks."""
    seen = (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("event_ts").alias("_first_seen")))
    missing = seen.join(users.select("user_id"), "user_id", "left_anti")
    stubs = missing.select(*[F.col("user_id") if f.name == "user_id"
                             else (F.col("_first_seen") if f.name == "first_seen_ts"
                                   else F.lit(None).cast(f.dataType)).alias(f.name)
                             for f in users.schema.fields])
    return users.unionByName(stubs)


# -- SQL statements of the same results, for checking the jobs -----------------

FACT_EVENT_COLUMNS = ("event_id, user_id, session_id, product_id, event_type, event_ts, "
                      "event_date, quantity, price, currency, source, attributes")

DEDUPE_EVENTS_SQL = f"""
SELECT {FACT_EVENT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
      event_ts ASC NULLS LAST, user_id ASC NULLS LAST, session_id ASC NULLS LAST,
      product_id ASC NULLS LAST, event_type ASC NULLS LAST, event_date ASC NULLS LAST,
      quantity ASC NULLS LAST, price ASC NULLS LAST, currency ASC NULLS LAST,
      source ASC NULLS LAST, attributes ASC NULLS LAST) AS rn
  FROM fact_events) WHERE rn = 1
"""

UPSERT_PRODUCTS_SQL = """
SELECT product_id, sku, name, description, category, brand, price, currency, image_url,
       is_active, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      updated_at DESC NULLS LAST, sku DESC NULLS LAST, name DESC NULLS LAST,
      description DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
      price DESC NULLS LAST, currency DESC NULLS LAST, image_url DESC NULLS LAST,
      is_active DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM dim_products) WHERE rn = 1
"""

UPSERT_USERS_SQL = """
SELECT user_id, created_at, first_seen_ts, email, country, city, device_type,
       marketing_opt_in FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      created_at DESC NULLS LAST, first_seen_ts DESC NULLS LAST, email DESC NULLS LAST,
      country DESC NULLS LAST, city DESC NULLS LAST, device_type DESC NULLS LAST,
      marketing_opt_in DESC NULLS LAST) AS rn
  FROM dim_users) WHERE rn = 1
"""

BACKFILL_PRODUCTS_SQL = """
SELECT * FROM dim_products
UNION ALL
SELECT DISTINCT e.product_id, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       NULL::VARCHAR, NULL::DECIMAL(38,9), NULL::VARCHAR, NULL::VARCHAR, NULL::BOOLEAN,
       NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ
FROM fact_events e
WHERE e.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = e.product_id)
"""

BACKFILL_USERS_SQL = """
SELECT * FROM dim_users
UNION ALL
SELECT e.user_id, NULL::TIMESTAMPTZ, min(e.event_ts), NULL::VARCHAR, NULL::VARCHAR,
       NULL::VARCHAR, NULL::VARCHAR, NULL::BOOLEAN
FROM fact_events e
WHERE e.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = e.user_id)
GROUP BY e.user_id
"""
