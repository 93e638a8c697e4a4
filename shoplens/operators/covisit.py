"""Session co-visitation graph and the similar-items lists built on it.

Co-visitation counts ordered pairs of events of one session: an earlier event
``a`` and a later event ``b`` (ordered by event time, then event_id, then
product_id; not necessarily adjacent) whose whole minutes apart, truncated,
are 0 to 30.  Each pair adds one to (a.product_id, b.product_id); pairs seen
at least ``min_count`` times are kept.

Plan, the same for sessions of any length:

1. Events of one clock minute, whose order needs the full tie-break, are paired one by
   one.  They are first reduced to one row per (session, event_ts, event_id, product_id)
   with its multiplicity ``n``, so repeated deliveries don't multiply in a join; a group
   of ``n`` copies meeting itself gives ``n * (n - 1) / 2`` pairs.  The same rows are
   joined with those 31 clock minutes later, which may lie just outside the band.
2. Events 1 to 30 clock minutes apart are always inside the band and in time
   order, so their pairs are products of per (session, minute, product) counts.
   The counts are joined on (session, 31-minute bucket), with the same and the next
   bucket, which spreads a long session over many keys.
3. Events are shuffled once for each of these steps, by the keys of its joins; only the
   earlier side of a join with a later minute or bucket moves again.
4. Pair counts are summed per product pair with a map-side partial
   aggregate, then filtered by ``min_count``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import DEFAULT_WINDOW_DAYS
from shoplens.operators.features import window_events
from shoplens.operators.ranking import (
    DEFAULT_TOP_K,
    TOP_POPULAR_PRODUCTS_SQL,
    fallback_order,
    top_k,
    top_k_per_key,
)

DEFAULT_MAX_MINUTES = 30
DEFAULT_MIN_COUNT = 2
_MICROS_PER_MINUTE = 60_000_000


def _ordered_before(a_ts: Column, a_eid: Column, a_pid: Column,
                    b_ts: Column, b_eid: Column, b_pid: Column) -> Column:
    """(a_ts, a_eid, a_pid) < (b_ts, b_eid, b_pid) with NULL products ordered first."""
    pid_less = (a_pid.isNull() & b_pid.isNotNull()) | (a_pid < b_pid)
    return ((a_ts < b_ts)
            | ((a_ts == b_ts) & (a_eid < b_eid))
            | ((a_ts == b_ts) & (a_eid == b_eid) & F.coalesce(pid_less, F.lit(False))))


def _timed_events(events: DataFrame) -> DataFrame:
    """The rows that can pair, with their time in microseconds and whole minutes."""
    # Keys that are never null get no filters of their own, so all joins can share one shuffle.
    us = F.coalesce(F.unix_micros("event_ts"), F.lit(0))
    return (events.where(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
            .select("session_id", "event_ts", "event_id", "product_id", us.alias("us"),
                    F.floor(us / F.lit(_MICROS_PER_MINUTE)).alias("minute"))
            .withColumn("minute", F.coalesce("minute", F.lit(0))))


def _partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Given by hand, small partitions are not merged: few events can make very many pairs.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _close_pairs(timed: DataFrame, max_minutes: int) -> DataFrame:
    """Pairs of events of one clock minute, or ``max_minutes + 1`` clock minutes apart."""
    groups = (timed.repartition(_partitions(timed), "session_id", "minute")
              .groupBy("session_id", "minute", "event_ts", "us", "event_id", "product_id").agg(F.count(F.lit(1)).alias("n")))

    def side(prefix: str) -> list[Column]:
        return [F.col("event_ts").alias(f"{prefix}_ts"), F.col("event_id").alias(f"{prefix}_eid"),
                F.col("product_id").alias(f"{prefix}_pid"), F.col("n").alias(f"{prefix}_n")]

    ordered = _ordered_before(F.col("a_ts"), F.col("a_eid"), F.col("a_pid"),
                              F.col("b_ts"), F.col("b_eid"), F.col("b_pid"))
    same = ((F.col("a_ts") == F.col("b_ts")) & F.col("a_eid").eqNullSafe(F.col("b_eid"))
            & F.col("a_pid").eqNullSafe(F.col("b_pid")))
    pairs = F.when(same, F.expr("(a_n * (a_n - 1)) div 2")).otherwise(F.col("a_n") * F.col("b_n"))
    within = (groups.select("session_id", "minute", *side("a"))
              .join(groups.select("session_id", "minute", *side("b")), ["session_id", "minute"])
              .where(ordered | (same & (F.col("a_n") > 1)))
              .select(F.col("a_pid").alias("product_a"), F.col("b_pid").alias("product_b"), pairs.cast("bigint").alias("pairs")))
    earlier = groups.select("session_id", (F.col("minute") + max_minutes + 1).alias("minute"), F.col("us").alias("a_us"),
                            F.col("product_id").alias("product_a"), F.col("n").alias("a_n"))
    later = groups.select("session_id", "minute", F.col("us").alias("b_us"), F.col("product_id").alias("product_b"), F.col("n").alias("b_n"))
    in_band = (F.col("b_us") - F.col("a_us")) < F.lit((max_minutes + 1) * _MICROS_PER_MINUTE)
    across = (earlier.join(later, ["session_id", "minute"]).where(in_band)
              .select("product_a", "product_b", (F.col("a_n") * F.col("b_n")).alias("pairs")))
    return within.unionByName(across)


def _counted_pairs(timed: DataFrame, max_minutes: int) -> DataFrame:
    """Pairs of events 1 to ``max_minutes`` clock minutes apart, from counts per minute."""
    bucket = F.coalesce(F.floor(F.col("minute") / F.lit(max_minutes + 1)), F.lit(0))
    counts = (timed.select("session_id", "minute", "product_id", bucket.alias("bucket"))
              .repartition(_partitions(timed), "session_id", "bucket")
              .groupBy("session_id", "bucket", "minute", "product_id").agg(F.count(F.lit(1)).alias("n")))
    later = counts.select("session_id", "bucket", F.col("minute").alias("b_minute"),
                          F.col("product_id").alias("product_b"), F.col("n").alias("b_n"))
    apart = F.col("b_minute") - F.col("a_minute")

    def pairs(buckets_later: int) -> DataFrame:
        met = F.col("bucket") + buckets_later if buckets_later else F.col("bucket")
        earlier = counts.select("session_id", met.alias("bucket"), F.col("minute").alias("a_minute"),
                                F.col("product_id").alias("product_a"), F.col("n").alias("a_n"))
        return (earlier.join(later, ["session_id", "bucket"]).where(apart.between(1, max_minutes))
                .select("product_a", "product_b", (F.col("a_n") * F.col("b_n")).alias("pairs")))

    return pairs(0).unionByName(pairs(1))


def session_pair_counts(events: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """(product_a, product_b, pairs) for every in-band ordered pair of ``events``.

    ``events`` are the rows to pair (already windowed).  Rows without a session
    or an event time pair with nothing.  Sum the result by product pair for the
    graph.
    """
    timed = _timed_events(events)
    return _close_pairs(timed, max_minutes).unionByName(_counted_pairs(timed, max_minutes))


def co_visitation(events: DataFrame, as_of: str | dt.date, days: int = DEFAULT_WINDOW_DAYS,
                  max_minutes: int = DEFAULT_MAX_MINUTES,
                  min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The co-visitation edge list (product_a, product_b, co_occurrences) of the window."""
    pairs = session_pair_counts(window_events(events, as_of, days), max_minutes)
    return (pairs.groupBy("product_a", "product_b")
            .agg(F.sum("pairs").cast("bigint").alias("co_occurrences"))
            .where(F.col("co_occurrences") >= F.lit(min_count)))


def similar_items(co_visits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """For every product_a, its ``k`` most co-visited later products.

    Ties go to the smaller similar product, NULL first.
    """
    order = [F.col("co_occurrences").desc(), F.col("product_b").asc_nulls_first()]
    rows = co_visits.where(F.col("product_a").isNotNull())
    return (top_k_per_key(rows, ["product_a"], order, k)
            .select(F.col("product_a").alias("product_id"), "rank",
                    F.col("product_b").alias("similar_product"), "co_occurrences"))


def similar_items_with_fallback(co_visits: DataFrame, products: DataFrame,
                                popularity: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Similar items for every catalog product, the popular list where it has no pairs.

    The popular list is a bounded k-row array computed once as a scalar
    subquery and attached to the products without pairs; nothing is
    replicated per product beyond those k entries.
    """
    covisit = similar_items(co_visits, k).withColumn("source", F.lit("covisit"))
    catalog = products.select("product_id").distinct()
    without_pairs = catalog.join(covisit.select("product_id").distinct(), "product_id", "left_anti")
    popular = (top_k(popularity, fallback_order(), k)
               .select(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("l"))
               .scalar())
    fallback = (without_pairs
                .select("product_id", F.explode(popular).alias("p"))
                .select("product_id", F.col("p.rank").alias("rank"),
                        F.col("p.product_id").alias("similar_product"),
                        F.lit(None).cast("bigint").alias("co_occurrences"),
                        F.lit("popular").alias("source")))
    with_pairs = covisit.join(catalog, "product_id", "left_semi")
    return with_pairs.unionByName(fallback)


# -- SQL statements of the same results, for checking the jobs -----------------
# DuckDB SQL for the default snapshot 2025-11-30.  It numbers the events of a
# session and pairs them by row number, the direct form of the definition; the
# band is measured in microseconds because DuckDB's minute difference counts
# minute boundaries instead of truncating.

CO_VISITATION_SQL = """
WITH s AS (
  SELECT session_id, product_id, epoch_us(event_ts) AS us,
         row_number() OVER (PARTITION BY session_id
                            ORDER BY event_ts, event_id, product_id NULLS FIRST) AS rn
  FROM fact_events
  WHERE event_date >= DATE '2025-10-31' AND session_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_occurrences
FROM s a JOIN s b
  ON a.session_id = b.session_id AND a.rn < b.rn
 AND b.us - a.us >= 0 AND b.us - a.us < 31 * 60000000
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 2
"""

SIMILAR_ITEMS_SQL = f"""
SELECT product_a AS product_id,
       CAST(row_number() OVER (PARTITION BY product_a
                               ORDER BY co_occurrences DESC, product_b ASC NULLS FIRST)
            AS INTEGER) AS rank,
       product_b AS similar_product, co_occurrences
FROM ({CO_VISITATION_SQL}) cv
WHERE product_a IS NOT NULL
QUALIFY rank <= 10
"""


SIMILAR_ITEMS_WITH_FALLBACK_SQL = f"""
WITH si AS ({SIMILAR_ITEMS_SQL}),
cat AS (SELECT DISTINCT product_id FROM dim_products),
pop AS ({TOP_POPULAR_PRODUCTS_SQL})
SELECT c.product_id, si.rank, si.similar_product, si.co_occurrences, 'covisit' AS source
FROM cat c JOIN si ON c.product_id = si.product_id
UNION ALL
SELECT c.product_id, pop.rank, pop.product_id AS similar_product,
       CAST(NULL AS BIGINT) AS co_occurrences, 'popular' AS source
FROM cat c CROSS JOIN pop
WHERE NOT EXISTS (SELECT 1 FROM si WHERE si.product_id = c.product_id)
"""
