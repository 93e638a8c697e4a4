"""Sessions derived from pauses, for events that came without a session ID.

A session of one user goes on until the user pauses for longer than a limit.  A crawler can
hold a tenth of all events, so no user's events are sorted in one task: they are cut by the
hour, pauses are found inside every hour, and sessions are carried on from hour to hour over
one small row per user and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PAUSE_MINUTES = 30
_MICROS_PER_MINUTE = 60_000_000


def assign_sessions(events: DataFrame, pause_minutes: int = DEFAULT_PAUSE_MINUTES) -> DataFrame:
    """``events`` with a session ID for every row that lacks one but has a user and a time.

    Such rows of one user belong together until more than ``pause_minutes`` lie between two
    neighbours; rows that came with an ID play no part.  The ID is 'd', the time of the
    session's first row in microseconds, '-' and the user, so running this again changes
    nothing.  All other rows and columns stay as they are.
    """
    pause = pause_minutes * _MICROS_PER_MINUTE
    lacking = F.col("session_id").isNull() & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    at = F.unix_micros("event_ts")
    rows = events.where(lacking).withColumn("_at", at).withColumn("_hour", F.floor(F.col("_at") / (60 * _MICROS_PER_MINUTE)))

    # Inside an hour: a row after a long pause opens a session.  The hour's first row may go on with an older one.
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("_at")
    opens = F.when(F.col("_at") - F.lag("_at").over(in_hour) > pause, F.col("_at"))
    opened = rows.withColumn("_opens", opens).withColumn("_start", F.max("_opens").over(in_hour))

    # From hour to hour: the last session opened before carries on unless the pause between the hours is long.
    hours = opened.groupBy("user_id", "_hour").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.max("_opens").alias("inner"))
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    before = F.lag("last").over(by_hour)
    hours = hours.withColumn("edge", F.when(before.isNull() | (F.col("first") - before > pause), F.col("first")))
    carried = F.last(F.coalesce("inner", "edge"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("user_id", "_hour", F.coalesce("edge", carried).alias("_carried"))

    session = F.concat(F.lit("d"), F.coalesce("_start", "_carried").cast("string"), F.lit("-"), F.col("user_id"))
    derived = opened.join(hours, ["user_id", "_hour"]).withColumn("session_id", session)
    return events.where(~lacking).unionByName(derived.select(*events.columns))


# -- SQL statement of the same result, for checking the job --------------------------------

ASSIGN_SESSIONS_SQL = """
WITH lacking AS (
  SELECT *, epoch_us(event_ts) AS us FROM fact_events
  WHERE session_id IS NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id ORDER BY us) <= 30 * 60000000 THEN 0 ELSE 1 END AS opens
  FROM lacking),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY us, opens DESC ROWS UNBOUNDED PRECEDING) AS number FROM marked)
SELECT event_id, user_id,
       'd' || min(us) OVER (PARTITION BY user_id, number) || '-' || user_id AS session_id,
       product_id, event_type, event_ts, event_date, quantity, price, currency, source, attributes
FROM numbered
UNION ALL
SELECT event_id, user_id, session_id, product_id, event_type, event_ts, event_date, quantity, price, currency, source, attributes
FROM fact_events WHERE NOT (session_id IS NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL)
"""
