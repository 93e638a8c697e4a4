"""Credit purchases to the referrer that last brought the buyer to the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import PURCHASE, exact_product, is_type
from shoplens.session import ensure_checkpoint_dir

DEFAULT_LOOKBACK_DAYS = 30
# Purchases without a referrer, and the referrer of visits that name none.
DIRECT = "direct"
_MICROS_PER_HOUR = 3_600_000_000


def with_referrer(events: DataFrame) -> DataFrame:
    """Add ``referrer``, the one that an event's attributes name, or null.

    The attributes must be one JSON object that repeats no key, and the referrer a string
    other than 'direct' and ''.
    """
    # The JSON parser ignores what follows the first value, so the attributes are parsed as the
    # first element of an array whose second one must come out as well.
    mark = F.md5("attributes")
    enclosed = F.concat(F.lit("["), F.col("attributes"), F.lit(',"'), mark, F.lit('"]'))
    # A generator keeps later filters from repeating the parse.
    parsed = events.withColumn("_json", F.explode(F.array(F.try_parse_json(enclosed))))
    found = F.try_variant_get("_json", "$[0].referrer", "variant")
    text = F.try_variant_get("_json", "$[0].referrer", "string")
    named = ((F.try_variant_get("_json", "$[1]", "string") == mark) & (F.schema_of_variant(found) == "STRING")
             & ~text.isin(DIRECT, ""))
    return parsed.withColumn("referrer", F.when(named, text)).drop("_json")


def referrer_attribution(events: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Purchases and revenue per day and referrer: (event_date, referrer, purchases, revenue).

    A purchase is credited to the latest referrer among its user's events of any type up to
    its instant, if that is at most ``lookback_days`` old, else to 'direct'.  Of several at one
    instant the first in alphabetical order counts.  A purchase without a user or a time looks
    only at itself.  Revenue leaves out purchases without a price or quantity.

    Events are first reduced to one row per user, instant and date.  Users are cut by the hour
    and the latest referrer is carried from hour to hour over one small row each, so a crawler's
    events are not sorted in one task.
    """
    ensure_checkpoint_dir(events.sparkSession)
    bought = is_type(PURCHASE)
    alone = F.col("user_id").isNull() | F.col("event_ts").isNull()
    amount = F.when(bought, exact_product("price", "quantity"))
    sums = [F.count_if(bought).alias("purchases"), F.sum(amount).cast("decimal(38,9)").alias("revenue")]
    # Rows that look only at themselves are kept apart by their own referrer.
    rows = (with_referrer(events.select("user_id", "event_ts", "event_date", "event_type", "price", "quantity", "attributes"))
            .where(bought | (F.col("referrer").isNotNull() & ~alone))
            .groupBy(F.when(~alone, F.col("user_id")).alias("user_id"),
                     F.when(~alone, F.unix_micros("event_ts")).alias("at"), "event_date",
                     F.when(alone, F.col("referrer")).alias("own"))
            .agg(F.min("referrer").alias("referrer"), *sums).checkpoint())
    single = rows.where("at is null").select("event_date", F.col("own").alias("referrer"), "purchases", "revenue")

    in_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    shared = F.min("referrer").over(in_hour.rangeBetween(0, 0))
    timed = (rows.where("at is not null").withColumn("hour", F.floor(F.col("at") / _MICROS_PER_HOUR))
             .withColumn("referrer", shared)
             .withColumn("visit", F.when(F.col("referrer").isNotNull(), F.struct("at", "referrer")))
             .withColumn("latest", F.max("visit").over(in_hour)))
    hours = timed.groupBy("user_id", "hour").agg(F.max("visit").alias("visit"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", F.max("visit").over(earlier).alias("carried"))
    credited = timed.where("purchases > 0").join(hours, ["user_id", "hour"]).withColumn("visit", F.coalesce("latest", "carried"))
    recent = F.col("at") - F.col("visit.at") <= lookback_days * 24 * _MICROS_PER_HOUR
    credited = credited.select("event_date", F.when(recent, F.col("visit.referrer")).alias("referrer"), "purchases", "revenue")
    return (credited.unionByName(single)
            .groupBy("event_date", F.coalesce("referrer", F.lit(DIRECT)).alias("referrer"))
            .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast("decimal(38,9)").alias("revenue")))


# -- SQL statement of the same result, for checking the job --------------------------------
# It takes for granted that no attributes repeat a key.

REFERRER_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS id, user_id, event_ts, event_date, event_type, price * quantity AS amount,
         CASE WHEN json_valid(attributes) AND json_type(attributes, '$.referrer') = 'VARCHAR'
              THEN nullif(nullif(json_extract_string(attributes, '$.referrer'), 'direct'), '') END AS referrer
  FROM fact_events),
credited AS (
  SELECT p.id, p.event_date, p.amount,
         CASE WHEN p.user_id IS NULL OR p.event_ts IS NULL THEN any_value(p.referrer)
              ELSE first(v.referrer ORDER BY v.event_ts DESC, v.referrer) END AS referrer
  FROM e p LEFT JOIN e v ON v.user_id = p.user_id AND v.referrer IS NOT NULL
    AND v.event_ts <= p.event_ts AND epoch_us(p.event_ts) - epoch_us(v.event_ts) <= 30 * 86400000000
  WHERE p.event_type = 'purchase' GROUP BY p.id, p.event_date, p.amount, p.user_id, p.event_ts)
SELECT event_date, coalesce(referrer, 'direct') AS referrer, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(38,9)) AS revenue
FROM credited GROUP BY event_date, coalesce(referrer, 'direct')
"""
