"""Accounts that crawl the shop instead of shopping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ADD_TO_CART, PURCHASE
from shoplens.operators.features import window_events

# How far, in standard deviations, an account's cart adds and purchases must lie below what
# its number of events lets expect, and the largest share of the usual rate it may still reach.
DEFAULT_DEVIATIONS = 6.0
DEFAULT_RATE_SHARE = 0.25


def find_crawlers(events: DataFrame, as_of: str | dt.date | None = None, deviations: float = DEFAULT_DEVIATIONS,
                  rate_share: float = DEFAULT_RATE_SHARE) -> DataFrame:
    """Accounts that look at far more than they buy: (user_id, events, products, buying_events, expected, event_share).

    Buying events are cart adds and purchases of the 30 days before ``as_of``.  The usual rate is
    the mean of the accounts' own rates, so that one crawler with a third of all events doesn't
    lower it.  An account is a crawler if its buying events stay below ``rate_share`` of the
    ``expected`` number and too far below it for chance, which takes some 100 events: accounts
    with few events are never listed.  ``event_share`` is the account's share of all events.
    """
    buying = F.count_if(F.col("event_type").isin(ADD_TO_CART, PURCHASE))
    per_product = (window_events(events, as_of).where("user_id is not null").groupBy("user_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("events"), buying.alias("buying_events")))
    accounts = per_product.groupBy("user_id").agg(
        F.sum("events").alias("events"), F.count("product_id").alias("products"), F.sum("buying_events").alias("buying_events"))
    rate = accounts.select(F.avg(F.col("buying_events") / F.col("events"))).scalar()
    total = accounts.select(F.sum("events")).scalar()
    expected = F.col("events") * rate
    missing = expected - F.col("buying_events")
    crawls = (F.col("buying_events") <= rate_share * expected) & (missing > deviations * F.sqrt(expected * (1 - rate)))
    return accounts.where(crawls).select("user_id", "events", "products", "buying_events", expected.alias("expected"),
                                         (F.col("events") / total).alias("event_share"))


def without_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """The events of everyone but ``accounts``; events without a user stay."""
    return events.join(accounts.select("user_id"), "user_id", "left_anti").select(*events.columns)
