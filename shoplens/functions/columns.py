"""Scalar column expressions used across the feature and serving jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types the feature tables count.  Matching is exact: 'View' or
# 'PURCHASE' are other types.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Ratings of the implicit-feedback view: purchase 3.0, cart add 1.5, else 1.0.
RATING_WEIGHTS = {PURCHASE: 3.0, ADD_TO_CART: 1.5}
DEFAULT_RATING = 1.0

# Look-back of the rolling feature tables, in days before as_of.
DEFAULT_WINDOW_DAYS = 30


def as_date(value: str | dt.date | None) -> dt.date:
    """Accept an ISO date string or a date; None is today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def window_cutoff(as_of: str | dt.date, days: int = DEFAULT_WINDOW_DAYS) -> dt.date:
    """First event date kept by a window of ``days`` days before ``as_of``."""
    return as_date(as_of) - dt.timedelta(days=days)


def in_window(as_of: str | dt.date, days: int = DEFAULT_WINDOW_DAYS,
              date_col: str = "event_date") -> Column:
    """Rolling-window predicate on the bare partition column.

    It keeps ``date_col >= as_of - days`` with no upper bound, so future-dated
    rows count and NULL dates are dropped.  The cutoff is a literal date, which
    lets Spark prune partitions and push the filter into the Parquet scan.
    """
    return F.col(date_col) >= F.lit(window_cutoff(as_of, days))


def is_type(event_type: str, col: str = "event_type") -> Column:
    """Exact event-type test; NULL types count as false in ``count_if``."""
    return F.col(col) == F.lit(event_type)


def exact_product(price_col: str, qty_col: str) -> Column:
    """price * quantity as decimal(38,9) without rounding.

    The whole part and the decimals of the price are multiplied apart, since one
    product of a decimal(38,9) and a bigint would lose decimals.
    """
    price, qty = F.col(price_col), F.col(qty_col).cast("decimal(19,0)")
    whole = F.when(price < 0, F.ceil(price)).otherwise(F.floor(price)).cast("decimal(29,0)")
    decimals = (price % 1).cast("decimal(10,9)")
    return ((whole * qty).cast("decimal(37,9)") + (decimals * qty).cast("decimal(37,9)")).cast("decimal(38,9)")


def purchase_amount(type_col: str = "event_type", price_col: str = "price",
                    qty_col: str = "quantity") -> Column:
    """price * quantity for purchases, 0 for other rows.

    A purchase with a NULL price or quantity yields NULL,
    which ``sum`` skips.
    """
    amount = exact_product(price_col, qty_col)
    return F.when(F.col(type_col) == F.lit(PURCHASE), amount).otherwise(
        F.lit(0).cast("decimal(38,9)"))


def revenue_sum(type_col: str = "event_type", price_col: str = "price",
                qty_col: str = "quantity") -> Column:
    """Exact purchase revenue of a group as decimal(38,9).

    NULL only when every row of the group is a purchase missing its price or
    quantity, because other rows add a literal 0.
    """
    return F.sum(purchase_amount(type_col, price_col, qty_col)).cast("decimal(38,9)")


def event_weight(type_col: str = "event_type") -> Column:
    """Implicit rating of one event: purchase 3.0, cart add 1.5, anything else 1.0."""
    expr = F.when(F.col(type_col) == F.lit(PURCHASE), F.lit(RATING_WEIGHTS[PURCHASE]))
    expr = expr.when(F.col(type_col) == F.lit(ADD_TO_CART), F.lit(RATING_WEIGHTS[ADD_TO_CART]))
    return expr.otherwise(F.lit(DEFAULT_RATING)).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def blend_score(model_score: Column, pop_score: Column, alpha: float) -> Column:
    """alpha * model score + (1 - alpha) * popularity, a missing popularity as 0."""
    # The complement is rounded so that alpha 0.7 weighs popularity by exactly 0.3.
    complement = round(1.0 - float(alpha), 12)
    return (F.lit(float(alpha)) * model_score
            + F.lit(complement) * F.coalesce(pop_score, F.lit(0.0)))
