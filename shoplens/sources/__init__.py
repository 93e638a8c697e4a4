"""Table schemas, readers and writers."""

from shoplens.sources.schemas import (
    CO_VISITATION,
    DIM_PRODUCTS,
    DIM_USERS,
    EVENT_MESSAGES,
    FACT_EVENTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT_POPULARITY,
    USER_DAILY_ACTIVITY,
    USER_PRODUCT_INTERACTIONS,
)
from shoplens.sources.tables import read_table, table_path

__all__ = [
    "CO_VISITATION",
    "DIM_PRODUCTS",
    "DIM_USERS",
    "EVENT_MESSAGES",
    "FACT_EVENTS",
    "FACT_ORDER_ITEMS",
    "FACT_ORDERS",
    "PRODUCT_POPULARITY",
    "USER_DAILY_ACTIVITY",
    "USER_PRODUCT_INTERACTIONS",
    "read_table",
    "table_path",
]
