"""Declared schemas of the stored tables.

All IDs are strings, money is ``decimal(38,9)`` and ``attributes`` columns hold
JSON text.  Every column is nullable: the tables are filled from client data
that can omit any field.
"""

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_SIMPLE_TYPES = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
}


def _columns(spec: str) -> StructType:
    """Nullable columns from a ``name TYPE, ...`` list (no session needed, unlike fromDDL)."""
    fields = []
    for name, type_name, precision, scale in re.findall(
            r"(\w+) (DECIMAL\((\d+),(\d+)\)|\w+)", spec):
        if precision:
            data_type = DecimalType(int(precision), int(scale))
        else:
            data_type = _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)


EVENT_MESSAGES = _columns(
    "message_id STRING, publish_ts TIMESTAMP, payload BINARY")

FACT_EVENTS = _columns(
    "event_id STRING, user_id STRING, session_id STRING, product_id STRING, "
    "event_type STRING, event_ts TIMESTAMP, event_date DATE, quantity BIGINT, "
    "price DECIMAL(38,9), currency STRING, source STRING, attributes STRING")

DIM_PRODUCTS = _columns(
    "product_id STRING, sku STRING, name STRING, description STRING, category STRING, "
    "brand STRING, price DECIMAL(38,9), currency STRING, image_url STRING, "
    "is_active BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP")

DIM_USERS = _columns(
    "user_id STRING, created_at TIMESTAMP, first_seen_ts TIMESTAMP, email STRING, "
    "country STRING, city STRING, device_type STRING, marketing_opt_in BOOLEAN")

FACT_ORDERS = _columns(
    "order_id STRING, user_id STRING, order_ts TIMESTAMP, order_date DATE, "
    "order_total DECIMAL(38,9), currency STRING, status STRING, payment_method STRING, "
    "attributes STRING")

FACT_ORDER_ITEMS = _columns(
    "order_id STRING, product_id STRING, quantity BIGINT, unit_price DECIMAL(38,9), "
    "currency STRING")

USER_DAILY_ACTIVITY = _columns(
    "user_id STRING, event_date DATE, events BIGINT, views BIGINT, adds BIGINT, "
    "purchases BIGINT, revenue DECIMAL(38,9)")

USER_PRODUCT_INTERACTIONS = _columns(
    "user_id STRING, product_id STRING, interactions BIGINT, purchases BIGINT, "
    "last_event_ts TIMESTAMP, partition_date DATE")

PRODUCT_POPULARITY = _columns(
    "product_id STRING, category STRING, views BIGINT, purchases BIGINT, "
    "revenue DECIMAL(38,9), partition_date DATE")

POPULARITY_HISTORY = _columns(
    "partition_date DATE, product_id STRING, category STRING, views BIGINT, purchases BIGINT, "
    "revenue DECIMAL(38,9)")

CO_VISITATION = _columns(
    "product_a STRING, product_b STRING, co_occurrences BIGINT")

REJECTED_MESSAGES = _columns(
    "message_id STRING, publish_ts TIMESTAMP, payload BINARY, reason STRING")

TABLE_SCHEMAS = {
    "event_messages": EVENT_MESSAGES,
    "fact_events": FACT_EVENTS,
    "dim_products": DIM_PRODUCTS,
    "dim_users": DIM_USERS,
    "fact_orders": FACT_ORDERS,
    "fact_order_items": FACT_ORDER_ITEMS,
}
