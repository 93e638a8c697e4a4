"""Parsing raw event messages into typed fact rows, with a reason for every reject.

A few staged projections of built-in expressions, shared by the batch parser
and the streaming ingest: the payload bytes are checked as strict UTF-8, parsed once
into a VARIANT (which refuses repeated keys), and each field is type-checked
and extracted from the variant.  Because a variant distinguishes an absent key
from an explicit JSON null, the defaults that depend on it (quantity 1 and
attributes ``{}`` only when absent) are exact.  No Python runs per row.

Field rules:

* ``event_id``: a non-empty string is kept; absent, null, ``""``, ``0`` or
  ``false`` get a fresh random UUID; anything else rejects.
* ``user_id``, ``session_id``, ``product_id``, ``event_type``, ``currency``,
  ``source``: strings copied unchanged, or NULL when absent or null.
* ``event_ts``: ``YYYY-MM-DDTHH:MM:SS[.digits]`` ending in ``Z`` or ``±HH:MM``
  gives that instant; ``event_date`` is its first ten characters, the date on
  the client's own clock.  Absent or null gives NULL for both.
* ``quantity``: a JSON integer; absent gives 1, null gives NULL.
* ``price``: a JSON number kept exactly as decimal(38,9); more than nine
  decimals rejects.
* ``attributes``: any JSON, stored as JSON text; absent gives ``{}``, null
  gives ``null``.
* Unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_FIELDS = ["user_id", "session_id", "product_id", "event_type", "currency", "source"]

FACT_COLUMNS = ["event_id", "user_id", "session_id", "product_id", "event_type", "event_ts",
                "event_date", "quantity", "price", "currency", "source", "attributes"]

# Accepted event time text: date, 'T', time with optional fraction, then Z or an offset.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# A number with more than nine decimals under the key "price", as written in the payload.
_LONG_PRICE = r'"price"[ \t\n\r]*:[ \t\n\r]*-?\d+\.\d{10,}(?![\deE])'

# JSON insignificant white space around the payload.
_JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"


FIELDS = ["event_id"] + STRING_FIELDS + ["event_ts", "quantity", "price", "attributes"]


def _present(f: Column) -> Column:
    """The key exists and is not JSON null."""
    return f.isNotNull() & ~F.is_variant_null(f)


def _kind(name: str) -> Column:
    return F.col(f"_k_{name}")


def _value(name: str) -> Column:
    return F.col(f"_f_{name}")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with every parsed fact column and ``_reason`` (NULL when it parses).

    The work is staged in successive projections (text, variant, fields,
    field types, typed values) so that each value is computed once per row:
    Spark keeps projections apart when merging them would repeat a
    non-trivial expression.
    """
    keep = ["message_id", "publish_ts", "payload"]
    text = messages.select(*keep, F.try_validate_utf8(F.col("payload").cast("string"))
                           .alias("_text"))
    body = F.regexp_replace(F.col("_text"), _JSON_SPACE, "")
    # The JSON parser ignores what follows the first value.  So the payload is parsed as the
    # first element of an array, and a mark behind it must come out as the second.
    mark = F.md5("payload")
    enclosed = F.concat(F.lit("["), F.col("_text"), F.lit(',"'), mark, F.lit('"]'))
    # The variant comes out of a one-element generator: a later filter on the
    # parse result (such as routing rejects) cannot then be rewritten into an
    # expression that repeats the JSON parse, so each payload is parsed once.
    parsed = text.select(*keep, "_text",
                         F.explode(F.array(F.try_parse_json(enclosed))).alias("_all"), mark.alias("_mark"),
                         (F.startswith(body, F.lit("{")) & F.endswith(body, F.lit("}")))
                         .alias("_braced"))
    parsed = parsed.select(*keep, "_text", F.try_variant_get("_all", "$[0]", "variant").alias("_v"),
                           (F.col("_braced") & F.coalesce(
                               F.try_variant_get("_all", "$[1]", "string") == F.col("_mark"), F.lit(False)))
                           .alias("_braced"))
    fields = parsed.select(*keep, "_text", "_v", "_braced",
                           *[F.try_variant_get(F.col("_v"), f"$.{n}", "variant").alias(f"_f_{n}")
                             for n in FIELDS])
    kinds = fields.select("*", *[F.schema_of_variant(_value(n)).alias(f"_k_{n}")
                                 for n in FIELDS if n != "attributes"])

    failures: list[Column] = []
    out: dict[str, Column] = {}

    # event_id: a non-empty string is kept; absent, null, "", 0 or false get a UUID.
    eid, eid_kind = _value("event_id"), _kind("event_id")
    eid_text = F.try_variant_get(eid, "$", "string")
    falsy = (~_present(eid)
             | ((eid_kind == "STRING") & (eid_text == ""))
             | ((eid_kind == "BOOLEAN") & ~F.try_variant_get(eid, "$", "boolean"))
             | ((eid_kind.isin("BIGINT", "DOUBLE") | F.startswith(eid_kind, F.lit("DECIMAL")))
                & (F.try_variant_get(eid, "$", "double") == 0)))
    failures.append(F.when(~(falsy | (eid_kind == "STRING")), F.lit("event_id is not a string")))
    out["event_id"] = F.when(falsy, F.uuid()).otherwise(eid_text)

    for name in STRING_FIELDS:
        ok = ~_present(_value(name)) | (_kind(name) == "STRING")
        failures.append(F.when(~ok, F.lit(f"{name} is not a string")))
        out[name] = F.try_variant_get(_value(name), "$", "string")

    ts, ts_kind = _value("event_ts"), _kind("event_ts")
    ts_text = F.try_variant_get(ts, "$", "string")
    ts_form = (ts_kind == "STRING") & ts_text.rlike(EVENT_TS_PATTERN)
    ts_value = ts_text.try_cast("timestamp")
    day = F.substring(ts_text, 1, 10).try_cast("date")
    ts_ok = ~_present(ts) | (ts_form & ts_value.isNotNull() & day.isNotNull())
    failures.append(F.when(~ts_ok, F.lit("event_ts is not an ISO-8601 time with a zone")))
    out["event_ts"] = F.when(ts_form, ts_value)
    out["event_date"] = F.when(ts_form, day)

    qty = _value("quantity")
    qty_ok = ~_present(qty) | (_kind("quantity") == "BIGINT")
    failures.append(F.when(~qty_ok, F.lit("quantity is not an integer")))
    out["quantity"] = F.when(qty.isNull(), F.lit(1).cast("bigint")).otherwise(
        F.try_variant_get(qty, "$", "bigint"))

    price, price_kind = _value("price"), _kind("price")
    price_value = F.try_variant_get(price, "$", "decimal(38,9)")
    scale = F.regexp_extract(price_kind, r"^DECIMAL\(\d+,(\d+)\)$", 1)
    short = ~F.col("_text").rlike(_LONG_PRICE)
    exact = ((price_kind == "BIGINT")
             | (F.startswith(price_kind, F.lit("DECIMAL")) & (scale.try_cast("int") <= 9))
             | ((price_kind == "DOUBLE") & short
                & (price_value.cast("double") == F.try_variant_get(price, "$", "double"))))
    price_ok = ~_present(price) | (exact & price_value.isNotNull())
    failures.append(F.when(~price_ok, F.lit("price is not a number with at most 9 decimals")))
    out["price"] = price_value

    attrs = _value("attributes")
    out["attributes"] = F.when(attrs.isNull(), F.lit("{}")).otherwise(F.to_json(attrs))

    field_reason = F.concat_ws("; ", *failures)
    reason = (F.when(F.col("_text").isNull(), F.lit("payload is not valid UTF-8"))
              .when(F.col("_v").isNull(), F.lit("payload is not valid JSON or repeats a key"))
              .when(~F.col("_braced"), F.lit("payload is not a single JSON object"))
              .when(field_reason != "", field_reason))
    return kinds.select(*keep, *[out[c].alias(c) for c in FACT_COLUMNS], reason.alias("_reason"))


def parsed_events(parsed: DataFrame, keep_message_id: bool = False) -> DataFrame:
    """Fact rows of the messages that parse."""
    cols = (["message_id"] if keep_message_id else []) + FACT_COLUMNS
    return parsed.where(F.col("_reason").isNull()).select(*cols)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Messages that do not parse, unchanged, with the reason."""
    return (parsed.where(F.col("_reason").isNotNull())
            .select("message_id", "publish_ts", "payload", F.col("_reason").alias("reason")))


def parse_events(messages: DataFrame) -> DataFrame:
    """Batch parser: one typed fact row per message that parses, repeats included."""
    return parsed_events(parse_messages(messages))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Every message that does not parse, with the reason."""
    return rejected_messages(parse_messages(messages))
