"""The message parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
import uuid

import pytest

from shoplens.functions import parsing
from shoplens.sources.schemas import EVENT_MESSAGES
from tests.conftest import data_root

STRINGS = ["user_id", "session_id", "product_id", "event_type", "currency", "source"]
TS = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)(?!.|\n)")


class Reject(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Reject(f"not JSON: {name}")


def expected(payload: bytes):
    """(row without event_id, event_id kept or None) or None when rejected."""
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_duplicates,
                         parse_float=decimal.Decimal, parse_constant=_no_constants)
    except (UnicodeDecodeError, ValueError, Reject):
        return None
    if not isinstance(obj, dict):
        return None
    row = {}
    eid = obj.get("event_id")
    if eid is None or eid == "" or eid is False or (
            type(eid) in (int, decimal.Decimal) and eid == 0):
        row["event_id"] = None
    elif isinstance(eid, str):
        row["event_id"] = eid
    else:
        return None
    for name in STRINGS:
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return None
        row[name] = v
    ts = obj.get("event_ts")
    if ts is None:
        row["event_ts"], row["event_date"] = None, None
    else:
        if not isinstance(ts, str) or not TS.match(ts):
            return None
        try:
            parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
            day = dt.date.fromisoformat(ts[:10])
        except ValueError:
            return None
        row["event_ts"] = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        row["event_date"] = day
    if "quantity" not in obj:
        row["quantity"] = 1
    else:
        q = obj["quantity"]
        if q is not None and (type(q) is not int or not -2**63 <= q < 2**63):
            return None
        row["quantity"] = q
    p = obj.get("price")
    if p is not None:
        if type(p) is bool or not isinstance(p, (int, decimal.Decimal)):
            return None
        p = decimal.Decimal(p)
        if p != p.quantize(decimal.Decimal("1e-9")):
            return None
        p = p.quantize(decimal.Decimal("1e-9"))
    row["price"] = p
    row["attributes"] = json.dumps(obj.get("attributes", {}), sort_keys=True, default=str)
    return row


def _canonical_attributes(text):
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_float=decimal.Decimal), sort_keys=True, default=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, scale):
    messages = spark.read.schema(EVENT_MESSAGES).parquet(f"{data_root(scale)}/event_messages.parquet")
    parsed = parsing.parse_messages(messages).collect()
    assert len(parsed) == messages.count()
    for r in parsed:
        want = expected(bytes(r.payload))
        if want is None:
            assert r._reason, r.payload
            continue
        assert r._reason is None, (bytes(r.payload), r._reason)
        if want["event_id"] is None:
            uuid.UUID(r.event_id)
        else:
            assert r.event_id == want["event_id"]
        for name in STRINGS + ["event_ts", "event_date", "quantity", "price"]:
            assert getattr(r, name) == want[name], (name, getattr(r, name), want[name])
        assert _canonical_attributes(r.attributes) == want["attributes"]


# Hand-written messages, made up for the test, covering each rule.
SAMPLE = (b'{"user_id": "ana", "product_id": "soup-7", "event_type": "purchase", '
          b'"event_ts": "2025-10-03T08:45:30Z", "session_id": "morning", "quantity": 3, '
          b'"price": 12.25, "currency": "USD", "source": "kiosk", "attributes": {"table": 4}}')

CASES = [
    (SAMPLE, {"user_id": "ana", "product_id": "soup-7", "event_type": "purchase",
              "event_ts": dt.datetime(2025, 10, 3, 8, 45, 30), "event_date": dt.date(2025, 10, 3),
              "session_id": "morning", "quantity": 3, "price": decimal.Decimal("12.250000000"),
              "currency": "USD", "source": "kiosk"}),
    (b'{}', {"quantity": 1, "attributes": "{}", "event_ts": None}),
    (b'{"event_id":"e1"}', {"event_id": "e1"}),
    (b'{"event_id":""}', {}),
    (b'{"event_id":0}', {}),
    (b'{"event_id":false}', {}),
    (b'{"quantity":null}', {"quantity": None}),
    (b'{"quantity":0}', {"quantity": 0}),
    (b'{"attributes":null}', {"attributes": "null"}),
    (b'  {"price": 39.90}\n', {"price": decimal.Decimal("39.900000000")}),
    (b'{"event_ts":"2025-11-19T23:30:00-03:00"}',
     {"event_ts": dt.datetime(2025, 11, 20, 2, 30), "event_date": dt.date(2025, 11, 19)}),
    (b'{"extra":1,"event_date":"2000-01-01"}', {"event_date": None}),
]
REJECTS = [b'{"event_ts":1763565120}', b'{bad', b'[1]', b'\x80', b'{"event_ts":"soon"}',
           b'{"quantity":1.5}', b'{"quantity":"2"}', b'{"user_id":5}', b'{"event_id":true}',
           b'{"user_id":"a","user_id":"b"}', b'{"price":1.0000000001}', b'{"event_ts":""}',
           b'{"a":1} x', b'{"user_id":"u1"}{"user_id":"u2"}', b'{"user_id":"u1"}\n{"user_id":"u2"}',
           b'{"user_id":"u1"}}', b'{"user_id":"u1"} junk }', b'{"a":1},{"b":2}',
           b'{"event_ts":"2025-11-19T23:30:00Z\\n"}', b'{"price":39.9' + b'0' * 38 + b'1}']


def test_parser_rules(spark):
    rows = [(f"m{i}", dt.datetime(2025, 1, 1), p) for i, (p, _) in enumerate(CASES)]
    rows += [(f"r{i}", dt.datetime(2025, 1, 1), p) for i, p in enumerate(REJECTS)]
    df = spark.createDataFrame(rows, EVENT_MESSAGES)
    got = {r.message_id: r for r in parsing.parse_messages(df).collect()}
    for i, (_, want) in enumerate(CASES):
        r = got[f"m{i}"]
        assert r._reason is None, r
        for k, v in want.items():
            assert getattr(r, k) == v, (k, getattr(r, k), v)
        if "event_id" not in want:
            uuid.UUID(r.event_id)
    for i, _ in enumerate(REJECTS):
        assert got[f"r{i}"]._reason, got[f"r{i}"]
    good = parsing.parse_events(df).count()
    bad = parsing.quarantine_messages(df).count()
    assert (good, bad) == (len(CASES), len(REJECTS))


def _random_message(rng):
    """One made-up payload: a mix of valid, wrong-typed, missing and broken fields."""
    import random as _random

    assert isinstance(rng, _random.Random)
    values = {
        "event_id": ["e1", "", 0, False, None, 7, True, "é-ü", 0.0],
        "user_id": ["u1", " u2", "U3", None, 5, ["x"]],
        "session_id": ["s1", None, {"a": 1}],
        "product_id": ["p1", "p10", None, 3.5],
        "event_type": ["view", "View", "purchase", "add_to_cart", None, 1],
        "event_ts": ["2025-11-19T15:12:00Z", "2025-11-19T23:30:00.123-03:00",
                     "2025-11-19T15:12:00+05:30", "2025-11-19 15:12:00Z", "soon", "",
                     1763565120, None, "2025-13-01T00:00:00Z"],
        "quantity": [1, 0, -1, 3, None, 1.5, "2", 2 ** 70, True],
        "price": ["39.90", 39.9, 10, None, 1e-3, 1.0000000001, 12345.123456789, False],
        "currency": ["BRL", "brl", None],
        "source": ["web", None, 0],
        "attributes": [{}, {"device": "mobile"}, None, [1, 2], "text", {"nested": {"k": [1]}}],
    }
    obj = {}
    for key, choices in values.items():
        if rng.random() < 0.8:
            obj[key] = rng.choice(choices)
    if rng.random() < 0.2:
        obj["app_version"] = "3.1"
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
    if "price" in obj and isinstance(obj["price"], str) and rng.random() < 0.5:
        text = text.replace('"price": "39.90"', '"price": 39.90')
    roll = rng.random()
    if roll < 0.03:
        text = text[: len(text) // 2]
    elif roll < 0.05:
        text = "[" + text + "]"
    elif roll < 0.07:
        text = text[:-1] + ', "user_id": "dup"}' if text != "{}" else '{"a":1,"a":2}'
    elif roll < 0.10:
        text = "  \n" + text + "\t "
    payload = text.encode("utf-8")
    if rng.random() < 0.02:
        payload = payload[:3] + b"\xff" + payload[3:]
    return payload


def test_parser_on_random_messages(spark):
    import random

    rng = random.Random(20251130)
    payloads = [_random_message(rng) for _ in range(600)]
    rows = [(f"m{i}", dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)]
    got = {r.message_id: r for r in parsing.parse_messages(
        spark.createDataFrame(rows, EVENT_MESSAGES)).collect()}
    accepted = 0
    for i, payload in enumerate(payloads):
        r = got[f"m{i}"]
        want = expected(payload)
        if want is None:
            assert r._reason, payload
            continue
        accepted += 1
        assert r._reason is None, (payload, r._reason)
        if want["event_id"] is not None:
            assert r.event_id == want["event_id"]
        for name in STRINGS + ["event_ts", "event_date", "quantity", "price"]:
            assert getattr(r, name) == want[name], (payload, name, getattr(r, name), want[name])
        assert _canonical_attributes(r.attributes) == want["attributes"], payload
    assert 30 < accepted < 570
