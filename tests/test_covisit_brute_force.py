"""Co-visitation against a direct pairwise count on randomly built sessions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from shoplens.operators import covisit
from shoplens.sources.schemas import FACT_EVENTS


def _events(seed: int):
    """Made-up events: one hot session over two days plus many short ones."""
    rng = random.Random(seed)
    base = dt.datetime(2025, 11, 10)
    rows = []
    n = 0

    def add(session, ts, product):
        nonlocal n
        n += 1
        eid = f"e{rng.randrange(10 ** 6):06d}" if rng.random() > 0.05 else "e-shared"
        row = (eid, "u", session, product, "view", ts, ts.date() if ts else None, 1, None,
               None, None, "{}")
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a repeated delivery

    for _ in range(700):  # the hot session, with bursts at repeated instants
        ts = base + dt.timedelta(seconds=rng.randrange(0, 2 * 86400, 7))
        add("hot", ts, rng.choice(["p1", "p2", "p3", None]))
    for s in range(60):
        start = base + dt.timedelta(minutes=rng.randrange(0, 5000))
        for _ in range(rng.randrange(1, 8)):
            ts = start + dt.timedelta(seconds=rng.randrange(0, 3600))
            add(f"s{s}", None if rng.random() < 0.03 else ts, rng.choice(["p1", "p4", "p5"]))
    return rows


def _brute(rows, max_minutes=30, min_count=2):
    by_session = {}
    for r in rows:
        if r[2] is not None:
            by_session.setdefault(r[2], []).append(r)
    counts = Counter()
    for events in by_session.values():
        key = [((r[5] is None), r[5] or dt.datetime.min, r[0], (r[3] is not None), r[3] or "")
               for r in events]
        order = sorted(range(len(events)), key=lambda i: key[i])
        for x, i in enumerate(order):
            a = events[i]
            for j in order[x + 1:]:
                b = events[j]
                if a[5] is None or b[5] is None:
                    continue
                minutes = int((b[5] - a[5]).total_seconds() // 60)
                if 0 <= minutes <= max_minutes:
                    counts[(a[3], b[3])] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_matches_pairwise_count(spark):
    for seed in (1, 2):
        rows = _events(seed)
        df = spark.createDataFrame(rows, FACT_EVENTS)
        want = _brute(rows)
        got = {(r.product_a, r.product_b): r.co_occurrences
               for r in covisit.co_visitation(df, "2025-11-20").collect()}
        assert got == want


def test_matches_pairwise_count_with_other_bands(spark):
    rows = _events(3)
    df = spark.createDataFrame(rows, FACT_EVENTS)
    for minutes in (0, 5):
        want = _brute(rows, max_minutes=minutes, min_count=1)
        got = {(r.product_a, r.product_b): r.co_occurrences
               for r in covisit.co_visitation(df, "2025-11-20", max_minutes=minutes,
                                              min_count=1).collect()}
        assert got == want, minutes
