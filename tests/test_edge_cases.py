"""Small hand-built events with the awkward cases of every feature and serving rule.

All rows are made up for the test.  Snapshot 2025-11-20, so the cutoff is
2025-10-21.  Times are UTC and event_date is the date of event_ts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import covisit, features, serving
from shoplens.sources.schemas import DIM_PRODUCTS, FACT_EVENTS

AS_OF = "2025-11-20"

ROWS = [
    # event_id, user, session, product, type, ts, quantity, price
    ("e01", "u1", "s1", "p1", "view", "2025-11-19 10:00:00", 1, "10.00"),
    ("e02", "u1", "s1", "p2", "add_to_cart", "2025-11-19 10:30:59", 2, "20.00"),
    ("e03", "u1", "s1", "p3", "purchase", "2025-11-19 10:31:00", 3, "5.50"),
    ("e04", "u2", "s2", "p1", "view", "2025-11-19 11:00:00", 1, "10.00"),
    ("e05", "u2", "s2", "p2", "view", "2025-11-19 11:05:00", 1, "20.00"),
    ("e06", "u2", "s2", "p3", "purchase", "2025-11-19 11:31:00", 1, None),
    ("e07", "u3", "s3", "p1", "view", "2025-10-21 09:00:00", 1, "10.00"),
    ("e08", "u3", "s3", "p1", "view", "2025-10-21 09:01:00", 1, "10.00"),
    ("e09", "u3", "s3", "p1", "wishlist", "2025-10-21 09:02:00", 1, "10.00"),
    ("e10", "u6", "s4", "p2", "purchase", "2025-10-20 23:59:59", 1, "20.00"),
    ("e11", None, None, "p9", "view", "2025-11-19 12:00:00", 1, "7.00"),
    ("e12", "u4", None, None, "purchase", "2025-11-19 12:01:00", 1, None),
    ("e13", "u1", "s5", "p2", "purchase", "2025-11-25 08:00:00", 1, "20.00"),
    ("e14", "u5", "s6", "p1", "view", None, 1, "10.00"),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = []
    for eid, user, session, product, kind, ts, qty, price in ROWS:
        when = dt.datetime.fromisoformat(ts) if ts else None
        rows.append((eid, user, session, product, kind, when, when.date() if when else None, qty,
                     Decimal(price) if price else None, "BRL", "web", "{}"))
    return spark.createDataFrame(rows, FACT_EVENTS)


@pytest.fixture(scope="module")
def products(spark):
    cats = [("p1", "pizza"), ("p2", "drink"), ("p3", "dessert"), ("p4", "pizza")]
    rows = [(p, None, None, None, c, None, None, None, None, True, None, None) for p, c in cats]
    return spark.createDataFrame(rows, DIM_PRODUCTS)


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def test_daily_activity(events):
    got = {(r.user_id, str(r.event_date)): (r.events, r.views, r.adds, r.purchases, _money(r.revenue))
           for r in features.user_daily_activity(events, AS_OF).collect()}
    assert got == {
        ("u1", "2025-11-19"): (3, 1, 1, 1, Decimal("16.50")),
        ("u1", "2025-11-25"): (1, 0, 0, 1, Decimal("20.00")),
        ("u2", "2025-11-19"): (3, 2, 0, 1, Decimal("0.00")),
        ("u3", "2025-10-21"): (3, 2, 0, 0, Decimal("0.00")),
        ("u4", "2025-11-19"): (1, 0, 0, 1, None),
        (None, "2025-11-19"): (1, 1, 0, 0, Decimal("0.00")),
    }


def test_popularity_and_scores(events, products):
    pop = features.product_popularity(events, products, AS_OF)
    got = {(r.product_id, r.category): (r.views, r.purchases, _money(r.revenue), r.pop_score)
           for r in serving.popularity_scores(pop).collect()}
    assert got == {
        ("p1", "pizza"): (4, 0, Decimal("0.00"), 1.0),
        ("p2", "drink"): (1, 1, Decimal("20.00"), 0.25),
        ("p9", None): (1, 0, Decimal("0.00"), 0.25),
        ("p3", "dessert"): (0, 2, Decimal("16.50"), 0.0),
        (None, None): (0, 1, None, 0.0),
    }


def test_interactions_and_ratings(events):
    inter = {(r.user_id, r.product_id): (r.interactions, r.purchases, r.last_event_ts)
             for r in features.user_product_interactions(events, AS_OF).collect()}
    assert len(inter) == 9
    assert inter[("u1", "p2")] == (2, 1, dt.datetime(2025, 11, 25, 8, 0))
    assert inter[("u3", "p1")][0] == 3
    assert (None, "p9") in inter and ("u4", None) in inter
    ratings = features.interaction_ratings(events, AS_OF).collect()
    assert len(ratings) == 10
    assert sorted(r.rating for r in ratings) == [1.0] * 6 + [1.5] + [3.0] * 3


def test_co_visitation_band(events):
    got = {(r.product_a, r.product_b): r.co_occurrences
           for r in covisit.co_visitation(events, AS_OF).collect()}
    assert got == {("p1", "p1"): 3, ("p1", "p2"): 2, ("p2", "p3"): 2}
    tighter = {(r.product_a, r.product_b)
               for r in covisit.co_visitation(events, AS_OF, max_minutes=29).collect()}
    assert ("p1", "p2") not in tighter
    wider = {(r.product_a, r.product_b)
             for r in covisit.co_visitation(events, AS_OF, max_minutes=31).collect()}
    assert ("p1", "p3") in wider


def test_co_visitation_repeats_and_ties(spark):
    # Made-up session: an event delivered three times, and two events at one instant.
    t0 = dt.datetime(2025, 11, 19, 10, 0)
    rows = [("a", "u", "s", "p1", "view", t0, t0.date(), 1, None, None, None, "{}")] * 3 + [
        ("b", "u", "s", "p2", "view", t0, t0.date(), 1, None, None, None, "{}"),
        ("c", "u", "s", None, "view", t0, t0.date(), 1, None, None, None, "{}")]
    got = {(r.product_a, r.product_b): r.co_occurrences
           for r in covisit.co_visitation(spark.createDataFrame(rows, FACT_EVENTS), AS_OF,
                                          min_count=1).collect()}
    # Order: a (x3), b, c by event_id; copies of a pair among themselves.
    assert got == {("p1", "p1"): 3, ("p1", "p2"): 3, ("p1", None): 3, ("p2", None): 1}


def test_similar_items(events):
    got = [(r.product_id, r.rank, r.similar_product, r.co_occurrences)
           for r in covisit.similar_items(covisit.co_visitation(events, AS_OF)).collect()]
    assert sorted(got) == [("p1", 1, "p1", 3), ("p1", 2, "p2", 2), ("p2", 1, "p3", 2)]


def _scores(spark):
    rows = [("u1", "p3", 2.00), ("u1", "p2", 1.95), ("u1", "p4", 1.92), ("u1", "p1", 1.90)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, predicted_rating double")
    from shoplens.operators.ranking import top_k_per_key
    return top_k_per_key(df, ["user_id"], serving.score_order(), 100)


def test_recommend_branches(spark, events, products):
    users = spark.createDataFrame([("u1",), ("u4",), ("u6",)], "user_id string")
    pop = features.product_popularity(events, products, AS_OF)
    got = {}
    for r in serving.recommend(users, _scores(spark), pop, k=2).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.product_id, r.source))
    assert sorted(got["u1"]) == [(1, "p3", "mf"), (2, "p2", "mf")]
    assert sorted(got["u4"]) == sorted(got["u6"]) == [(1, "p1", "popular"), (2, "p2", "popular")]


def test_blend_pool_cut(spark, events, products):
    users = spark.createDataFrame([("u1",)], "user_id string")
    pop = features.product_popularity(events, products, AS_OF)
    two = sorted((r.rank, r.product_id, round(r.blended_score, 2))
                 for r in serving.recommend_blended(users, _scores(spark), pop, k=2).collect())
    assert two == [(1, "p1", 1.63), (2, "p2", 1.44)]
    one = [r.product_id for r in serving.recommend_blended(users, _scores(spark), pop, k=1).collect()]
    assert one == ["p2"]


def test_rated_mean_candidates_match_full_table(spark):
    # Made-up ratings where one user rated almost every product.
    rows = [("u1", f"p{i}", 1.0 + (i % 3) * 0.5) for i in range(12)]
    rows += [("u2", "p1", 3.0), ("u2", "p1", 1.0), ("u3", "p11", 1.5)]
    ratings = spark.createDataFrame(rows, "user_id string, product_id string, rating double")
    got = {(r.user_id, r.rank): (r.product_id, r.predicted_rating)
           for r in serving.rated_mean_candidates(ratings, 5).collect()}
    items = {}
    for _, p, v in rows:
        items.setdefault(p, []).append(v)
    item_mean = {p: sum(v) / len(v) for p, v in items.items()}
    pairs = {}
    for u, p, v in rows:
        pairs.setdefault((u, p), []).append(v)
    for u in {"u1", "u2", "u3"}:
        full = sorted(((-(item_mean[p] + (sum(pairs[(u, p)]) / len(pairs[(u, p)])
                                          if (u, p) in pairs else 0.0)), p) for p in item_mean))
        want = [(p, -s) for s, p in full[:5]]
        assert [got[(u, k)] for k in range(1, 6)] == [(p, pytest.approx(s)) for p, s in want]


def test_no_cross_join_in_plans(events, products):
    users = events.select("user_id")
    pop = features.product_popularity(events, products, AS_OF)
    plan = serving.recommend(users, serving.rated_mean_candidates(
        features.interaction_ratings(events, AS_OF), 10), pop)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    window_plan = covisit.co_visitation(events, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in window_plan and "BatchEvalPython" not in window_plan


def test_rated_mean_candidates_on_random_ratings(spark):
    import random

    rng = random.Random(7)
    # Made-up ratings: 40 users, 60 products, repeats, one user who rated nearly everything.
    rows = [(f"u{rng.randrange(40)}", f"p{rng.randrange(60)}", rng.choice([1.0, 1.5, 3.0]))
            for _ in range(700)]
    rows += [("u_all", f"p{i}", 1.0) for i in range(58)]
    ratings = spark.createDataFrame(rows, "user_id string, product_id string, rating double")
    for n in (1, 10, 30):
        got = {}
        for r in serving.rated_mean_candidates(ratings, n).collect():
            got.setdefault(r.user_id, []).append((r.rank, r.product_id, r.predicted_rating))
        items, pairs = {}, {}
        for u, p, v in rows:
            items.setdefault(p, []).append(v)
            pairs.setdefault((u, p), []).append(v)
        mean = {p: sum(v) / len(v) for p, v in items.items()}
        for u in {u for u, _, _ in rows}:
            scored = sorted((-(mean[p] + (sum(pairs[(u, p)]) / len(pairs[(u, p)])
                                          if (u, p) in pairs else 0.0)), p) for p in mean)
            want = [p for _, p in scored[:n]]
            assert [p for _, p, _ in sorted(got[u])] == want, (u, n)


def test_repeat_purchase_gap_boundaries(spark):
    from shoplens.operators import funnels

    t0 = dt.datetime(2025, 10, 1, 12, 0)
    day = dt.timedelta(days=1)

    def buy(user, when):
        return ("e", user, None, "p1", "purchase", when, when.date() if when else None, 1, None,
                None, None, "{}")

    # Made-up purchases: exactly 30 days apart repeats, 30 days and one second does not,
    # two purchases on one day repeat, and a later close pair makes an early gap irrelevant.
    rows = [buy("a", t0), buy("a", t0 + 30 * day),
            buy("b", t0), buy("b", t0 + 30 * day + dt.timedelta(seconds=1)),
            buy("c", t0), buy("c", t0 + dt.timedelta(hours=3)),
            buy("d", t0), buy("d", t0 + 40 * day), buy("d", t0 + 45 * day),
            buy("e", t0), buy("f", None)]
    got = funnels.repeat_purchase_gap(spark.createDataFrame(rows, FACT_EVENTS)).first()
    # Buyer f has no purchase time, so a, b, c, d and e are the buyers.
    assert (got.buyers, got.repeat_buyers) == (5, 3)
