"""Referrer credit and crawler detection on small made-up events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.operators.attribution import referrer_attribution, with_referrer
from shoplens.operators.catalog_text import similar_items_by_text
from shoplens.operators.crawlers import find_crawlers, without_accounts
from shoplens.operators.features import PRODUCT_POPULARITY_SQL
from shoplens.plans import model_jobs
from shoplens.sources import schemas
from tests.conftest import AS_OF, data_root
from tests.sql_check import assert_same, duck

START = dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """(user, minutes after the start, type, attributes) as event rows at a price of 2."""
    return spark.createDataFrame(
        [(str(i), user, None, f"p{i % 50}", kind, None if at is None else START + dt.timedelta(minutes=at),
          START.date(), 1, Decimal(2), None, None, attributes) for i, (user, at, kind, attributes) in enumerate(rows)],
        schemas.FACT_EVENTS)


def test_only_whole_objects_name_a_referrer(spark):
    texts = {'{"referrer": "mail"}': "mail", '{"referrer": ""}': None, '{"referrer": "direct"}': None,
             '{"referrer": 5}': None, '{"referrer": "a", "referrer": "b"}': None, '{"referrer": "a", "x": {"y": 1, "y": 2}}': None,
             '{"referrer": "a"} x': None, '{"referrer": "a"}, {}': None, '[{"referrer": "a"}]': None, "null": None, "": None,
             '{"x": {"referrer": "a"}}': None, '{"\\u0072eferrer": "é"}': "é"}
    found = with_referrer(events(spark, [("u", 0, "view", t) for t in texts])).collect()
    assert {r["attributes"]: r["referrer"] for r in found} == texts


def test_purchases_are_credited_to_the_latest_referrer(spark):
    day = 24 * 60
    named = '{{"referrer": "{}"}}'.format
    rows = [("a", 0, "view", named("old")), ("a", 30 * day, "purchase", "{}"),            # exactly 30 days
            ("b", 0, "view", named("old")), ("b", 30 * day + 1, "purchase", "{}"),        # too old
            ("c", 5, "view", named("z")), ("c", 5, "view", named("m")), ("c", 5, "purchase", "{}"),
            ("c", 6, "view", named("later")), ("c", 200, "purchase", None),
            (None, 5, "purchase", named("own")), (None, 5, "purchase", "{}"), ("a", None, "purchase", named("own"))]
    found = referrer_attribution(events(spark, rows)).collect()
    assert {r["referrer"]: (r["purchases"], r["revenue"]) for r in found} == {
        name: (n, Decimal(2 * n)) for name, n in {"old": 1, "direct": 2, "m": 1, "later": 1, "own": 2}.items()}
    assert referrer_attribution(events(spark, [])).collect() == []


def test_crawlers_are_told_from_eager_and_idle_users(spark):
    rows = [("crawler", i, "view", "{}") for i in range(2000)] + [("idle", i, "view", "{}") for i in range(20)]
    rows += [(f"u{u}", i, "purchase" if i % 4 == 0 else "view", "{}") for u in range(30) for i in range(40)]
    rows += [("eager", i, "purchase" if i % 5 == 0 else "view", "{}") for i in range(900)] + [(None, 1, "view", "{}")] * 300
    shop = events(spark, rows)
    found = find_crawlers(shop, AS_OF)
    assert [(r["user_id"], r["events"], r["products"], r["buying_events"]) for r in found.collect()] == [("crawler", 2000, 50, 0)]
    assert without_accounts(shop, found).count() == len(rows) - 2000
    assert find_crawlers(shop.limit(0), AS_OF).collect() == []


def test_refresh_without_crawlers(spark, scratch_dir):
    root = data_root("sf0.01")
    found = [r["user_id"] for r in model_jobs.exclude_crawlers_job(spark, root, AS_OF, scratch_dir).collect()]
    assert found == ["u0"]
    stored = model_jobs.StoredFeatures(spark, root, scratch_dir)
    assert stored.model().user_factors().where("user_id = 'u0'").count() == 0
    tables = duck(root)
    tables.execute(f"CREATE OR REPLACE VIEW fact_events AS SELECT * FROM '{root}/fact_events.parquet' WHERE user_id IS DISTINCT FROM 'u0'")
    assert_same(stored.popularity(), tables, PRODUCT_POPULARITY_SQL)


def test_similar_texts_in_blocks(spark):
    rows = [(f"p{i:02}", f"Pizza {'ÁÉ' if i % 2 else 'two'} w{i // 4}", None if i % 3 else "Hot, hot!") for i in range(24)]
    products = spark.createDataFrame([(*r, "c", None) for r in rows], "product_id string, name string, description string, category string, brand string")
    products = products.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schemas.DIM_PRODUCTS if f.name not in products.columns])
    found = similar_items_by_text(products, k=30).collect()
    assert found and sorted(found) == sorted(similar_items_by_text(products, k=30, block_products=3).collect())
    ways = {(r["product_id"], r["similar_product"]): r["similarity"] for r in found}
    assert all(a != b and ways[b, a] == s for (a, b), s in ways.items())
    assert similar_items_by_text(products.limit(0)).collect() == []
