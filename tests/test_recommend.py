"""Recommendations: held-out purchases, and what every member gets."""

from pyspark.sql import functions as F

from compare import data_dir
from shoplens import jobs
from shoplens.functions import parse_date
from shoplens.plans.recommend import member_products, recommend_products
from shoplens.sources.landing import LANDING


def test_held_out_purchases(spark):
    """Recommendations from the earlier months foresee about what the best sellers do, or more."""
    shop = jobs.Shop(spark, data_dir("sf0.1"))
    late = parse_date("session_date") >= "2025-10-01"
    known = shop.events.where(~F.coalesce(late, F.lit(False)))
    owned = member_products(known, shop.users).where("bought").select("user_id", "product_id")
    bought = (member_products(shop.events.where(late), shop.users).where("bought")
              .join(known.select("user_id").distinct(), "user_id", "left_semi")
              .join(owned, ["user_id", "product_id"], "left_anti").select("user_id", "product_id").cache())
    assert bought.count() >= 500
    found = recommend_products(known, shop.users, shop.products)
    hits = found.join(bought, ["user_id", "product_id"], "left_semi").count()
    sellers = [r[0] for r in known.where("event_type = 'purchase'").dropDuplicates(["session_id"]).groupBy(
        "product_id").count().orderBy(F.desc("count"), "product_id").limit(100).collect()]
    has = {(r.user_id, r.product_id) for r in owned.collect()}
    wanted = {}
    for r in bought.collect():
        wanted.setdefault(r.user_id, set()).add(r.product_id)
    plain = sum(len(items & set([p for p in sellers if (user, p) not in has][:5]))
                for user, items in wanted.items())
    assert hits >= 0.9 * plain > 0


def test_every_active_member_gets_new_products(spark):
    shop = jobs.Shop(spark, data_dir("odd"))
    rows = jobs.recommend_products(spark, data_dir("odd")).collect()
    pairs = member_products(shop.events, shop.users)
    owned = {(r.user_id, r.product_id) for r in pairs.where("bought").collect()}
    catalog = {r[0] for r in shop.products.select("product_id").collect()}
    by_member = {}
    for r in rows:
        by_member.setdefault(r.user_id, []).append(r)
    assert set(by_member) == {r[0] for r in pairs.select("user_id").distinct().collect()}
    for user, found in by_member.items():
        found.sort(key=lambda r: r["rank"])
        left = len(catalog - {p for u, p in owned if u == user})
        assert [r["rank"] for r in found] == list(range(1, min(5, left) + 1))
        assert len({r.product_id for r in found}) == len(found)
        assert all((user, r.product_id) not in owned and r.product_id in catalog for r in found)
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))


def test_affinities_are_learned_and_the_rest_goes_by_popularity(spark):
    """Made-up members: who looks at a camera buys a tripod, all others buy tea."""
    def event(n, user, item, kind):
        return (n, user, item, "x", kind, "2025-01-01", "web")
    events = [event(u, u, 1, "view") for u in range(1, 40)] + [event(100 + u, u, 2, "purchase") for u in range(1, 39)]
    events += [event(200 + u, u, 3, "purchase") for u in range(50, 150)] + [event(999, 200, 5, "view")]
    events += [event(1000 + i, 300, i, "purchase") for i in range(1, 6)]
    users = [(u, "n", 30, "F", None, "2024-01-01", None) for u in range(1, 301)]
    products = [(i, "p", "x", 1, 1) for i in range(1, 7)]
    tables = (spark.createDataFrame(rows, LANDING[name].schema) for name, rows in (
        ("shop_events", events), ("shop_users", users), ("shop_products", products)))
    tables = list(tables)
    for known in (1500, 3):
        found = {(r.user_id, r["rank"]): r.product_id for r in
                 recommend_products(*tables, model_products=known).collect()}
        assert found[39, 1] == 2 and found[200, 1] == 3
        assert found[300, 1] == 6 and (300, 2) not in found
    assert recommend_products(*(t.limit(0) for t in tables)).count() == 0
