"""Rings of cart bots, planted in made-up and landed tables."""

import random

from pyspark.sql import functions as F

from compare import data_dir
from shoplens import jobs
from shoplens.operators.components import connected_components
from shoplens.plans import anomalies, bots
from shoplens.sources.landing import LANDING


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(999, i) for i in range(200, 700)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)] + [(5, 5)]
    label = {n: n for link in links for n in link}

    def root(n):
        while label[n] != n:
            n = label[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    want = {n: root(n) for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_two_planted_rings_come_back_as_two(spark):
    """Two rings planted in the landed tables, one of them moved to another day and place."""
    shop = jobs.Shop(spark, data_dir("sf0.01"))
    normal = shop.events.where(~F.col("user_id").between(991, 998))
    users, first = anomalies.inject_cart_bots(shop.users, normal, shop.products, ids=[991, 992, 993])
    ids = [r[0] for r in shop.users.select("user_id").distinct().orderBy("user_id").limit(4).collect()]
    users, both = anomalies.inject_cart_bots(users, first, shop.products, ids=ids, seed=9)
    second = F.col("user_id").isin(ids)
    users = users.withColumn("prefecture", F.when(second, "沖縄県").otherwise(F.col("prefecture")))
    rings = {}
    for r in bots.bot_rings(both, users).collect():
        rings.setdefault((r.ring_id, r.members, r.prefecture), []).append(r.user_id)
    assert {k: sorted(v) for k, v in rings.items()} == {
        (991, 3, "埼玉県"): [991, 992, 993], (ids[0], 4, "沖縄県"): sorted(ids)}


def test_rings_join_through_others_and_need_day_place_and_product(spark):
    users = [(i, "n", 30, "M", place, day, None) for i, place, day in [
        (1, "A", "2024-01-01"), (2, "A", "2024-01-01"), (3, "A", "2024-01-01"), (4, "A", "2024-01-02"),
        (5, None, "2024-01-01"), (6, None, "2024-01-01"), (7, "A", "2024-01-01")]]
    adds = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 10), (5, 10), (6, 10), (7, 12)]
    events = [(n, user, item, "food", "add_to_cart", "2025-01-01", "web") for n, (user, item) in enumerate(adds)]
    found = bots.bot_rings(spark.createDataFrame(events + events[:3], LANDING["shop_events"].schema),
                           spark.createDataFrame(users, LANDING["shop_users"].schema),
                           spark.createDataFrame([(i,) for i in range(1, 9)], "user_id long"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, i, 3, "2024-01-01", "A", 0) for i in (1, 2, 3)]
