"""Baskets, buyer segments and the causes of a decline, against plain Python."""

import math
import random
from itertools import combinations, product

import pytest

from compare import data_dir
from shoplens import jobs
from shoplens.plans import anomalies, baskets, decline, segments
from shoplens.sources.landing import LANDING


def table(spark, name, rows):
    return spark.createDataFrame(rows, LANDING[name].schema)


def test_products_bought_together_on_made_up_baskets(spark):
    rng = random.Random(2)
    orders = [(i, 1, "2025-01-01", rng.choice(["completed", "completed", "cancelled", None]), 0, "web",
               rng.choice("xy")) for i in range(300)]
    lines = [(i, rng.randrange(320), rng.choice([1, 2, 3, 4, 5, 99]), 1, 1, 1) for i in range(900)]
    products = [(i, "p", "x", 1, 1) for i in range(1, 6)]
    found = baskets.products_bought_together(
        table(spark, "shop_order_lines", lines + lines[:40]), table(spark, "shop_orders", orders + orders[:9]),
        table(spark, "shop_products", products)).collect()
    held = {}
    for _, order, item, *_ in lines:
        if order < 300 and orders[order][3] == "completed" and item < 6:
            held.setdefault(order, set()).add(item)
    want = {}
    for category in "xy":
        here = [items for order, items in held.items() if orders[order][6] == category]
        for a, b in combinations(range(1, 6), 2):
            both, n_a, n_b = (sum(s <= items for items in here) for s in ({a, b}, {a}, {b}))
            if both:
                want[category, a, b] = (both, both * 100 / n_a, both * 100 / n_b, both * len(here) / (n_a * n_b))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: pytest.approx(v) for k, v in want.items()}


def test_segments_give_equal_figures_equal_scores(spark):
    rng = random.Random(8)
    orders = [(i, rng.choice([1, 2, *range(3, 60)]), f"2025-01-{rng.choice([1, 1, 1, 2, 30]):02d}", "completed",
               rng.choice([100, 100, 100, 250]), "web", "food") for i in range(150)]
    orders += [(900, 1, "2025-02-30", "completed", 9, "web", "food"), (901, 7777, "2026-01-01", "completed", 9, "web", "food")]
    users = [(i, "n", 30, "F", None, "2024-01-01", None) for i in range(1, 60)]
    found = segments.customer_segments(table(spark, "shop_orders", orders), table(spark, "shop_users", users)).collect()
    buyers = {o[1] for o in orders[:150]}
    assert {r.user_id for r in found} == buyers

    def score(value, values):
        return 1 + 5 * sum(v < value for v in values) // len(values)
    figures = {r.user_id: (-r.recency_days, r.order_count, r.total_spent) for r in found}
    for r in found:
        scores = [score(figures[r.user_id][i], [f[i] for f in figures.values()]) for i in range(3)]
        assert [r.recency_score, r.frequency_score, r.monetary_score] == scores
        assert r.segment == "".join(map(str, scores))
    none = table(spark, "shop_orders", [])
    assert segments.customer_segments(none, table(spark, "shop_users", users)).count() == 0


def plain_hotspots(old, new, least):
    """The search order by order: ``old`` and ``new`` are lists of (channel, category, prefecture)."""
    weights, out = [1.0] * len(old), []
    values = [sorted({o[i] for o in old + new} - {None}) + [None] for i in range(3)]
    combos = [c for c in product(*values) if any(v is not None for v in c)]

    def matches(order, combo):
        return all(v is None or v == o for o, v in zip(order, combo))
    while True:
        found = []
        for combo in combos:
            expected = sum(w for o, w in zip(old, weights) if matches(o, combo))
            actual = sum(matches(o, combo) for o in new)
            if actual >= expected:
                continue
            score = (actual * math.log(actual / expected) if actual else 0) + expected - actual
            key = (-round(score, 7), sum(v is not None for v in combo), *((v is None, v or "") for v in combo))
            found.append((key, combo, expected, actual, score))
        if not found or min(found)[4] < least:
            return out
        _, combo, expected, actual, score = min(found)
        out.append((len(out) + 1, *combo, expected, actual, score))
        weights = [w * actual / expected if matches(o, combo) else w for o, w in zip(old, weights)]


def test_hotspots_equal_a_search_order_by_order(spark):
    rng = random.Random(6)

    def drawn(n):
        return [(rng.choice(["web", "app", None]), rng.choice(["food", "home", "toys"]),
                 rng.choice(["A", "B", "C", None])) for _ in range(n)]
    old, new = drawn(400), [o for o in drawn(400) if not (o[0] == "web" and o[2] == "A") and o[1] != "toys"]
    region = {None: 1, "A": 2, "B": 3, "C": 4}
    users = [(i, "n", 30, "F", p, "2024-01-01", None) for p, i in region.items()]
    orders = [(i, region[p], f"{year}-08-15", "completed", 1, channel, category)
              for i, (year, (channel, category, p)) in enumerate(
                  [(2024, o) for o in old] + [(2025, o) for o in new])]
    found = decline.decline_hotspots(table(spark, "shop_orders", orders), table(spark, "shop_users", users),
                                     least_score=2).collect()
    want = plain_hotspots(old, new, 2)
    assert len(want) >= 2
    assert [tuple(r) for r in found] == [(*w[:4], pytest.approx(w[4]), w[5], pytest.approx(w[6])) for w in want]


def test_hotspots_find_planted_anomalies(spark):
    """A regional order drop and a channel's cancellations, planted together, come out on top."""
    shop = jobs.Shop(spark, data_dir("sf0.1"))
    orders = shop.orders.where("order_date < '2025-01-01'").unionByName(shop.orders.where(
        "order_date < '2025-01-01'").selectExpr(
        "order_id + 100000000 as order_id", "user_id", "concat('2025', substr(order_date, 5)) as order_date",
        "status", "total_amount", "channel", "category"))
    dropped, _ = anomalies.inject_order_drop(orders, shop.users, since="2025-07-01", region="東京都")
    spiked = anomalies.inject_cancel_spike(dropped)
    found = decline.decline_hotspots(spiked, shop.users).limit(2).collect()
    assert {(r.channel, r.category, r.prefecture) for r in found} == {
        ("mobile", None, None), (None, None, "東京都")}
