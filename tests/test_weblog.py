"""The web log's analyses on dense made-up clicks: ties, busy browsers, pauses at the limits."""

import datetime
import random

import duckdb
import pytest

from compare import assert_same_rows
from shoplens.plans import weblog
from shoplens.sources.landing import LANDING

START = datetime.datetime(2025, 10, 25, 22, 0)


@pytest.fixture(scope="module")
def log(spark):
    rng = random.Random(12)
    clicks = []
    for n in range(4000):
        action = rng.choice(["view", "add_to_cart", "add_to_cart", "purchase", None])
        minutes = rng.choice([rng.randrange(0, 60 * 24 * 40), 30 * rng.randrange(0, 200), rng.randrange(0, 300)])
        clicks.append((n, START + datetime.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 1, 59])),
                       rng.choice([1, 1, 1, 2, 3, None, *range(4, 30)]), rng.choice([None, None, 1, 2, 3, 4]),
                       rng.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", None]), action,
                       None if action == "purchase" else rng.randrange(1, 6),
                       rng.randrange(0, 300) if action == "purchase" else None,
                       rng.choice([None, None, "Mail", " mail", "ads", "", "SNS"])))
    orders = [(i, rng.choice([None, 1, 2, 3, 4, 99]), "2025-11-01", rng.choice(["completed", "cancelled"]),
               rng.randrange(1000), "web", "food") for i in range(300)]
    frames = {"shop_clicks": spark.createDataFrame(clicks + clicks[:50], LANDING["shop_clicks"].schema),
              "shop_orders": spark.createDataFrame(orders + orders[:9], LANDING["shop_orders"].schema)}
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame.toArrow())
    return frames["shop_clicks"], frames["shop_orders"], con


@pytest.mark.parametrize("name", ["storefront_visits", "attribute_orders", "flooding_addresses", "cart_stock_holds"])
def test_dense_clicks(spark, log, name):
    clicks, orders, con = log
    found = getattr(weblog, name)(*((clicks, orders) if name == "attribute_orders" else (clicks,)))
    want = con.sql(getattr(weblog, f"{name.upper()}_SQL")).fetchall()
    assert want or name == "flooding_addresses"
    assert_same_rows(found.collect(), want, name)


def test_floods_are_counted_in_any_minute(spark):
    """59 clicks in a minute are none; 60 around a full minute are, whoever is signed in."""
    def clicks(address, first, n, at):
        return [(first + i, START + datetime.timedelta(seconds=at + i % 60), 1, i % 2 or None, address,
                 "view", 1, None, None) for i in range(n)]
    rows = clicks("a", 0, 59, 0) + clicks("b", 100, 60, 30) + clicks("c", 200, 59, 0) + clicks("c", 300, 1, 60)
    found = weblog.flooding_addresses(spark.createDataFrame(rows, LANDING["shop_clicks"].schema)).collect()
    assert sorted((r.address, r.user_id or 0, r.peak_clicks, r.clicks) for r in found) == [
        ("b", 0, 60, 30), ("b", 1, 60, 30)]


def test_a_shorter_timeout_frees_stock(log):
    long, short = ({r.product_id: r for r in weblog.cart_stock_holds(log[0], hours).collect()} for hours in (24, 2))
    assert all(short[p].held_hours < long[p].held_hours and short[p].peak_held <= long[p].peak_held for p in long)
