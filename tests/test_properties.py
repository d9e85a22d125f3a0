"""Properties of queries without fixed output: bounds, determinism and brute-force checks."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalise
from shoplens import jobs
from shoplens.functions import parse_date
from shoplens.operators.changepoint import (_split_series, best_split, noise_variance,
                                            split_recursively)
from shoplens.operators.joins import find_hot_keys, join_hot_keys_apart
from shoplens.operators.median import median_of_counts
from shoplens.plans import anomalies, approx, bots, explore, forecast, quality, sales, synthetic
from shoplens.sources.landing import LANDING, Shop


@pytest.fixture(scope="module")
def shop(spark):
    return Shop(spark, data_dir("sf0.01"))


def _within(share, p, t):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / t) + 0.001


def test_inject_cancel_spike(shop):
    out = anomalies.inject_cancel_spike(shop.orders, seed=5)
    target = (F.col("channel") == "mobile") & (parse_date("order_date") >= F.lit("2025-07-01"))
    t = out.where(target)
    n = t.count()
    assert n > 100
    assert set(r[0] for r in t.select("status").distinct().collect()) <= {"cancelled",
                                                                          "completed"}
    assert _within(t.where(F.col("status") == "cancelled").count() / n, 0.75, n)
    assert out.count() == shop.orders.select("order_id").distinct().count()
    again = anomalies.inject_cancel_spike(shop.orders, seed=5)
    assert out.exceptAll(again).count() == 0
    untouched = out.where(~target | F.col("channel").isNull() | parse_date("order_date").isNull())
    assert untouched.exceptAll(shop.orders.distinct()).count() == 0


def test_inject_order_drop_removes_lines_too(shop):
    kept, lines = anomalies.inject_order_drop(shop.orders, shop.users, shop.order_lines, seed=3)
    orders = shop.orders.distinct()
    region = shop.users.where(F.col("prefecture") == "北海道").select("user_id").distinct()
    targets = (orders.where(parse_date("order_date") >= F.lit("2025-04-01"))
               .join(region, "user_id", "left_semi"))
    t = targets.count()
    removed = orders.join(kept, "order_id", "left_anti")
    assert removed.join(targets, "order_id", "left_anti").count() == 0
    assert _within(removed.count() / t, 0.7, t)
    assert lines.join(removed, "order_id", "left_semi").count() == 0
    assert lines.count() == (shop.order_lines.distinct().join(removed, "order_id", "left_anti")
                             .count())


def test_inject_funnel_break(shop):
    out = anomalies.inject_funnel_break(shop.events, seed=9)
    target = (F.col("channel") == "mobile") & (parse_date("session_date") >= F.lit("2025-07-01"))
    t = out.where(target)
    n = t.count()
    counts = {r[0]: r[1] for r in t.groupBy("event_type").count().collect()}
    assert "purchase" not in counts
    for value, p in [("view", 0.3), ("add_to_cart", 0.2), ("abandon", 0.5)]:
        assert _within(counts.get(value, 0) / n, p, n)


def test_inject_cart_bots_is_detected(spark, shop):
    users, events = anomalies.inject_cart_bots(shop.users, shop.events, shop.products, seed=4)
    base = shop.events.select("session_id").distinct().count()
    new = events.join(shop.events.select("session_id"), "session_id", "left_anti")
    n = new.count()
    assert events.count() == base + n
    assert 8 * 12 * 40 <= n <= 8 * 12 * 60
    per_month = new.groupBy("user_id", F.substring("session_date", 1, 7)).count().collect()
    assert all(40 <= r[2] <= 60 for r in per_month) and len(per_month) == 96
    carts = new.where(F.col("event_type") == "add_to_cart").count()
    assert _within(carts / n, 0.75, n)
    catalog = shop.products.select("product_id", F.col("category").alias("_pc"), "price")
    priced = new.join(catalog, "product_id").where(
        (F.col("price") < 30000) | (F.col("_pc") != "electronics")
        | (F.col("category") != F.col("_pc")) | (F.col("channel") != "web"))
    assert priced.count() == 0
    ring = users.where(F.col("user_id").between(991, 998)).collect()
    assert {(r.gender, r.prefecture, r.registration_date) for r in ring} == {
        ("M", "埼玉県", "2024-11-15")}
    assert all(25 <= r.age <= 40 for r in ring)
    flagged = {r[0] for r in bots.detect_cart_bots(events).collect()}
    assert set(range(991, 999)) <= flagged


def test_sample_events_is_stable_and_sized(shop):
    s = approx.sample_events(shop.events, p=0.01, seed=11)
    n = shop.events.select("session_id").distinct().count()
    k = s.count()
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert s.select("session_id").distinct().count() == k
    other = approx.sample_events(shop.events.repartition(7), p=0.01, seed=11)
    assert s.exceptAll(other).count() == 0 and other.exceptAll(s).count() == 0


def test_approx_active_users_within_five_percent(shop):
    exact = {r[0]: r[1] for r in shop.events.where(
        F.col("user_id").isNotNull() & parse_date("session_date").isNotNull()).groupBy(
        F.date_format(parse_date("session_date"), "yyyy-MM")).agg(
        F.count_distinct("user_id")).collect()}
    got = {r[0]: r[1] for r in approx.approx_active_users_by_month(shop.events).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_session_outliers_median_rank(shop):
    got = approx.approx_session_outliers(shop.events).collect()
    exact = bots.session_outliers(shop.events).collect()
    activity = sorted(r[1] for r in bots.member_activity(shop.events).collect())
    med = got[0].median_sessions
    ranks = [i for i, v in enumerate(activity) if v == med]
    middle = (len(activity) - 1) / 2
    assert min(abs(r - middle) for r in ranks) <= 0.01 * len(activity)
    assert {r.user_id for r in got} == {r[0] for r in
                                        bots.member_activity(shop.events).where(
                                            F.col("total_sessions") >= 3 * med).collect()}
    assert exact


def test_approx_top_products_bounds(shop):
    exact = {r.product_id: r.total_quantity for r in
             shop.order_lines.distinct().join(shop.products, "product_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("total_quantity")).collect()}
    u = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = approx.approx_top_products(shop.order_lines, shop.products).collect()
    assert len(got) == 10
    for r in got:
        assert abs(r.total_quantity - exact[r.product_id]) <= 0.001 * u
        assert exact[r.product_id] >= tenth - 0.001 * u


def test_approx_top_products_keeps_bound(spark):
    # made-up skewed lines: a few heavy products and a long tail
    rows = [(i, 1 + i % 7 if i % 3 else 1 + i % 500, 1 + i % 2) for i in range(20000)]
    lines = spark.createDataFrame(rows, "item_id long, product_id long, quantity int")
    products = spark.createDataFrame([(p, f"p{p}", "c") for p in range(1, 501)],
                                     "product_id long, product_name string, category string")
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").agg(F.sum("quantity")).collect()}
    u = sum(exact.values())
    got = approx.approx_top_products(lines.repartition(4), products).collect()
    for r in got:
        assert abs(exact[r.product_id] - r.total_quantity) <= 0.001 * u


def test_approx_profile_matches_small_counts_exactly(spark):
    d = data_dir("odd")
    exact = {(r[0], r[1]): r[4] for r in jobs.profile_table(spark, d).collect()}
    approxed = {(r[0], r[1]): r for r in jobs.approx_profile_table(spark, d).collect()}
    assert set(exact) == set(approxed)
    for key, e in exact.items():
        a = approxed[key][4]
        if e < 100:
            assert a == e, key
        else:
            assert abs(a - e) <= 0.05 * e, key


def test_median_of_counts_brute_force(spark):
    for values in ([5], [1, 2], [3, 1, 2], [4, 4, 1, 9, 9, 9], list(range(1, 101)) + [7] * 50):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        got = median_of_counts(df, "v").first()[0]
        assert got == float(np.median(values))


def test_best_split_brute_force(spark):
    rng = np.random.default_rng(1)
    series = {"a": list(rng.normal(10, 1, 12)) + list(rng.normal(20, 1, 12)),
              "b": [5.0] * 10, "c": list(rng.normal(0, 1, 7))}
    rows = [(seg, f"2024-{i + 1:02d}" if i < 12 else f"2025-{i - 11:02d}", float(v))
            for seg, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "seg string, ym string, v double")
    got = {r[0]: r for r in best_split(df, "seg", "ym", "v", 3).collect()}
    for seg, vals in series.items():
        n = len(vals)
        if n < 6:
            assert seg not in got
            continue
        best = None
        for k in range(3, n - 2):
            m1, m2 = np.mean(vals[:k]), np.mean(vals[k:])
            s = k * (n - k) / n * (m2 - m1) ** 2
            if best is None or s > best[0] + 1e-12:
                best = (s, k, m1, m2)
        months = [r[1] for r in rows if r[0] == seg]
        assert got[seg][1] == months[best[1]]
        assert math.isclose(got[seg][4], best[0], rel_tol=1e-9, abs_tol=1e-9)


def test_split_series_finds_two_changes():
    rng = np.random.default_rng(3)
    values = np.array([1.0] * 8 + [10.0] * 8 + [3.0] * 8) + rng.normal(0, 0.5, 24)
    found = []
    threshold = 3.0 * noise_variance(values) * np.log(24)
    _split_series(values, 3, threshold, 0, len(values), found)
    assert sorted(c[0] for c in found) == [8, 16]
    flat = rng.normal(5, 1, 24)
    none = []
    _split_series(flat, 3, 3.0 * noise_variance(flat) * np.log(24), 0, 24, none)
    assert len(none) <= 1


def _series(spark, values, noise=0.5):
    months = [f"{2024 + i // 12}-{i % 12 + 1:02d}" for i in range(len(values))]
    return spark.createDataFrame(
        [("m", "d", "s", ym, float(v), noise) for ym, v in zip(months, values)],
        "metric string, dimension string, segment string, ym string, value double, noise double")


def test_equal_rates_split_at_the_earliest_month(spark):
    series = _series(spark, [100 / 3] * 12)
    assert best_split(series, "segment", "ym", "value", 3).first().onset == "2024-04"


def test_one_odd_month_is_no_change(spark):
    assert split_recursively(_series(spark, [5.0] * 11 + [6.0] + [5.0] * 12)).count() == 0


def test_levels_are_those_of_the_final_regimes(spark):
    got = split_recursively(_series(spark, [1] * 8 + [10] * 8 + [3] * 8)).orderBy("change_ym").collect()
    assert [(r.change_ym, r.level_before, r.level_after) for r in got] == [
        ("2024-09", 1.0, 10.0), ("2025-05", 10.0, 3.0)]


def test_planted_changes_are_found_at_their_months(shop):
    spiked = anomalies.inject_cancel_spike(shop.orders, since="2025-07-01")
    onset = {r.channel: r.onset_ym for r in sales.change_onset(spiked).collect()}
    assert onset["mobile"] == "2025-07"
    found = sales.change_points(spiked, shop.users).where(
        "metric = 'cancel_rate' and segment = 'mobile' and rank = 1").first()
    assert found.change_ym == "2025-07" and found.level_after > found.level_before + 30
    dropped, _ = anomalies.inject_order_drop(shop.orders, shop.users, region="東京都",
                                             since="2025-04-01", p=0.9)
    found = sales.change_points(dropped, shop.users).where(
        "metric = 'orders' and segment = '東京都' and rank = 1").first()
    assert found.change_ym == "2025-04" and found.level_after < found.level_before


def test_later_months_move_the_forecast_but_wrong_dates_do_not(spark, shop):
    moved = shop.orders.where("order_date between '2025-12-01' and '2025-12-28'").withColumn(
        "order_id", F.col("order_id") + 10**9).withColumn(
        "order_date", F.concat(F.lit("2026-01"), F.substring("order_date", 8, 3)))
    out = forecast.sales_forecast(shop.orders.unionByName(moved), horizon=1)
    assert {r.ym for r in out.collect()} == {"2026-02"}
    wrong = spark.createDataFrame([(10**12, 1, "2205-02-03", "completed", 10**7, "web", "food")],
                                  shop.orders.schema)
    stray = shop.orders.unionByName(wrong)
    assert sorted(forecast.sales_forecast(stray).collect(), key=str) == sorted(
        forecast.sales_forecast(shop.orders).collect(), key=str)
    months = {r.ym for r in sales.segment_month_series(stray, shop.users).select("ym").distinct().collect()}
    assert len(months) == 24 and max(months) == "2025-12"


def test_forecast_beats_the_same_month_of_last_year(spark):
    """Three held-out months: the forecast is nearer, and its bounds hold about as often as told."""
    orders = jobs.Shop(spark, data_dir("sf0.1")).orders
    actual = forecast.monthly_completed_sales(orders).toPandas().set_index(["category", "channel", "ym"])["sales"]
    off = plain = total = inside = n = 0
    for r in forecast.sales_forecast(orders.where("order_date < '2025-10-01'"), horizon=3).collect():
        if r.channel is None:
            continue
        sold = actual[r.category, r.channel, r.ym]
        off += abs(r.forecast_sales - sold)
        plain += abs(actual[r.category, r.channel, r.ym.replace("2025", "2024")] - sold)
        total += sold
        inside += r.low_sales <= sold <= r.high_sales
        n += 1
    assert n == 72 and off < 0.15 * total and off < 0.5 * plain
    assert 0.65 <= inside / n <= 1


def test_seasons_and_levels_are_recovered(spark):
    """Four made-up years with a strong December, and a level that doubles at the end."""
    rows, n = [], 0
    for t in range(48):
        days = pd.Period(f"{2020 + t // 12}-{t % 12 + 1:02d}").days_in_month
        for _ in range(days):
            n += 1
            rows.append((n, 1, f"{2020 + t // 12}-{t % 12 + 1:02d}-01", "completed",
                         (100 + 100 * (t % 12 == 11)) * (1 + (t >= 40)), "web", "food"))
    orders = spark.createDataFrame(rows, LANDING["shop_orders"].schema)
    found = {r.ym: r for r in forecast.sales_forecast(orders, horizon=12).collect()}
    assert abs(found["2024-02"].forecast_sales / (200 * 29) - 1) < 0.15
    assert 1.5 < found["2024-12"].forecast_sales / found["2024-10"].forecast_sales < 2.1
    assert forecast.sales_forecast(orders.limit(0)).count() == 0
    one = forecast.sales_forecast(orders.where("order_date = '2020-01-01'"), horizon=2).collect()
    assert [round(r.forecast_sales) for r in one] == [2900, 3100]


def test_generated_shop_keeps_invariants(spark, shop):
    catalog = synthetic.generate_catalog(spark, shop.products, 1500)
    assert catalog.select("product_id").distinct().count() == 1500
    bounds = "select category, min(price) low, max(price) high from {t} group by category"
    landed, made = (spark.sql(bounds, t=t).collect() for t in (shop.products, catalog))
    low, high = ({r.category: r[i] for r in landed} for i in (1, 2))
    assert all(low[r.category] - 100 < r.low and r.high < high[r.category] + 100 for r in made)
    places = ["北海道", "東京都"]
    generated = synthetic.generate_test_shop(spark, catalog, places, 500, 3000, 8000, seed=3)
    summary = {r.table_name: r for r in synthetic.shop_summary(generated).collect()}
    assert summary["users"].rows == 500 and summary["orders"].rows == 3000
    assert summary["events"].rows == 8000
    assert all(r.violations == 0 for r in summary.values())
    again = synthetic.generate_test_shop(spark, catalog.repartition(3), places, 500, 3000, 8000,
                                         seed=3)
    assert generated.orders.exceptAll(again.orders).count() == 0
    mix = {r[0]: r[1] for r in generated.orders.groupBy("status").count().collect()}
    assert abs(mix["completed"] / 3000 - 4 / 6) < 0.05


def test_hot_key_join_equals_plain_join(spark):
    # made-up facts where one key holds a third of the rows
    facts = spark.createDataFrame([(i, 7 if i % 3 == 0 else i % 50, i) for i in range(3000)]
                                  + [(9999, None, 0)], "id long, k long, v long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)], "k long, name string")
    hot = find_hot_keys(facts, "k", hot_share=0.05, sample_fraction=0.5)
    assert hot == [7]
    for how, keys in itertools.product(("inner", "left", "left_semi"), ([], hot)):
        plain = facts.join(dim, "k", how)
        split = join_hot_keys_apart(facts, dim, "k", keys, how)
        assert normalise(plain.collect()) == normalise(split.select(*plain.columns).collect())


def test_hot_keys_are_found_in_one_scan(spark, monkeypatch):
    ran = []
    facts = spark.createDataFrame([(7 if i % 3 == 0 else None if i % 3 == 1 else i,)
                                   for i in range(3000)], "k long")
    collect = type(facts).collect
    monkeypatch.setattr(type(facts), "collect", lambda df: ran.append(df) or collect(df))
    assert find_hot_keys(facts, "k", sample_fraction=0.5) == [7]
    assert find_hot_keys(facts.where("k is null"), "k") == []
    assert "ReusedExchange" in ran[0]._jdf.queryExecution().executedPlan().toString()


def test_quarantine_reads_events_of_hot_and_unknown_members_together(spark):
    # made-up events: a third of a known member, a third of a missing one, the rest signed out; all sent twice
    events = [(i, (1, 2, None)[i % 3], 1, "food", "view", "2025-07-01", "web")
              for i in range(3000)] * 2
    tables = {name: spark.createDataFrame(rows, LANDING[name].schema) for name, rows in {
        "shop_events": events, "shop_products": [(1, "tea", "food", 500, 300)],
        "shop_users": [(1, "Sato", 30, "M", "東京都", "2024-01-01", None)] * 2}.items()}
    judged = quality.verdicts(tables, "shop_events")
    assert judged.columns == [*LANDING["shop_events"].schema.names, "reason"]
    found = {(r.user_id, r.reason): r["count"]
             for r in judged.groupBy("user_id", "reason").count().collect()}
    assert found == {(1, None): 1000, (2, "orphan_ref"): 1000, (None, None): 1000}
    plan = judged._jdf.queryExecution().sparkPlan().toString()
    assert sum("Scan" in line and "session_id" in line for line in plan.splitlines()) == 2


def test_valid_trip_sample_and_preview(spark):
    d = data_dir("odd")
    shop = Shop(spark, d)
    got = explore.valid_trip_sample(shop.trips).collect()
    assert len(got) == 500
    assert all(r.trip_distance > 0 and r.fare_amount > 0 for r in got)
    preview = explore.preview_raw_orders(shop.orders).collect()
    assert len(preview) == 10 and len(preview[0]) == 7
    all_rows = shop.orders.collect()
    assert all(all_rows.count(r) >= preview.count(r) for r in preview)
