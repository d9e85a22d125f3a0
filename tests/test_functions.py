import datetime
from fractions import Fraction

from pyspark.sql import functions as F

from shoplens.functions import age_group, parse_date, percent, uniform_draw, year_month


def test_parse_date_is_strict(spark):
    # made-up date text covering the malformed forms seen in landing data
    texts = ["2025-03-07", "2025/03/07", "20250611", "2025-02-30", "2024-13-01", " 2025-03-07",
             "", "n/a", None, "2025-3-7", "2025-03-07\n", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [datetime.date(2025, 3, 7)] + [None] * 8 + [None, None, datetime.date(2024, 2, 29)]
    ym = [r[0] for r in df.select(year_month("s")).collect()]
    assert ym[0] == "2025-03" and ym[-1] == "2024-02" and ym[1] is None


def test_age_group_bounds_and_null(spark):
    df = spark.createDataFrame([(a,) for a in [0, 19, 20, 29, 30, 49, 50, 130, None]], "a int")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == ["10代", "10代", "20代", "20代", "30代", "40代", "50代以上", "50代以上",
                   "50代以上"]


def _half_up(a, b):
    units = (abs(Fraction(a * 100, b)) * 20 + 1) // 2
    return float(units) / 10 * (1 if a * b >= 0 else -1)


def test_percent_rounds_half_away_from_zero_exactly(spark):
    rows = [(a, b) for a in range(-41, 42) for b in range(-9, 10)]
    rows += [(10**15 + 7, 3 * 10**11 + 1), (2, 3), (1, 0), (None, 4), (4, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    for a, b, p in df.select("a", "b", percent("a", "b")).collect():
        if a is None or b is None or b == 0:
            assert p is None
        else:
            assert p == _half_up(a, b), (a, b, p)


def test_uniform_draw_depends_only_on_key(spark):
    df = spark.range(0, 5000)
    a = df.select("id", uniform_draw(7, "t", "id").alias("u"))
    b = df.repartition(13).select("id", uniform_draw(7, "t", "id").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.02
