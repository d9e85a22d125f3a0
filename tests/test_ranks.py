"""Running totals over whole tables."""

import random

from pyspark.sql import functions as F

from shoplens.operators.ranks import total_before


def test_total_before_equals_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 1, 2, 3, 50]), rng.randrange(5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score int, size long").repartition(5)
    found = total_before(df, "size", [F.desc("score"), F.asc("id")], "before").collect()
    want, total = {}, 0
    for i, score, size in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])):
        want[i] = total
        total += size
    assert {r.id: r.before for r in found} == want
    assert found[0].asDict().keys() == {"id", "score", "size", "before"}


def test_total_before_without_rows(spark):
    assert total_before(spark.range(0), F.lit(1), ["id"], "n").count() == 0
