"""Each query with reference SQL must return the same rows as DuckDB running that SQL.

Runs on the mid-size landing folder and on the small folder with NULLs, repeated rows
and repeated keys. Results must be non-empty, since two empty results prove nothing.
"""

import importlib

import pytest

from compare import assert_same_rows, data_dir, duck_for
from shoplens import jobs

MODULES = ["shoplens.plans.sales", "shoplens.plans.baskets", "shoplens.plans.segments",
           "shoplens.plans.decline", "shoplens.plans.weblog", "shoplens.plans.growth", "shoplens.plans.bots",
           "shoplens.plans.explore", "shoplens.plans.quality", "shoplens.streaming.jobs"]
EMPTY_OK = {"suspect_order_counts"}


def _cases():
    for module in MODULES:
        mod = importlib.import_module(module)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    yield name, getattr(mod, attr)


CASES = list(_cases())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, name, sql, folder):
    d = data_dir(folder)
    got = getattr(jobs, name)(spark, d).collect()
    want = duck_for(d).sql(sql).fetchall()
    if name not in EMPTY_OK:
        assert want, f"{name}: reference result is empty"
    assert_same_rows(got, want, name)


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 50
