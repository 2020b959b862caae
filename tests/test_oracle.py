"""Each query that has a DuckDB statement beside it must return the same rows.

The statements are written independently of the Spark plans (plain joins,
no pre-aggregation tricks), over the same Parquet files.
"""

import importlib
import inspect
import os

import pytest

from compare import assert_same
from estate_analytics.sources.tables import Tables

MODULES = [
    "estate_analytics.plans.search",
    "estate_analytics.plans.reports",
    "estate_analytics.plans.market",
    "estate_analytics.plans.finance",
    "estate_analytics.plans.pricing",
    "estate_analytics.plans.workforce",
    "estate_analytics.plans.rules",
    "estate_analytics.plans.feeds",
    "estate_analytics.plans.valuation",
    "estate_analytics.plans.publishing",
    "estate_analytics.operators.changes",
    "estate_analytics.operators.maintenance",
    "estate_analytics.operators.quality",
]


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None and fn.__module__ == mod_name:
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_at_scale(spark, data_dir, duck_sf, fn, sql):
    t = Tables.read(spark, os.path.join(data_dir, "sf0.01"))
    assert_same(fn(t), duck_sf, sql)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, data_dir, duck_odd, fn, sql):
    t = Tables.read(spark, os.path.join(data_dir, "odd"))
    assert_same(fn(t), duck_odd, sql)
