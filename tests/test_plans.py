"""Plan shape: filters reach the scan, no Python in the plans, no row-level sort of a whole group."""

from __future__ import annotations

import pytest

from fieldfare.plans import fares
from fieldfare.queries import fares as fare_queries
from fieldfare.queries import players as player_queries
from fieldfare.sources.quotes import read_fare_quotes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_economy_filter_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(fares.fares_by_lead_time(read_fare_quotes(spark, tiny)))
    assert "EqualTo(cabin_class,economy)" in plan
    assert "ReadSchema: struct<quote_id:bigint,days_until_flight:int,cabin_class:string,base_fare:decimal(12,2)>" in plan


@pytest.mark.parametrize("module", [fare_queries, player_queries])
def test_no_python_evaluation(spark, tiny, module):
    import inspect

    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if fn.__module__ != module.__name__:
            continue
        plan = _plan(fn(spark, tiny))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_percentiles_never_number_raw_rows(spark, tiny):
    plan = _plan(fares.lead_time_percentiles(read_fare_quotes(spark, tiny)))
    assert "row_number" not in plan.lower()
