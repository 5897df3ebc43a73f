"""Every analysis with a reference statement equals it exactly, on tables with nulls and copies."""

from __future__ import annotations

import os

import pytest

from fieldfare.plans.reference_sql import BY_QUERY
from reference import compare


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference(spark, odd, name):
    spark_cols, duck_cols, only_spark, only_duck = compare(spark, odd, name, BY_QUERY[name])
    assert spark_cols == duck_cols
    assert only_spark == [] and only_duck == []
