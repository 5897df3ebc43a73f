"""Legal but extreme inputs, made up for the tests."""

from __future__ import annotations

import pytest

from builders import quote, quotes_df
from fieldfare.functions.draws import poisson_cdf
from fieldfare.plans import fares
from fieldfare.sources.readers import read_csv
from fieldfare.sources.schemas import FANTASY_PLAYERS_SCHEMA
from pyspark.sql import functions as F

LARGEST = "9999999999.99"


@pytest.mark.parametrize("name", ["fares_by_weekday", "fares_by_month", "stop_cost", "nonstop_premium", "business_premium",
                                  "lead_time_savings", "route_volatility", "route_lead_time_savings"])
def test_largest_fare(spark, name):
    rows = [quote(base_fare=LARGEST, days_until_flight=d, num_stops=s, is_nonstop=1 - s, cabin_class=c)
            for d in (3, 40) for s in (0, 1) for c in ("economy", "business")]
    assert getattr(fares, name)(quotes_df(spark, rows)).count() > 0


def test_poisson_distribution_of_a_large_rate(spark):
    cdf = spark.range(1).select(poisson_cdf(F.lit(900.0)).alias("c")).first().c
    assert cdf[-1] == pytest.approx(1.0) and cdf[900] == pytest.approx(0.5089, abs=1e-3)


def test_csv_header_must_match(spark, tmp_path):
    names = [field.name for field in FANTASY_PLAYERS_SCHEMA.fields]
    wrong = ["goal_scored" if name == "goals_scored" else name for name in names]
    (tmp_path / "players.csv").write_text(",".join(wrong) + "\n")
    with pytest.raises(ValueError, match="missing column goals_scored.*unknown column goal_scored"):
        read_csv(spark, str(tmp_path / "players.csv"), FANTASY_PLAYERS_SCHEMA)
