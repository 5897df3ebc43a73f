"""Small hand-made inputs for edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldfare.sources.schemas import FANTASY_PLAYERS_SCHEMA, FARE_QUOTES_SCHEMA

BASE_DAY = dt.date(2022, 5, 2)


def quote(**values) -> dict:
    """A made-up economy quote on one route; keyword arguments override any column."""
    row = {
        "quote_id": None,
        "observed_at": dt.datetime(2022, 5, 2, 10, 0, 0),
        "received_at": dt.datetime(2022, 5, 2, 10, 5, 0),
        "search_date": BASE_DAY,
        "departure_date": BASE_DAY + dt.timedelta(days=30),
        "days_until_flight": 30,
        "origin": "AAA",
        "destination": "BBB",
        "origin_city": "Alpha",
        "destination_city": "Beta",
        "airline_name": "Test Air",
        "airline_code": "TA",
        "cabin_class": "economy",
        "num_stops": 0,
        "is_nonstop": 1,
        "base_fare": Decimal("100.00"),
        "is_refundable": 0,
        "seats_remaining": 5,
        "departure_dow": "Wednesday",
        "departure_month": 6,
        "departure_month_name": "June",
        "departure_hour": 10,
    }
    row.update(values)
    if isinstance(row["base_fare"], int | float | str):
        row["base_fare"] = Decimal(str(row["base_fare"])).quantize(Decimal("0.01"))
    return row


def quotes_df(spark, rows: list[dict]):
    """A fare_quotes DataFrame; quote ids are numbered when not given."""
    fixed = []
    for i, r in enumerate(rows):
        r = dict(r)
        if r["quote_id"] is None:
            r["quote_id"] = 1000 + i
        fixed.append(tuple(r[f.name] for f in FARE_QUOTES_SCHEMA.fields))
    return spark.createDataFrame(fixed, FARE_QUOTES_SCHEMA)


def player(**values) -> dict:
    """A made-up player export row; keyword arguments override any column."""
    row = {
        "player_id": None, "pool_id": 1, "row_no": None, "name": "Test Player", "position": "MID", "cost": 50,
        "goals_scored": 1, "assists": 1, "goals_conceded": 1, "saves": 0, "minutes": 900, "yellow_cards": 0,
        "red_cards": 0, "influence": Decimal("10.0"), "creativity": Decimal("10.0"), "threat": Decimal("10.0"),
        "ict": Decimal("150.0"),
    }
    row.update(values)
    for k in ("influence", "creativity", "threat", "ict"):
        if isinstance(row[k], int | float | str):
            row[k] = Decimal(str(row[k])).quantize(Decimal("0.1"))
    return row


def players_df(spark, rows: list[dict]):
    fixed = []
    for i, r in enumerate(rows):
        r = dict(r)
        r["player_id"] = r["player_id"] if r["player_id"] is not None else i + 1
        r["row_no"] = r["row_no"] if r["row_no"] is not None else i
        fixed.append(tuple(r[f.name] for f in FANTASY_PLAYERS_SCHEMA.fields))
    return spark.createDataFrame(fixed, FANTASY_PLAYERS_SCHEMA)
