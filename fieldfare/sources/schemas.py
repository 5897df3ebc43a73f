"""Declared schemas of the input feeds and lookup tables.

Feeds are always read with these schemas, never with type inference, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

FARE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("search_date", T.DateType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("days_until_flight", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("cabin_class", T.StringType()),
        T.StructField("num_stops", T.IntegerType()),
        T.StructField("is_nonstop", T.IntegerType()),
        T.StructField("base_fare", T.DecimalType(12, 2)),
        T.StructField("is_refundable", T.IntegerType()),
        T.StructField("seats_remaining", T.IntegerType()),
        T.StructField("departure_dow", T.StringType()),
        T.StructField("departure_month", T.IntegerType()),
        T.StructField("departure_month_name", T.StringType()),
        T.StructField("departure_hour", T.IntegerType()),
    ]
)

FANTASY_PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("pool_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("goals_conceded", T.IntegerType()),
        T.StructField("saves", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("yellow_cards", T.IntegerType()),
        T.StructField("red_cards", T.IntegerType()),
        T.StructField("influence", T.DecimalType(12, 1)),
        T.StructField("creativity", T.DecimalType(12, 1)),
        T.StructField("threat", T.DecimalType(12, 1)),
        T.StructField("ict", T.DecimalType(12, 1)),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("utc_offset", T.StringType()),
        T.StructField("is_hub", T.BooleanType()),
    ]
)

CARRIERS_SCHEMA = T.StructType(
    [
        T.StructField("airline_code", T.StringType()),
        T.StructField("airline_name", T.StringType()),
        T.StructField("alliance", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

PLAYER_GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_row_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("goals_scored", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
        T.StructField("goals_conceded", T.IntegerType()),
        T.StructField("saves", T.IntegerType()),
    ]
)

TRACKED_FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("airline_code", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("departure_hour", T.IntegerType()),
    ]
)

FLIGHT_CHECKS_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("checked_on", T.DateType()),
        T.StructField("base_fare", T.DecimalType(12, 2)),
    ]
)

SCHEMAS = {
    "fare_quotes": FARE_QUOTES_SCHEMA,
    "fantasy_players": FANTASY_PLAYERS_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "carriers": CARRIERS_SCHEMA,
    "player_games": PLAYER_GAMES_SCHEMA,
    "tracked_flights": TRACKED_FLIGHTS_SCHEMA,
    "flight_checks": FLIGHT_CHECKS_SCHEMA,
}

# Column names of the CSV season export and the snake_case names they map to.
PLAYER_CSV_HEADERS = {
    "Player ID": "player_id",
    "Name": "name",
    "Position": "position",
    "Cost": "cost",
    "Goals_scored": "goals_scored",
    "Assists": "assists",
    "Goals_conceded": "goals_conceded",
    "Saves": "saves",
    "Minutes": "minutes",
    "Yellow_cards": "yellow_cards",
    "Red_cards": "red_cards",
    "Influence": "influence",
    "Creativity": "creativity",
    "Threat": "threat",
    "ICT": "ict",
}
