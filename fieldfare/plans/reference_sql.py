"""DuckDB SQL stating what the analyses return, to cross-check the Spark plans.

Each constant is one query over the input tables registered as views under
their own names (``fare_quotes``, ``fantasy_players``).  DuckDB divides
decimals in floating point, so these statements do all money and ratio
arithmetic in HUGEINT: fares as integer cents, means in units of 1e-18 of a
dollar, and rounding half away from zero by integer division.  That states the
exact values the Spark plans compute in decimal arithmetic.

The statements are written plainly, row by row (window numbering, self-joins,
enumeration of squads), rather than mirroring the Spark plans.
"""

from __future__ import annotations

from fieldfare.sources.schemas import FANTASY_PLAYERS_SCHEMA, FARE_QUOTES_SCHEMA

E16 = "CAST(10000000000000000 AS HUGEINT)"


def _half_away(a: str, b: str) -> str:
    """a / b rounded half away from zero to an integer; NULL when b is 0 or NULL."""
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END) "
        f"* ((2 * abs({a}) + abs({b})) // (2 * abs({b}))) END)"
    )


CENTS = "CAST(base_fare * 100 AS HUGEINT)"


def _sum_cents(cond: str | None = None) -> str:
    inner = CENTS if cond is None else f"CASE WHEN {cond} THEN {CENTS} END"
    return f"CAST(sum({inner}) AS HUGEINT)"


def _n(cond: str | None = None) -> str:
    return "count(base_fare)" if cond is None else f"count(CASE WHEN {cond} THEN base_fare END)"


def _mean_cents(cond: str | None = None) -> str:
    """Mean fare rounded half away from zero, in integer cents."""
    return _half_away(_sum_cents(cond), _n(cond))


def _mean18(cond: str | None = None) -> str:
    """Mean fare in units of 1e-18 dollar, rounded half away from zero."""
    return _half_away(f"{_sum_cents(cond)} * {E16}", _n(cond))


def _money(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2))"


def _money18(m18: str) -> str:
    return _money(_half_away(m18, E16))


def _tenths(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to one place, as DOUBLE."""
    return f"(CAST({_half_away(f'1000 * ({num})', den)} AS DOUBLE) / 10.0)"


UNIQUE = "q AS (SELECT DISTINCT * FROM fare_quotes)"
ECONOMY = "e AS (SELECT * FROM q WHERE cabin_class = 'economy')"
ROUTE = "(origin || ' → ' || destination)"

LEAD9 = """CASE WHEN days_until_flight BETWEEN 0 AND 7 THEN '0-7 days'
  WHEN days_until_flight BETWEEN 8 AND 14 THEN '8-14 days'
  WHEN days_until_flight BETWEEN 15 AND 21 THEN '15-21 days'
  WHEN days_until_flight BETWEEN 22 AND 30 THEN '22-30 days'
  WHEN days_until_flight BETWEEN 31 AND 45 THEN '31-45 days'
  WHEN days_until_flight BETWEEN 46 AND 60 THEN '46-60 days'
  WHEN days_until_flight BETWEEN 61 AND 90 THEN '61-90 days'
  WHEN days_until_flight BETWEEN 91 AND 120 THEN '91-120 days'
  ELSE '121+ days' END"""
LEAD5 = """CASE WHEN days_until_flight BETWEEN 0 AND 7 THEN '0-7 days'
  WHEN days_until_flight BETWEEN 8 AND 21 THEN '8-21 days'
  WHEN days_until_flight BETWEEN 22 AND 45 THEN '22-45 days'
  WHEN days_until_flight BETWEEN 46 AND 90 THEN '46-90 days'
  ELSE '91+ days' END"""
LEAD3 = """CASE WHEN days_until_flight BETWEEN 0 AND 21 THEN 'short notice'
  WHEN days_until_flight BETWEEN 22 AND 60 THEN 'sweet spot'
  ELSE 'far ahead' END"""
DAYPART = """CASE WHEN departure_hour BETWEEN 6 AND 8 THEN 'early morning'
  WHEN departure_hour BETWEEN 9 AND 11 THEN 'morning'
  WHEN departure_hour BETWEEN 12 AND 14 THEN 'midday'
  WHEN departure_hour BETWEEN 15 AND 17 THEN 'afternoon'
  WHEN departure_hour BETWEEN 18 AND 20 THEN 'evening'
  ELSE 'night' END"""
SEASON = """CASE WHEN departure_month IN (12, 1, 2) THEN 'winter'
  WHEN departure_month IN (3, 4, 5) THEN 'spring'
  WHEN departure_month IN (6, 7, 8) THEN 'summer'
  ELSE 'fall' END"""
SEATS = """CASE WHEN seats_remaining IS NULL THEN 'not disclosed'
  WHEN seats_remaining <= 3 THEN 'very scarce'
  WHEN seats_remaining <= 6 THEN 'limited'
  ELSE 'available' END"""

STATS = (
    f"{_money(_mean_cents())} AS avg_fare, CAST(min(base_fare) AS DECIMAL(16,2)) AS min_fare, "
    "CAST(max(base_fare) AS DECIMAL(16,2)) AS max_fare"
)
AVG = f"{_money(_mean_cents())} AS avg_fare"


FARE_OVERVIEW = f"""WITH {UNIQUE}
SELECT count(*) AS total_records, min(search_date) AS earliest_search, max(search_date) AS latest_search,
  min(departure_date) AS earliest_departure, max(departure_date) AS latest_departure,
  CAST(min(base_fare) AS DECIMAL(16,2)) AS min_fare, CAST(max(base_fare) AS DECIMAL(16,2)) AS max_fare,
  {_money(_mean_cents())} AS avg_fare
FROM q"""

CABIN_MIX = f"""WITH {UNIQUE},
g AS (SELECT cabin_class, count(*) AS num_records, {STATS} FROM q GROUP BY cabin_class)
SELECT cabin_class, num_records, {_tenths('num_records', 'CAST(sum(num_records) OVER () AS HUGEINT)')} AS pct_of_total,
  avg_fare, min_fare, max_fare
FROM g"""

ROUTE_COVERAGE = f"""WITH {UNIQUE}
SELECT {ROUTE} AS route, (origin_city || ' → ' || destination_city) AS route_cities, count(*) AS num_records, {AVG}
FROM q GROUP BY 1, 2"""

FARE_NULL_AUDIT = f"""WITH {UNIQUE}
SELECT count(*) FILTER (WHERE base_fare IS NULL) AS null_fares,
  count(*) FILTER (WHERE departure_date IS NULL) AS null_dep_dates,
  count(*) FILTER (WHERE search_date IS NULL) AS null_search_dates,
  count(*) FILTER (WHERE days_until_flight IS NULL) AS null_days_ahead,
  count(*) FILTER (WHERE airline_name IS NULL) AS null_airline
FROM q"""

FARES_BY_LEAD_TIME = f"""WITH {UNIQUE}, {ECONOMY}
SELECT {LEAD9} AS booking_window, count(*) AS num_flights, {STATS}
FROM e GROUP BY 1"""

LEAD_TIME_PERCENTILES = f"""WITH {UNIQUE}, {ECONOMY},
w AS (SELECT {LEAD5} AS window_bucket, base_fare FROM e),
r AS (SELECT window_bucket, base_fare,
        row_number() OVER (PARTITION BY window_bucket ORDER BY base_fare ASC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY window_bucket) AS n
      FROM w)
SELECT window_bucket, count(*) AS num_records, {AVG},
  {_money(_mean_cents('100 * rn BETWEEN 24 * n AND 26 * n'))} AS p25_fare,
  {_money(_mean_cents('100 * rn BETWEEN 49 * n AND 51 * n'))} AS p50_fare,
  {_money(_mean_cents('100 * rn BETWEEN 74 * n AND 76 * n'))} AS p75_fare
FROM r GROUP BY window_bucket"""

ROUTE_LEAD_TIME = f"""WITH {UNIQUE}, {ECONOMY}
SELECT {ROUTE} AS route, {LEAD5} AS booking_window, count(*) AS num_records, {AVG}
FROM e GROUP BY 1, 2"""

LEAD_TIME_SAVINGS = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {LEAD5} AS booking_window, {_mean_cents()} AS c FROM e GROUP BY 1),
b AS (SELECT max(CASE WHEN booking_window = '0-7 days' THEN c END) AS last_c,
        bool_or(booking_window = '0-7 days') AS has_last FROM g)
SELECT booking_window, {_money('c')} AS avg_fare, {_money('last_c')} AS last_minute_avg,
  {_money('last_c - c')} AS savings_vs_last_minute, {_tenths('last_c - c', 'last_c')} AS pct_cheaper
FROM g, b WHERE has_last"""


def _vs_mean_of_means(group_cols: str, out_cols: str, extra: str = "") -> str:
    return f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {group_cols}, count(*) AS num_flights, {_mean18()} AS m, {STATS} FROM e GROUP BY ALL),
a AS (SELECT g.*, {_half_away('CAST(sum(m) OVER () AS HUGEINT)', 'count(m) OVER ()')} AS a FROM g)
SELECT {out_cols}, {_money18('m - a')} AS diff{extra}
FROM a"""


FARES_BY_WEEKDAY = (
    _vs_mean_of_means("departure_dow", "departure_dow AS day_of_week, num_flights, avg_fare, min_fare, max_fare")
    .replace(" AS diff", " AS diff_from_weekly_avg")
)

FARES_BY_MONTH = (
    _vs_mean_of_means(
        "departure_month, departure_month_name",
        "departure_month AS month_num, departure_month_name AS month, num_flights, avg_fare",
        f", {_tenths('m - a', 'a')} AS pct_vs_annual_avg",
    ).replace(" AS diff,", " AS diff_from_annual_avg,")
)

ROUTE_WEEKDAY_RANK = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, departure_dow, {_mean18()} AS m FROM e GROUP BY 1, 2)
SELECT route, departure_dow, {_money18('m')} AS avg_fare,
  CAST(rank() OVER (PARTITION BY route ORDER BY m ASC NULLS FIRST) AS INTEGER) AS price_rank
FROM g"""

WEEKDAY_LEAD_TIME_GRID = f"""WITH {UNIQUE}, {ECONOMY}
SELECT departure_dow, {LEAD5} AS booking_window, count(*) AS num_records, {AVG}
FROM e GROUP BY 1, 2"""

ROUTE_MONTH_RANK = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, departure_month_name, departure_month, {_mean18()} AS m FROM e GROUP BY 1, 2, 3)
SELECT route, departure_month_name AS month, {_money18('m')} AS avg_fare,
  CAST(rank() OVER (PARTITION BY route ORDER BY m ASC NULLS FIRST) AS INTEGER) AS cheapest_month_rank
FROM g"""

FARES_BY_SEASON = f"""WITH {UNIQUE}, {ECONOMY}
SELECT {SEASON} AS season, count(*) AS num_flights, {AVG}, CAST(min(base_fare) AS DECIMAL(16,2)) AS min_fare
FROM e GROUP BY 1"""

FARES_BY_AIRLINE = f"""WITH {UNIQUE}, {ECONOMY}
SELECT airline_name, count(*) AS num_records, {STATS},
  {_money(_mean_cents('is_nonstop = 1'))} AS avg_nonstop_fare,
  {_money(_mean_cents('is_nonstop = 0'))} AS avg_connecting_fare
FROM e GROUP BY 1"""

NONSTOP_PREMIUM = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT airline_name, {_mean18('is_nonstop = 1')} AS n18, {_mean18('is_nonstop = 0')} AS k18 FROM e GROUP BY 1)
SELECT airline_name, {_money18('n18')} AS avg_nonstop, {_money18('k18')} AS avg_connecting,
  {_money18('n18 - k18')} AS nonstop_premium, {_tenths('n18 - k18', 'k18')} AS nonstop_pct_more_expensive
FROM g WHERE n18 IS NOT NULL AND k18 IS NOT NULL"""

AIRLINE_LEAD_TIME = f"""WITH {UNIQUE}, {ECONOMY}
SELECT airline_name, {LEAD3} AS booking_window, count(*) AS num_records, {AVG}
FROM e GROUP BY 1, 2"""

FARES_BY_HOUR = f"""WITH {UNIQUE}, {ECONOMY}
SELECT departure_hour, {DAYPART} AS time_of_day, count(*) AS num_flights, {AVG}
FROM e GROUP BY 1, 2"""

DAYPART_RANK = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {DAYPART} AS time_of_day, count(*) AS num_flights, {_mean18()} AS m FROM e GROUP BY 1)
SELECT time_of_day, num_flights, {_money18('m')} AS avg_fare,
  CAST(rank() OVER (ORDER BY m ASC NULLS FIRST) AS INTEGER) AS price_rank
FROM g"""

CABIN_STOPS_GRID = f"""WITH {UNIQUE}
SELECT cabin_class, num_stops, count(*) AS num_records, {STATS}
FROM q GROUP BY 1, 2"""

BUSINESS_PREMIUM = f"""WITH {UNIQUE},
g AS (SELECT {ROUTE} AS route, {_mean18("cabin_class = 'economy'")} AS ec, {_mean18("cabin_class = 'business'")} AS bu
      FROM q GROUP BY 1)
SELECT route, {_money18('ec')} AS economy_avg, {_money18('bu')} AS business_avg,
  {_money18('bu - ec')} AS business_premium, {_money(_half_away('100 * bu', 'ec'))} AS business_multiple
FROM g WHERE ec IS NOT NULL AND bu IS NOT NULL"""

STOP_COST = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT num_stops, count(*) AS num_records, {_mean18()} AS m FROM e GROUP BY 1),
b AS (SELECT g.*, first_value(m) OVER (ORDER BY num_stops ASC NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base FROM g)
SELECT num_stops, num_records, {_money18('m')} AS avg_fare, {_money18('m - base')} AS extra_cost_vs_nonstop
FROM b"""

ROUTE_ROLLING_FARE = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, search_date, {_mean_cents()} AS c FROM e GROUP BY 1, 2),
w AS (SELECT route, search_date, c,
        CAST(sum(c) OVER r AS HUGEINT) AS s7, count(c) OVER r AS n7
      FROM g WINDOW r AS (PARTITION BY route ORDER BY search_date ASC NULLS FIRST
        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT route, search_date, {_money('c')} AS daily_avg_fare, {_money(_half_away('s7', 'n7'))} AS rolling_7day_avg
FROM w"""

DEAL_LABELS = f"""WITH {UNIQUE},
r AS (SELECT quote_id, {ROUTE} AS route, cabin_class, departure_date, airline_name, base_fare,
        rank() OVER p - 1 AS r1, count(*) OVER (PARTITION BY origin, destination, cabin_class) - 1 AS n1
      FROM q WINDOW p AS (PARTITION BY origin, destination, cabin_class ORDER BY base_fare ASC NULLS FIRST))
SELECT quote_id, route, cabin_class, departure_date, airline_name, base_fare,
  CASE WHEN n1 = 0 THEN 0.0 ELSE CAST({_half_away('1000 * r1', 'n1')} AS DOUBLE) / 10.0 END AS price_percentile,
  CASE WHEN n1 = 0 OR 10 * r1 <= 2 * n1 THEN 'great deal'
       WHEN 10 * r1 <= 4 * n1 THEN 'good price'
       WHEN 10 * r1 <= 7 * n1 THEN 'average'
       ELSE 'expensive' END AS price_label
FROM r"""

DAILY_CHEAPEST_FARE = f"""WITH {UNIQUE}, {ECONOMY},
m AS (SELECT search_date, {ROUTE} AS route, airline_name, base_fare,
        min(base_fare) OVER (PARTITION BY search_date, {ROUTE}) AS lowest FROM e)
SELECT search_date, route, 'economy' AS cabin_class, min(lowest) AS cheapest_fare,
  min(airline_name) FILTER (WHERE base_fare = lowest) AS airline_name
FROM m GROUP BY 1, 2"""

ROUTE_VOLATILITY = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, count(*) AS num_records, {_mean18()} AS m,
        min(base_fare) AS lo, max(base_fare) AS hi FROM e GROUP BY 1)
SELECT route, num_records, {_money18('m')} AS avg_fare, CAST(lo AS DECIMAL(16,2)) AS min_fare,
  CAST(hi AS DECIMAL(16,2)) AS max_fare, CAST(hi - lo AS DECIMAL(16,2)) AS fare_range,
  {_tenths(f'CAST((hi - lo) * 100 AS HUGEINT) * {E16}', 'm')} AS volatility_pct
FROM g"""

REFUNDABLE_FARES = f"""WITH {UNIQUE}
SELECT cabin_class, CASE WHEN is_refundable = 1 THEN 'refundable' ELSE 'non-refundable' END AS ticket_type,
  count(*) AS num_records, {AVG}
FROM q GROUP BY 1, 2"""

SEAT_SCARCITY = f"""WITH {UNIQUE}, {ECONOMY}
SELECT {SEATS} AS seat_availability, count(*) AS num_records, {AVG}
FROM e GROUP BY 1"""

BEST_BOOKING_WINDOWS = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, {LEAD5} AS optimal_booking_window, count(*) AS n, {_mean_cents()} AS c
      FROM e GROUP BY 1, 2 HAVING count(*) >= 50),
r AS (SELECT route, optimal_booking_window, c,
        CAST(rank() OVER (PARTITION BY route ORDER BY c ASC NULLS FIRST) AS INTEGER) AS cheapness_rank FROM g)
SELECT route, optimal_booking_window, {_money('c')} AS expected_avg_fare, cheapness_rank
FROM r WHERE cheapness_rank <= 2"""

BOOKING_SUMMARY = f"""WITH {UNIQUE}, {ECONOMY},
levels AS (
  SELECT 'booking window' AS factor, {LEAD5} AS level, base_fare FROM e
  UNION ALL SELECT 'weekday', departure_dow, base_fare FROM e
  UNION ALL SELECT 'month', departure_month_name, base_fare FROM e
  UNION ALL SELECT 'time of day', {DAYPART}, base_fare FROM e
  UNION ALL SELECT 'stops', CAST(num_stops AS VARCHAR), base_fare FROM e
  UNION ALL SELECT 'airline', airline_name, base_fare FROM e),
g AS (SELECT factor, level, {_mean18()} AS m FROM levels WHERE level IS NOT NULL GROUP BY 1, 2),
r AS (SELECT factor, level, m, row_number() OVER (PARTITION BY factor ORDER BY m, level) AS pick,
        max(m) OVER (PARTITION BY factor) AS top FROM g WHERE m IS NOT NULL)
SELECT factor, level AS optimal_value,
  'mean ' || CAST({_money18('m')} AS VARCHAR) || ', highest ' || CAST({_money18('top')} AS VARCHAR) AS insight
FROM r WHERE pick = 1"""

MEDIAN_FARE_BY_LEAD_TIME = f"""WITH {UNIQUE}, {ECONOMY},
w AS (SELECT {LEAD9} AS booking_window, base_fare FROM e),
r AS (SELECT booking_window, base_fare,
        row_number() OVER (PARTITION BY booking_window ORDER BY base_fare) - 1 AS i,
        count(base_fare) OVER (PARTITION BY booking_window) AS n
      FROM w WHERE base_fare IS NOT NULL),
m AS (SELECT booking_window,
        {_half_away(f"CAST(sum({CENTS}) FILTER (WHERE i = (n - 1) // 2 OR i = n // 2) AS HUGEINT)",
                    "count(*) FILTER (WHERE i = (n - 1) // 2 OR i = n // 2)")} AS c
      FROM r GROUP BY 1),
c AS (SELECT booking_window, count(*) AS num_flights FROM w GROUP BY 1)
SELECT c.booking_window, num_flights, {_money('m.c')} AS median_fare
FROM c LEFT JOIN m USING (booking_window)"""

DERIVE_CALENDAR_FIELDS = f"""WITH {UNIQUE},
d AS (SELECT quote_id, days_until_flight, departure_dow, departure_month, departure_month_name,
        CAST(departure_date - search_date AS INTEGER) AS lead_days, dayname(departure_date) AS dow,
        CAST(month(departure_date) AS INTEGER) AS month_num, monthname(departure_date) AS month_name FROM q)
SELECT quote_id, lead_days, dow, month_num, month_name,
  (days_until_flight IS DISTINCT FROM lead_days OR departure_dow IS DISTINCT FROM dow
   OR departure_month IS DISTINCT FROM month_num OR departure_month_name IS DISTINCT FROM month_name)
   AS calendar_mismatch
FROM d"""


def _profile(table: str, schema) -> str:
    parts = [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name}) AS non_null, count(*) AS num_rows, {len(schema.fields)} AS num_columns FROM {table}"
        for f in schema.fields
    ]
    return "\nUNION ALL ".join(parts)


FARE_TABLE_PROFILE = _profile("fare_quotes", FARE_QUOTES_SCHEMA)
TABLE_PROFILE = _profile("fantasy_players", FANTASY_PLAYERS_SCHEMA)

CHEAPEST_LEAD_DAY_PER_DEPARTURE = f"""WITH {UNIQUE}, {ECONOMY},
f AS (SELECT {ROUTE} AS route, departure_date, days_until_flight, base_fare,
        min(base_fare) OVER (PARTITION BY {ROUTE}, departure_date) AS lowest
      FROM e WHERE base_fare IS NOT NULL AND departure_date IS NOT NULL AND days_until_flight IS NOT NULL)
SELECT route, departure_date, count(*) AS num_quotes, min(lowest) AS min_fare,
  min(days_until_flight) FILTER (WHERE base_fare = lowest) AS best_lead_days, max(days_until_flight) AS max_lead_days
FROM f GROUP BY 1, 2"""

ROUTE_LEAD_TIME_SAVINGS = f"""WITH {UNIQUE}, {ECONOMY},
g AS (SELECT {ROUTE} AS route, {LEAD5} AS booking_window, {_mean_cents()} AS c FROM e GROUP BY 1, 2),
b AS (SELECT g.*, max(CASE WHEN booking_window = '0-7 days' THEN c END) OVER (PARTITION BY route) AS last_c FROM g)
SELECT route, booking_window, {_money('c')} AS avg_fare, {_money('last_c')} AS last_minute_avg,
  {_money('last_c - c')} AS savings_vs_last_minute, {_tenths('last_c - c', 'last_c')} AS pct_cheaper
FROM b WHERE last_c IS NOT NULL"""


def _quartile(num: int, den: int) -> str:
    """Linear interpolation at (n-1)*num/den between sorted cents, rounded to cents."""
    h = f"((n - 1) * {num})"
    k = f"({h} // {den})"
    rem = f"({h} % {den})"
    lo = f"max(c) FILTER (WHERE i = {k})"
    hi = f"max(c) FILTER (WHERE i = {k} + 1)"
    scaled = f"CASE WHEN max({rem}) = 0 THEN {den} * {lo} ELSE {den} * {lo} + ({hi} - {lo}) * max({rem}) END"
    return _money(_half_away(f"CAST({scaled} AS HUGEINT)", str(den)))


ROUTE_CABIN_FARE_QUARTILES = f"""WITH {UNIQUE},
r AS (SELECT {ROUTE} AS route, cabin_class, {CENTS} AS c,
        row_number() OVER (PARTITION BY {ROUTE}, cabin_class ORDER BY base_fare) - 1 AS i,
        count(*) OVER (PARTITION BY {ROUTE}, cabin_class) AS n
      FROM q WHERE base_fare IS NOT NULL AND cabin_class IS NOT NULL)
SELECT route, cabin_class, max(n) AS num_fares, {_quartile(1, 4)} AS q1_fare, {_quartile(1, 2)} AS median_fare,
  {_quartile(3, 4)} AS q3_fare
FROM r GROUP BY 1, 2"""

AIRLINE_ROUTE_SHARE = f"""WITH {UNIQUE},
g AS (SELECT {ROUTE} AS route, airline_name, count(*) AS num_records FROM q GROUP BY 1, 2)
SELECT route, airline_name, num_records,
  {_tenths('num_records', 'CAST(sum(num_records) OVER (PARTITION BY route) AS HUGEINT)')} AS pct_of_route
FROM g"""

QUOTE_ARRIVAL_LAG = f"""WITH {UNIQUE},
l AS (SELECT search_date, CAST(epoch_us(received_at) - epoch_us(observed_at) AS HUGEINT) AS lag FROM q)
SELECT search_date, count(*) AS num_quotes, count(*) FILTER (WHERE lag > 86400000000) AS late_quotes,
  {_tenths('count(*) FILTER (WHERE lag > 86400000000)', 'count(*)')} AS pct_late,
  CAST({_half_away('100 * max(lag)', '3600000000')} AS DOUBLE) / 100.0 AS max_lag_hours
FROM l GROUP BY 1"""

VALIDATE_FARE_QUOTES = f"""WITH {UNIQUE},
c AS (SELECT quote_id, list_sort(list_filter([
    CASE WHEN base_fare IS NULL THEN 'null_fare' END,
    CASE WHEN base_fare <= 0 THEN 'bad_fare' END,
    CASE WHEN search_date IS NULL THEN 'null_search_date' END,
    CASE WHEN departure_date IS NULL THEN 'null_departure_date' END,
    CASE WHEN days_until_flight IS NULL OR days_until_flight < 0
      OR (departure_date IS NOT NULL AND search_date IS NOT NULL
          AND days_until_flight <> departure_date - search_date) THEN 'lead_mismatch' END,
    CASE WHEN airline_name IS NULL THEN 'null_airline' END,
    CASE WHEN cabin_class IS NULL OR cabin_class NOT IN ('economy', 'premium economy', 'business', 'first')
      THEN 'bad_cabin' END,
    CASE WHEN num_stops IS NULL OR (coalesce(is_nonstop = 1, false) <> (num_stops = 0)) THEN 'stops_mismatch' END,
    CASE WHEN seats_remaining IS NOT NULL AND seats_remaining NOT BETWEEN 1 AND 9 THEN 'bad_seats' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM q)
SELECT quote_id, reasons FROM c WHERE len(reasons) > 0"""

LOAD_FARE_QUOTES = "SELECT DISTINCT * FROM fare_quotes"

STREAM_ROUTE_DAILY_STATS = f"""WITH {UNIQUE}
SELECT {ROUTE} AS route, cabin_class, search_date, count(*) AS num_quotes, {AVG}, min(base_fare) AS min_fare
FROM q GROUP BY 1, 2, 3"""


# Players

POSITION = """CASE lower(trim(position))
  WHEN 'gkp' THEN 'GKP' WHEN 'goalkeeper' THEN 'GKP'
  WHEN 'def' THEN 'DEF' WHEN 'defender' THEN 'DEF'
  WHEN 'mid' THEN 'MID' WHEN 'midfielder' THEN 'MID'
  WHEN 'fwd' THEN 'FWD' WHEN 'forward' THEN 'FWD' END"""
PLAYERS = (
    "p AS (SELECT player_id, pool_id, row_no, name, " + POSITION + " AS position, cost, goals_scored, assists, "
    "goals_conceded, saves, minutes, yellow_cards, red_cards, influence, creativity, threat, ict FROM fantasy_players)"
)
SCORE = """CAST(CASE position WHEN 'FWD' THEN goals_scored WHEN 'MID' THEN assists
  WHEN 'DEF' THEN -goals_conceded WHEN 'GKP' THEN saves ELSE 0 END AS INTEGER)"""
EXCLUDED = "(coalesce(yellow_cards >= 2, false) OR coalesce(red_cards >= 1, false) OR coalesce(ict <= 100, false))"

LOAD_PLAYER_EXPORTS = f"WITH {PLAYERS} SELECT * FROM p"

PLAYERS_PER_POSITION = f"""WITH {PLAYERS}
SELECT position, count(*) AS num_players FROM p WHERE position IS NOT NULL GROUP BY 1"""


def _total_by_position(column: str, name: str, cast: str) -> str:
    return f"""WITH {PLAYERS}
SELECT position, CAST(coalesce(sum({column}), 0) AS {cast}) AS {name} FROM p WHERE position IS NOT NULL GROUP BY 1"""


GOALS_BY_POSITION = _total_by_position("goals_scored", "total_goals_scored", "BIGINT")
COST_BY_POSITION = _total_by_position("cost", "total_cost", "BIGINT")
INFLUENCE_BY_POSITION = _total_by_position("influence", "total_influence", "DECIMAL(22,1)")
CREATIVITY_BY_POSITION = _total_by_position("creativity", "total_creativity", "DECIMAL(22,1)")
THREAT_BY_POSITION = _total_by_position("threat", "total_threat", "DECIMAL(22,1)")


def _leader(column: str) -> str:
    return f"""SELECT player_id, name, {column} FROM fantasy_players WHERE {column} IS NOT NULL
ORDER BY {column} DESC, pool_id, row_no LIMIT 1"""


TOP_SCORER = _leader("goals_scored")
MOST_EXPENSIVE = _leader("cost")
MOST_INFLUENTIAL = _leader("influence")
MOST_CREATIVE = _leader("creativity")
MOST_THREATENING = _leader("threat")

COST_HISTOGRAM = f"""WITH {PLAYERS},
c AS (SELECT CAST(cost AS DOUBLE) AS x FROM p WHERE cost IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, max(x) AS top FROM c HAVING count(*) > 0),
b AS (SELECT CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 20.0) AS lower,
        lo + bin * ((hi - lo) / 20.0) AS upper, top FROM s, range(1, 21) t(bin))
SELECT bin, lower, upper,
  (SELECT count(*) FROM c WHERE x >= lower AND (x < upper OR (bin = 20 AND x = top))) AS frequency
FROM b"""

CANDIDATE_ROLES = f"WITH {PLAYERS} SELECT pool_id, player_id, position AS role FROM p WHERE position IS NOT NULL"

PLAYER_SCORES = f"WITH {PLAYERS} SELECT player_id, position AS role, {SCORE} AS score FROM p"

ELIGIBLE_PLAYERS = f"WITH {PLAYERS} SELECT pool_id, player_id FROM p WHERE NOT {EXCLUDED}"

POOL_COST_EFFICIENCY = f"""WITH {PLAYERS},
c AS (SELECT pool_id, player_id, name, position AS role, cost, {SCORE} AS score FROM p
      WHERE position IS NOT NULL AND NOT {EXCLUDED} AND cost IS NOT NULL AND {SCORE} IS NOT NULL),
g AS (SELECT pool_id, role, count(*) AS num_candidates, CAST(sum(cost) AS BIGINT) AS total_cost,
             CAST(sum(score) AS BIGINT) AS total_score FROM c GROUP BY pool_id, role),
b AS (SELECT pool_id, role, player_id, name, score, cost FROM c WHERE cost > 0
      QUALIFY row_number() OVER (PARTITION BY pool_id, role
                                 ORDER BY CAST(score AS DOUBLE) / cost DESC, cost, player_id) = 1)
SELECT g.pool_id, g.role, num_candidates, total_cost, total_score,
       CAST({_half_away('10000 * total_score', 'total_cost')} AS DOUBLE) / 100.0 AS score_per_100_cost,
       b.player_id AS best_value_player_id, b.name AS best_value_name,
       b.score AS best_value_score, b.cost AS best_value_cost
FROM g LEFT JOIN b ON g.pool_id = b.pool_id AND g.role = b.role"""

POOL_LEADERS = f"""WITH m AS (
  SELECT pool_id, row_no, player_id, name, 'goals_scored' AS metric, CAST(goals_scored AS DECIMAL(12,1)) AS v
    FROM fantasy_players
  UNION ALL SELECT pool_id, row_no, player_id, name, 'cost', CAST(cost AS DECIMAL(12,1)) FROM fantasy_players
  UNION ALL SELECT pool_id, row_no, player_id, name, 'influence', influence FROM fantasy_players
  UNION ALL SELECT pool_id, row_no, player_id, name, 'creativity', creativity FROM fantasy_players
  UNION ALL SELECT pool_id, row_no, player_id, name, 'threat', threat FROM fantasy_players),
r AS (SELECT *, row_number() OVER (PARTITION BY pool_id, metric ORDER BY v DESC, row_no) AS pick
      FROM m WHERE v IS NOT NULL)
SELECT pool_id, metric, player_id, name, v AS metric_value FROM r WHERE pick = 1"""

POSITION_TOTALS_BY_POOL = f"""WITH {PLAYERS}
SELECT pool_id, position, count(*) AS num_players, CAST(coalesce(sum(goals_scored), 0) AS BIGINT) AS total_goals,
  CAST(coalesce(sum(assists), 0) AS BIGINT) AS total_assists, CAST(coalesce(sum(cost), 0) AS BIGINT) AS total_cost,
  CAST(coalesce(sum(ict), 0) AS DECIMAL(22,1)) AS total_ict
FROM p WHERE position IS NOT NULL GROUP BY 1, 2"""


def _squads_by_cost(budget: int) -> str:
    """CTEs ending in ``sq``: per pool and total cost within budget, the best squad (score desc, ids asc)."""
    return f"""{PLAYERS},
cand AS (SELECT pool_id, player_id, position AS role, cost, {SCORE} AS score FROM p
         WHERE position IS NOT NULL AND NOT {EXCLUDED} AND cost IS NOT NULL AND {SCORE} IS NOT NULL
           AND cost <= {budget}),
quota AS (SELECT * FROM (VALUES ('GKP', 1), ('DEF', 4), ('MID', 3), ('FWD', 3)) t(role, k)),
top AS (SELECT c.*, k FROM (SELECT *, row_number() OVER (PARTITION BY pool_id, role, cost
          ORDER BY score DESC, player_id) AS rn FROM cand) c JOIN quota USING (role) WHERE rn <= k),
kept AS (SELECT a.* FROM top a WHERE (SELECT count(*) FROM top b WHERE b.pool_id = a.pool_id AND b.role = a.role
          AND b.cost <= a.cost AND b.score >= a.score
          AND (b.cost < a.cost OR b.score > a.score OR b.player_id < a.player_id)) < a.k),
g1 AS (SELECT pool_id, cost, score, [player_id] AS ids FROM kept WHERE role = 'GKP'),
d4 AS (SELECT a.pool_id, a.cost + b.cost + c.cost + d.cost AS cost, a.score + b.score + c.score + d.score AS score,
         [a.player_id, b.player_id, c.player_id, d.player_id] AS ids
       FROM kept a JOIN kept b ON b.pool_id = a.pool_id AND b.role = 'DEF' AND b.player_id > a.player_id
       JOIN kept c ON c.pool_id = a.pool_id AND c.role = 'DEF' AND c.player_id > b.player_id
       JOIN kept d ON d.pool_id = a.pool_id AND d.role = 'DEF' AND d.player_id > c.player_id
       WHERE a.role = 'DEF'),
m3 AS (SELECT a.pool_id, a.cost + b.cost + c.cost AS cost, a.score + b.score + c.score AS score,
         [a.player_id, b.player_id, c.player_id] AS ids
       FROM kept a JOIN kept b ON b.pool_id = a.pool_id AND b.role = 'MID' AND b.player_id > a.player_id
       JOIN kept c ON c.pool_id = a.pool_id AND c.role = 'MID' AND c.player_id > b.player_id
       WHERE a.role = 'MID'),
f3 AS (SELECT a.pool_id, a.cost + b.cost + c.cost AS cost, a.score + b.score + c.score AS score,
         [a.player_id, b.player_id, c.player_id] AS ids
       FROM kept a JOIN kept b ON b.pool_id = a.pool_id AND b.role = 'FWD' AND b.player_id > a.player_id
       JOIN kept c ON c.pool_id = a.pool_id AND c.role = 'FWD' AND c.player_id > b.player_id
       WHERE a.role = 'FWD'),
bg AS (SELECT * FROM g1 QUALIFY row_number() OVER (PARTITION BY pool_id, cost ORDER BY score DESC, ids) = 1),
bd AS (SELECT * FROM d4 QUALIFY row_number() OVER (PARTITION BY pool_id, cost ORDER BY score DESC, ids) = 1),
bm AS (SELECT * FROM m3 QUALIFY row_number() OVER (PARTITION BY pool_id, cost ORDER BY score DESC, ids) = 1),
bf AS (SELECT * FROM f3 QUALIFY row_number() OVER (PARTITION BY pool_id, cost ORDER BY score DESC, ids) = 1),
gd AS (SELECT x.pool_id, x.cost + y.cost AS cost, x.score + y.score AS score, list_concat(x.ids, y.ids) AS ids
       FROM bg x JOIN bd y USING (pool_id) WHERE x.cost + y.cost <= {budget}
       QUALIFY row_number() OVER (PARTITION BY x.pool_id, x.cost + y.cost
         ORDER BY x.score + y.score DESC, list_concat(x.ids, y.ids)) = 1),
gdm AS (SELECT x.pool_id, x.cost + y.cost AS cost, x.score + y.score AS score, list_concat(x.ids, y.ids) AS ids
        FROM gd x JOIN bm y USING (pool_id) WHERE x.cost + y.cost <= {budget}
        QUALIFY row_number() OVER (PARTITION BY x.pool_id, x.cost + y.cost
          ORDER BY x.score + y.score DESC, list_concat(x.ids, y.ids)) = 1),
sq AS (SELECT x.pool_id, x.cost + y.cost AS cost, x.score + y.score AS score, list_concat(x.ids, y.ids) AS ids
       FROM gdm x JOIN bf y USING (pool_id) WHERE x.cost + y.cost <= {budget})"""


_BEST_SQUAD = f"""WITH {_squads_by_cost(800)},
best AS (SELECT * FROM sq QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY score DESC, cost, ids) = 1),
picks AS (SELECT pool_id, unnest(ids) AS player_id,
            unnest(['GKP', 'DEF', 'DEF', 'DEF', 'DEF', 'MID', 'MID', 'MID', 'FWD', 'FWD', 'FWD']) AS role FROM best)"""

SELECT_SQUADS = f"{_BEST_SQUAD}\nSELECT pool_id, player_id, role FROM picks"

SQUAD_ROSTER = f"""{_BEST_SQUAD}
SELECT picks.pool_id, picks.player_id, role, name FROM picks JOIN p USING (pool_id, player_id)"""

SQUAD_TOTALS = f"""{_BEST_SQUAD}
SELECT picks.pool_id, CAST(sum(cost) AS BIGINT) AS total_cost, CAST(sum(coalesce(goals_scored, 0)) AS BIGINT) AS total_goals
FROM picks JOIN p USING (pool_id, player_id) GROUP BY 1"""

SQUAD_SELECTION_RUN = f"""{_BEST_SQUAD}
SELECT picks.pool_id, picks.player_id, name, role, cost, {SCORE} AS score FROM picks JOIN p USING (pool_id, player_id)"""

SQUAD_BUDGET_FRONTIER = f"""WITH {_squads_by_cost(900)},
b AS (SELECT * FROM (VALUES (700), (750), (800), (850), (900)) t(budget)),
r AS (SELECT pool_id, budget, score, cost, row_number() OVER (PARTITION BY pool_id, budget ORDER BY score DESC, cost) AS pick
      FROM sq JOIN b ON sq.cost <= b.budget)
SELECT pool_id, CAST(budget AS INTEGER) AS budget, CAST(score AS BIGINT) AS best_score, CAST(cost AS BIGINT) AS min_cost
FROM r WHERE pick = 1"""


def _draw(metric: str) -> str:
    text = f"'1:{metric}:' || CAST(player_id AS VARCHAR) || ':' || CAST(g AS VARCHAR)"
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT) / 4294967296.0)"


def _rate(stat: str) -> str:
    return (f"CASE WHEN {stat} IS NULL OR minutes IS NULL THEN NULL WHEN minutes > 0 "
            f"THEN {stat} * 90.0 / minutes ELSE 0.0 END")


def _bernoulli(role: str, stat: str, metric: str) -> str:
    return f"""WITH {PLAYERS},
r AS (SELECT player_id, name, {_rate(stat)} AS rate_per_game FROM p WHERE position = '{role}'),
d AS (SELECT player_id, g FROM r, range(1, 33) t(g))
SELECT r.player_id, r.name, r.rate_per_game,
  CASE WHEN r.rate_per_game IS NOT NULL THEN 32 * least(1.0, r.rate_per_game) END AS expected,
  CASE WHEN r.rate_per_game IS NULL THEN NULL ELSE
    CAST((SELECT count(*) FROM d WHERE d.player_id = r.player_id AND {_draw(metric).replace('player_id', 'd.player_id')} < r.rate_per_game) AS INTEGER)
  END AS sampled
FROM r"""


PROJECT_GOALS = _bernoulli("FWD", "goals_scored", "goals")
PROJECT_ASSISTS = _bernoulli("MID", "assists", "assists")
PROJECT_SAVES = _bernoulli("GKP", "saves", "saves")

PROJECT_CONCEDED = f"""WITH RECURSIVE {PLAYERS},
r AS (SELECT player_id, name, {_rate('goals_conceded')} AS rate FROM p WHERE position = 'DEF'),
u AS (SELECT player_id, rate, g, {_draw('conceded')} AS u FROM r, range(1, 33) t(g) WHERE rate IS NOT NULL),
walk(player_id, g, rate, u, k, pmf, cdf) AS (
  SELECT player_id, g, rate, u, 0, exp(-rate), exp(-rate) FROM u
  UNION ALL
  SELECT player_id, g, rate, u, k + 1, pmf * rate / (k + 1), cdf + pmf * rate / (k + 1) FROM walk
  WHERE cdf < u AND k < ceil(rate + sqrt(rate) * 10 + 10)),
k AS (SELECT player_id, g, min(k) FILTER (WHERE cdf >= u) AS k_hit, max(k) AS k_last FROM walk GROUP BY 1, 2),
t AS (SELECT player_id, sum(coalesce(k_hit, k_last)) AS total FROM k GROUP BY 1)
SELECT r.player_id, r.name, r.rate AS rate_per_game, r.rate AS expected,
  CASE WHEN r.rate IS NULL THEN NULL ELSE CAST({_half_away('CAST(100 * t.total AS HUGEINT)', '32')} AS DOUBLE) / 100.0 END
    AS sampled
FROM r LEFT JOIN t USING (player_id)"""


FARES_BY_ALLIANCE = f"""WITH {UNIQUE}, {ECONOMY},
l AS (SELECT e.airline_code, e.base_fare,
        CASE WHEN e.airline_code IS NULL THEN 'unknown carrier'
             WHEN instr(e.airline_code, '||') > 0 THEN 'multiple carriers'
             WHEN c.airline_code IS NULL THEN 'unknown carrier'
             WHEN c.alliance IS NULL THEN 'unaligned'
             ELSE c.alliance END AS alliance
      FROM e LEFT JOIN carriers c ON c.airline_code = e.airline_code)
SELECT alliance, count(DISTINCT airline_code) AS num_carrier_codes, count(*) AS num_records, {STATS}
FROM l GROUP BY 1"""

HUB_ROUTE_FARES = f"""WITH {UNIQUE}, {ECONOMY},
l AS (SELECT e.origin, e.destination, e.base_fare,
        (CASE WHEN o.is_hub IS NULL THEN 'unknown' WHEN o.is_hub THEN 'hub' ELSE 'non-hub' END) || ' to ' ||
        (CASE WHEN d.is_hub IS NULL THEN 'unknown' WHEN d.is_hub THEN 'hub' ELSE 'non-hub' END) AS route_type
      FROM e LEFT JOIN airports o ON o.airport_code = e.origin LEFT JOIN airports d ON d.airport_code = e.destination)
SELECT route_type, count(DISTINCT (origin, destination)) AS num_routes, count(*) AS num_records, {STATS}
FROM l GROUP BY 1"""


BY_QUERY: dict[str, str] = {
    "fare_overview": FARE_OVERVIEW,
    "cabin_mix": CABIN_MIX,
    "route_coverage": ROUTE_COVERAGE,
    "fare_null_audit": FARE_NULL_AUDIT,
    "fares_by_lead_time": FARES_BY_LEAD_TIME,
    "lead_time_percentiles": LEAD_TIME_PERCENTILES,
    "route_lead_time": ROUTE_LEAD_TIME,
    "lead_time_savings": LEAD_TIME_SAVINGS,
    "fares_by_weekday": FARES_BY_WEEKDAY,
    "route_weekday_rank": ROUTE_WEEKDAY_RANK,
    "weekday_lead_time_grid": WEEKDAY_LEAD_TIME_GRID,
    "fares_by_month": FARES_BY_MONTH,
    "route_month_rank": ROUTE_MONTH_RANK,
    "fares_by_season": FARES_BY_SEASON,
    "fares_by_airline": FARES_BY_AIRLINE,
    "nonstop_premium": NONSTOP_PREMIUM,
    "airline_lead_time": AIRLINE_LEAD_TIME,
    "fares_by_hour": FARES_BY_HOUR,
    "daypart_rank": DAYPART_RANK,
    "cabin_stops_grid": CABIN_STOPS_GRID,
    "business_premium": BUSINESS_PREMIUM,
    "stop_cost": STOP_COST,
    "route_rolling_fare": ROUTE_ROLLING_FARE,
    "deal_labels": DEAL_LABELS,
    "daily_cheapest_fare": DAILY_CHEAPEST_FARE,
    "route_volatility": ROUTE_VOLATILITY,
    "refundable_fares": REFUNDABLE_FARES,
    "seat_scarcity": SEAT_SCARCITY,
    "best_booking_windows": BEST_BOOKING_WINDOWS,
    "booking_summary": BOOKING_SUMMARY,
    "median_fare_by_lead_time": MEDIAN_FARE_BY_LEAD_TIME,
    "derive_calendar_fields": DERIVE_CALENDAR_FIELDS,
    "fare_table_profile": FARE_TABLE_PROFILE,
    "cheapest_lead_day_per_departure": CHEAPEST_LEAD_DAY_PER_DEPARTURE,
    "route_lead_time_savings": ROUTE_LEAD_TIME_SAVINGS,
    "route_cabin_fare_quartiles": ROUTE_CABIN_FARE_QUARTILES,
    "airline_route_share": AIRLINE_ROUTE_SHARE,
    "quote_arrival_lag": QUOTE_ARRIVAL_LAG,
    "fares_by_alliance": FARES_BY_ALLIANCE,
    "hub_route_fares": HUB_ROUTE_FARES,
    "validate_fare_quotes": VALIDATE_FARE_QUOTES,
    "load_fare_quotes": LOAD_FARE_QUOTES,
    "stream_fare_ingest": LOAD_FARE_QUOTES,
    "stream_daily_cheapest_fare": DAILY_CHEAPEST_FARE,
    "stream_route_daily_stats": STREAM_ROUTE_DAILY_STATS,
    "table_profile": TABLE_PROFILE,
    "load_player_exports": LOAD_PLAYER_EXPORTS,
    "players_per_position": PLAYERS_PER_POSITION,
    "cost_histogram": COST_HISTOGRAM,
    "goals_by_position": GOALS_BY_POSITION,
    "cost_by_position": COST_BY_POSITION,
    "influence_by_position": INFLUENCE_BY_POSITION,
    "creativity_by_position": CREATIVITY_BY_POSITION,
    "threat_by_position": THREAT_BY_POSITION,
    "top_scorer": TOP_SCORER,
    "most_expensive": MOST_EXPENSIVE,
    "most_influential": MOST_INFLUENTIAL,
    "most_creative": MOST_CREATIVE,
    "most_threatening": MOST_THREATENING,
    "candidate_roles": CANDIDATE_ROLES,
    "player_scores": PLAYER_SCORES,
    "eligible_players": ELIGIBLE_PLAYERS,
    "pool_cost_efficiency": POOL_COST_EFFICIENCY,
    "pool_leaders": POOL_LEADERS,
    "position_totals_by_pool": POSITION_TOTALS_BY_POOL,
    "select_squads": SELECT_SQUADS,
    "squad_roster": SQUAD_ROSTER,
    "squad_totals": SQUAD_TOTALS,
    "squad_selection_run": SQUAD_SELECTION_RUN,
    "squad_budget_frontier": SQUAD_BUDGET_FRONTIER,
    "project_goals": PROJECT_GOALS,
    "project_assists": PROJECT_ASSISTS,
    "project_conceded": PROJECT_CONCEDED,
    "project_saves": PROJECT_SAVES,
}
