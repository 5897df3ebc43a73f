"""Sources: declared schemas, table and CSV readers, feed clean-up."""

from fieldfare.sources.players import (
    POSITION_SPELLINGS,
    ROLES,
    normalize_positions,
    position_code,
    read_players,
)
from fieldfare.sources.quotes import (
    CABIN_CLASSES,
    ECONOMY,
    is_economy,
    read_fare_quotes,
    route_label,
    unique_quotes,
)
from fieldfare.sources.readers import read_csv, read_table, scan_table, table_path
from fieldfare.sources.schemas import (
    AIRPORTS_SCHEMA,
    CARRIERS_SCHEMA,
    FANTASY_PLAYERS_SCHEMA,
    FARE_QUOTES_SCHEMA,
    PLAYER_CSV_HEADERS,
    SCHEMAS,
)

__all__ = [
    "AIRPORTS_SCHEMA",
    "CABIN_CLASSES",
    "CARRIERS_SCHEMA",
    "ECONOMY",
    "FANTASY_PLAYERS_SCHEMA",
    "FARE_QUOTES_SCHEMA",
    "PLAYER_CSV_HEADERS",
    "POSITION_SPELLINGS",
    "ROLES",
    "SCHEMAS",
    "is_economy",
    "normalize_positions",
    "position_code",
    "read_csv",
    "read_fare_quotes",
    "read_players",
    "read_table",
    "route_label",
    "scan_table",
    "table_path",
    "unique_quotes",
]
