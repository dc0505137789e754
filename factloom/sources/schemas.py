"""Declared schemas of the raw inputs and of the modelled tables.

Raw tables are always read with these schemas instead of inferring one, so
that ids keep their full ``decimal(38,0)`` value and timestamps stay zone-free.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL_ID = T.DecimalType(38, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEB_EVENTS = _schema(
    ("url", T.StringType()),
    ("referrer", T.StringType()),
    ("user_id", DECIMAL_ID),
    ("device_id", DECIMAL_ID),
    ("host", T.StringType()),
    ("event_time", T.TimestampNTZType()),
)

WEB_EVENT_ARRIVALS = _schema(
    ("user_id", DECIMAL_ID),
    ("event_time", T.TimestampNTZType()),
    ("arrived_at", T.TimestampNTZType()),
)

DEVICES = _schema(
    ("device_id", DECIMAL_ID),
    ("browser_type", T.StringType()),
    ("browser_version_major", T.IntegerType()),
    ("browser_version_minor", T.IntegerType()),
    ("browser_version_patch", T.IntegerType()),
    ("device_type", T.StringType()),
    ("device_version_major", T.IntegerType()),
    ("os_type", T.StringType()),
    ("os_version_major", T.IntegerType()),
)

GAMES = _schema(
    ("game_id", T.LongType()),
    ("game_date_est", T.DateType()),
    ("game_status_text", T.StringType()),
    ("home_team_id", T.LongType()),
    ("visitor_team_id", T.LongType()),
    ("season", T.IntegerType()),
    ("team_id_home", T.LongType()),
    ("pts_home", T.IntegerType()),
    ("fg_pct_home", T.FloatType()),
    ("ast_home", T.IntegerType()),
    ("reb_home", T.IntegerType()),
    ("team_id_away", T.LongType()),
    ("pts_away", T.IntegerType()),
    ("fg_pct_away", T.FloatType()),
    ("ast_away", T.IntegerType()),
    ("reb_away", T.IntegerType()),
    ("home_team_wins", T.IntegerType()),
)

# Box-score counts, in table order; each becomes an ``m_`` measure of the fact table.
BOX_SCORE_COUNTS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
]

GAME_DETAILS = _schema(
    ("game_id", T.LongType()),
    ("team_id", T.LongType()),
    ("team_abbreviation", T.StringType()),
    ("team_city", T.StringType()),
    ("player_id", T.LongType()),
    ("player_name", T.StringType()),
    ("start_position", T.StringType()),
    ("comment", T.StringType()),
    ("min", T.StringType()),
    ("fgm", T.IntegerType()),
    ("fga", T.IntegerType()),
    ("fg_pct", T.FloatType()),
    ("fg3m", T.IntegerType()),
    ("fg3a", T.IntegerType()),
    ("fg3_pct", T.FloatType()),
    ("ftm", T.IntegerType()),
    ("fta", T.IntegerType()),
    ("ft_pct", T.FloatType()),
    ("oreb", T.IntegerType()),
    ("dreb", T.IntegerType()),
    ("reb", T.IntegerType()),
    ("ast", T.IntegerType()),
    ("stl", T.IntegerType()),
    ("blk", T.IntegerType()),
    ("TO", T.IntegerType()),
    ("pf", T.IntegerType()),
    ("pts", T.IntegerType()),
    ("plus_minus", T.IntegerType()),
)

TEAMS = _schema(
    ("team_id", T.LongType()),
    ("abbreviation", T.StringType()),
    ("nickname", T.StringType()),
    ("city", T.StringType()),
    ("arena", T.StringType()),
    ("yearfounded", T.IntegerType()),
    ("arenacapacity", T.IntegerType()),
)

RAW_TABLES = {
    "web_events": WEB_EVENTS,
    "web_event_arrivals": WEB_EVENT_ARRIVALS,
    "devices": DEVICES,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
}

# Modelled tables.

FACT_GAME_DETAILS = _schema(
    ("dim_game_date", T.DateType()),
    ("dim_season", T.IntegerType()),
    ("dim_team_id", T.LongType()),
    ("dim_player_id", T.LongType()),
    ("dim_player_name", T.StringType()),
    ("dim_start_position", T.StringType()),
    ("dim_is_playing_at_home", T.BooleanType()),
    ("dim_did_not_played", T.BooleanType()),
    ("dim_did_not_dressed", T.BooleanType()),
    ("dim_not_with_team", T.BooleanType()),
    ("m_minutes", T.FloatType()),
    *[("m_turnovers" if c == "TO" else f"m_{c}", T.IntegerType()) for c in BOX_SCORE_COUNTS],
)
FACT_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]


def snapshot_schema(key: str, key_type: T.DataType) -> T.StructType:
    """Cumulative snapshot: an entity, its active dates newest first, the snapshot day."""
    return _schema(
        (key, key_type),
        ("dates_active", T.ArrayType(T.DateType())),
        ("snapshot_date", T.DateType()),
    )


USERS_CUMULATED = snapshot_schema("user_id", DECIMAL_ID)
HOSTS_CUMULATED = _schema(
    ("host", T.StringType()),
    ("snapshot_date", T.DateType()),
    ("dates_active", T.ArrayType(T.DateType())),
)

USER_DEVICES_CUMULATED = _schema(
    ("user_id", DECIMAL_ID),
    ("activity", T.MapType(T.StringType(), T.ArrayType(T.DateType()))),
)

ARRAY_METRICS = _schema(
    ("user_id", DECIMAL_ID),
    ("month_start", T.DateType()),
    ("metric_name", T.StringType()),
    ("metric_array", T.ArrayType(T.FloatType())),
)

HOSTS_REDUCED = _schema(
    ("host", T.StringType()),
    ("month_start", T.DateType()),
    ("metric_name", T.StringType()),
    ("user_array", T.ArrayType(T.FloatType())),
    ("metric_array", T.ArrayType(T.FloatType())),
)

VERTICES = _schema(
    ("identifier", T.StringType()),
    ("type", T.StringType()),
    ("properties", T.StringType()),
)
VERTEX_KEY = ["identifier", "type"]

EDGES = _schema(
    ("subject_identifier", T.StringType()),
    ("subject_type", T.StringType()),
    ("object_identifier", T.StringType()),
    ("object_type", T.StringType()),
    ("edge_type", T.StringType()),
    ("properties", T.StringType()),
)
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]

# Labels of the graph's two enumerations.
VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]
