"""Deduplication and fact-table jobs over raw box scores, games, teams, devices and page hits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import event_day
from ..operators import dedupe, facts, layout, ratings
from ..sources.checks import TableCheckError, duplicate_keys
from ..sources.schemas import BOX_SCORE_COUNTS, FACT_GAME_DETAILS, FACT_KEY, GAME_DETAILS, WEB_EVENTS
from ..sources.tables import clustered, materialize, new_table_root, overwrite_table, read_written, replace_partitions
from .common import table, web_events

LOADED_WEB_EVENTS = T.StructType([*WEB_EVENTS.fields, T.StructField("event_date", T.DateType(), True)])


def dedupe_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly repeated page hit."""
    return dedupe.dedupe_rows(web_events(spark, data_dir))


DEDUPE_WEB_EVENTS_SQL = "SELECT DISTINCT * FROM web_events"


def load_web_events(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Ingest page hits with the declared schema into an event table without repeats,
    partitioned by event day; loading again replaces the touched days."""
    root = table_root or new_table_root(spark, "web_events")
    path = f"{root}/web_events"
    write_web_events(web_events(spark, data_dir), path)
    return read_written(spark, path, LOADED_WEB_EVENTS)


def write_web_events(events: DataFrame, path: str) -> None:
    """Deduplicate hits and replace the event-day partitions they fall on.

    Hits are shuffled once, in ranges of time and then every other column: each
    task drops the copies in a contiguous slice of time and writes files for one
    or two days only, instead of every task writing every day, and a busy day or
    instant still splits across tasks.
    """
    rows = dedupe.dedupe_in_ranges(events, "event_time").withColumn("event_date", event_day("event_time"))
    replace_partitions(rows, path, ["event_date"])


LOAD_WEB_EVENTS_SQL = "SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM web_events"


def dedupe_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly repeated device listing."""
    return dedupe.dedupe_rows(table(spark, data_dir, "devices"))


DEDUPE_DEVICES_SQL = "SELECT DISTINCT * FROM devices"


def dedupe_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team from the repeated team listings."""
    return dedupe.dedupe_alike(table(spark, data_dir, "teams"), ["team_id"])


DEDUPE_TEAMS_SQL = "SELECT DISTINCT * FROM teams"


def dedupe_game_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exactly repeated box-score row."""
    return dedupe.dedupe_rows(table(spark, data_dir, "game_details"))


DEDUPE_GAME_DETAIL_ROWS_SQL = "SELECT DISTINCT * FROM game_details"


def duplicate_game_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(game, team, player) keys occurring in more than one raw box-score row."""
    return duplicate_keys(table(spark, data_dir, "game_details"), ["game_id", "team_id", "player_id"])


DUPLICATE_GAME_DETAIL_KEYS_SQL = """
SELECT game_id, team_id, player_id, count(*) AS count
FROM game_details GROUP BY game_id, team_id, player_id HAVING count(*) > 1
"""


def dedupe_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores with game date and teams, one row per (game, team, player), known games only."""
    return facts.dedupe_game_details(table(spark, data_dir, "game_details"), table(spark, data_dir, "games"))


_DETAIL_ORDER = ", ".join(
    f'"{c}" ASC NULLS FIRST' for c in GAME_DETAILS.fieldNames() if c not in ("game_id", "team_id", "player_id")
)
_DETAIL_COLS = ", ".join(f'"{c}"' for c in GAME_DETAILS.fieldNames())

DEDUPE_GAME_DETAILS_SQL = f"""
WITH g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id, visitor_team_id FROM games),
j AS (
  SELECT g.game_date_est, g.season, g.home_team_id, g.visitor_team_id, d.*
  FROM game_details d JOIN g ON d.game_id = g.game_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY {_DETAIL_ORDER}) AS rn FROM j
)
SELECT game_date_est, season, home_team_id, visitor_team_id, {_DETAIL_COLS} FROM r WHERE rn = 1
"""

_MEASURES = ", ".join(f'"{c}" AS m_{"turnovers" if c == "TO" else c}' for c in BOX_SCORE_COUNTS)

_FACT_ROWS_SQL = f"""
WITH dd AS ({DEDUPE_GAME_DETAILS_SQL}),
facts AS (
  SELECT game_date_est AS dim_game_date, season AS dim_season, team_id AS dim_team_id,
         player_id AS dim_player_id, player_name AS dim_player_name, start_position AS dim_start_position,
         home_team_id = team_id AS dim_is_playing_at_home,
         coalesce(contains(comment, 'DNP'), false) AS dim_did_not_played,
         coalesce(contains(comment, 'DND'), false) AS dim_did_not_dressed,
         coalesce(contains(comment, 'NWT'), false) AS dim_not_with_team,
         CASE WHEN regexp_full_match("min", '[0-9]+:[0-9]+')
              THEN CAST(CAST(split_part("min", ':', 1) AS DOUBLE) + CAST(split_part("min", ':', 2) AS DOUBLE) / 60.0 AS FLOAT)
         END AS m_minutes,
         {_MEASURES}
  FROM dd
)
"""

FACT_GAME_DETAILS_SQL = _FACT_ROWS_SQL + "SELECT * FROM facts"


def build_fact_table(spark: SparkSession, details: DataFrame, games: DataFrame, path: str) -> DataFrame:
    """Fail on a repeated or null fact key, then build the fact rows and rebuild
    the table partitioned by season. The check reads only the key columns; the
    rows are range-partitioned by season and key so each task writes files for
    one or two seasons."""
    bad = facts.fact_key_counts(details, games).limit(5).collect()
    if bad:
        raise TableCheckError(f"fact_game_details: key {FACT_KEY} repeats or is null, e.g. {[r.asDict() for r in bad]}")
    rows = materialize(spark, facts.fact_game_details(details, games))  # complete before the old table goes
    overwrite_table(clustered(rows, ["dim_season"], FACT_KEY), path, ["dim_season"])
    return read_written(spark, path, FACT_GAME_DETAILS)


def fact_game_details(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The deduplicated, typed player-game fact table, written partitioned by season."""
    root = table_root or new_table_root(spark, "fact_game_details")
    return build_fact_table(
        spark, table(spark, data_dir, "game_details"), table(spark, data_dir, "games"), f"{root}/fact_game_details"
    )


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys that repeat or hold a null, found before the fact table is written."""
    return facts.fact_key_counts(table(spark, data_dir, "game_details"), table(spark, data_dir, "games"))


FACT_KEY_VIOLATIONS_SQL = _FACT_ROWS_SQL + """
SELECT dim_game_date, dim_team_id, dim_player_id, count(*) AS num_rows
FROM facts GROUP BY dim_game_date, dim_team_id, dim_player_id
HAVING count(*) > 1 OR dim_game_date IS NULL OR dim_team_id IS NULL OR dim_player_id IS NULL
"""


def player_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player name: games, DNP games, total points and share missed, highest share first."""
    rows = facts.fact_game_details(table(spark, data_dir, "game_details"), table(spark, data_dir, "games"))
    return facts.player_absence(rows)


PLAYER_ABSENCE_SQL = _FACT_ROWS_SQL + """
SELECT dim_player_name AS player_name, count(*) AS num_games,
       count(*) FILTER (WHERE dim_did_not_played) AS num_games_missed,
       CAST(sum(m_pts) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE dim_did_not_played) / count(*) AS FLOAT) AS pct_games_missed
FROM facts GROUP BY dim_player_name
"""



def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season table: each team's wins, losses, points for and against, and longest winning streak."""
    return facts.team_season_records(table(spark, data_dir, "games"))


TEAM_SEASON_RECORDS_SQL = """
WITH decided AS (SELECT DISTINCT * FROM games WHERE home_team_wins IS NOT NULL),
sides AS (
  SELECT season, game_id, game_date_est, team_id_home AS team_id, home_team_wins = 1 AS won, true AS at_home, pts_home AS own, pts_away AS other
  FROM decided
  UNION ALL
  SELECT season, game_id, game_date_est, team_id_away, home_team_wins <> 1, false, pts_away, pts_home FROM decided
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date_est, game_id)
          - row_number() OVER (PARTITION BY season, team_id, won ORDER BY game_date_est, game_id) AS run
  FROM sides
),
streaks AS (SELECT season, team_id, count(*) AS n FROM numbered WHERE won GROUP BY season, team_id, run)
SELECT s.season, s.team_id, count(*) AS num_games, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) FILTER (won AND at_home) AS home_wins, CAST(sum(own) AS BIGINT) AS points_for, CAST(sum(other) AS BIGINT) AS points_against,
       coalesce((SELECT max(n) FROM streaks k WHERE k.season = s.season AND k.team_id = s.team_id), 0) AS longest_win_streak
FROM sides s GROUP BY s.season, s.team_id
"""


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by their results, weighted by the strength of the teams they played."""
    decided = table(spark, data_dir, "games").where(F.col("home_team_wins").isNotNull()).dropDuplicates(["game_id"])
    home, away, home_won = F.col("team_id_home"), F.col("team_id_away"), F.col("home_team_wins") == 1
    results = decided.select("season", F.when(home_won, home).otherwise(away).alias("winner"), F.when(home_won, away).otherwise(home).alias("loser"))
    return ratings.ratings(results, "season", "winner", "loser").withColumnRenamed("entity", "team_id")


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's unbroken stays with one team, with their first and last game."""
    deduped = facts.dedupe_game_details(table(spark, data_dir, "game_details"), table(spark, data_dir, "games"))
    columns = ["player_id", "stint_number", "team_id", "first_game_date", "last_game_date", "num_games", "is_latest"]
    return facts.player_team_stints(deduped).select(*columns)


PLAYER_TEAM_STINTS_SQL = """
WITH rows AS (
  SELECT DISTINCT d.player_id, d.team_id, d.game_id, g.game_date_est FROM game_details d JOIN games g ON g.game_id = d.game_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id)
          - row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est, game_id) AS run
  FROM rows
),
stints AS (
  SELECT player_id, team_id, min((game_date_est, game_id, team_id)) AS first_row, min(game_date_est) AS first_game_date,
         max(game_date_est) AS last_game_date, count(*) AS num_games
  FROM numbered GROUP BY player_id, team_id, run
),
ordered AS (SELECT *, CAST(row_number() OVER (PARTITION BY player_id ORDER BY first_row) AS INTEGER) AS stint_number FROM stints)
SELECT player_id, stint_number, team_id, first_game_date, last_game_date, num_games,
       stint_number = max(stint_number) OVER (PARTITION BY player_id) AS is_latest
FROM ordered
"""


def screen_box_scores(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Set aside every player's game that can't be right.

    The rows of faulty keys go to ``{table_root}/quarantine`` with their reasons,
    all others to ``{table_root}/screened``, from which facts can be loaded.
    Returns the faulty keys.
    """
    root = table_root or new_table_root(spark, "screen_box_scores")
    details = table(spark, data_dir, "game_details")
    found = materialize(spark, facts.box_score_faults(details, table(spark, data_dir, "games")))
    same_key = reduce(lambda a, b: a & b, [details[c].eqNullSafe(found[c]) for c in facts.FAULT_KEY])
    overwrite_table(details.join(found, same_key).select(*[details[c] for c in details.columns], "reasons"), f"{root}/quarantine")
    overwrite_table(details.join(found, same_key, "left_anti"), f"{root}/screened")
    return found


SCREEN_BOX_SCORES_SQL = """
WITH g AS (SELECT DISTINCT game_id, home_team_id, visitor_team_id FROM games),
rows AS (
  SELECT d.*, count(*) OVER (PARTITION BY d.game_id, d.team_id, d.player_id) AS num_rows, g.game_id IS NULL AS unknown,
         d.team_id NOT IN (g.home_team_id, g.visitor_team_id) AS elsewhere
  FROM game_details d LEFT JOIN g ON g.game_id = d.game_id
),
versions AS (
  SELECT game_id, team_id, player_id, count(*) AS n FROM (SELECT DISTINCT * FROM game_details) GROUP BY ALL
),
faults AS (
  SELECT game_id, team_id, player_id, num_rows, unnest([
    CASE WHEN NOT regexp_full_match("min", '[0-9]+:[0-9]+') THEN 'bad_minutes' END,
    CASE WHEN pts <> 2 * fgm + fg3m + ftm THEN 'bad_points' END,
    CASE WHEN reb <> oreb + dreb THEN 'bad_rebounds' END,
    CASE WHEN unknown THEN 'unknown_game' END,
    CASE WHEN NOT unknown AND elsewhere THEN 'wrong_team' END]) AS reason
  FROM rows
  UNION ALL
  SELECT r.game_id, r.team_id, r.player_id, r.num_rows, 'conflicting_copies'
  FROM rows r JOIN versions v ON v.game_id = r.game_id AND v.team_id = r.team_id AND v.player_id = r.player_id WHERE v.n > 1
)
SELECT game_id, team_id, player_id, any_value(num_rows) AS num_rows, list(DISTINCT reason ORDER BY reason) AS reasons
FROM faults WHERE reason IS NOT NULL GROUP BY game_id, team_id, player_id
"""


def cluster_web_events(spark: SparkSession, data_dir: str, table_root: str | None = None, files: int | None = None) -> DataFrame:
    """Store the page hits in one layout in which a search for a user, a host or a stretch of time skips most files."""
    path = f"{table_root or new_table_root(spark, 'clustered_web_events')}/web_events"
    layout.write_clustered(web_events(spark, data_dir), path, ["user_id", "host", "event_time"], files)
    return read_written(spark, path, WEB_EVENTS)


CLUSTER_WEB_EVENTS_SQL = "SELECT * FROM web_events"
