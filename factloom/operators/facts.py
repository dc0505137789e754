"""The player-game fact table built from raw box scores and games.

Games hold exact copies (rows equal in ``game_id`` are alike), so a game's
context is taken once per id before the join. The join to box scores is an
equi-join on ``game_id``; Catalyst broadcasts the game side only when its
measured size is under the broadcast threshold, and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import contains_code, minutes_played
from ..sources.checks import key_violations
from ..sources.schemas import BOX_SCORE_COUNTS, FACT_GAME_DETAILS, FACT_KEY, GAME_DETAILS
from .dedupe import dedupe_alike, dedupe_by_key

GAME_CONTEXT = ["game_id", "game_date_est", "season", "home_team_id", "visitor_team_id"]
DETAIL_KEY = ["game_id", "team_id", "player_id"]


def game_context(games: DataFrame) -> DataFrame:
    """One row per game id with the columns box scores need."""
    return dedupe_alike(games.select(*GAME_CONTEXT), ["game_id"])


def dedupe_game_details(details: DataFrame, games: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """Box scores with their game's date and teams, one row per (game, team, player).

    Rows whose game is unknown drop out. When a key has several rows, the
    survivor is the first under ``order_by``; by default the smallest row by all
    box-score columns, which makes the choice repeatable.
    """
    detail_cols = GAME_DETAILS.fieldNames()
    joined = details.join(game_context(games), "game_id", "inner")
    if order_by is None:
        order_by = [F.col(c).asc_nulls_first() for c in detail_cols if c not in DETAIL_KEY]
    survivors = dedupe_by_key(joined, DETAIL_KEY, order_by)
    return survivors.select("game_date_est", "season", "home_team_id", "visitor_team_id", *detail_cols)


def fact_rows(deduped: DataFrame) -> DataFrame:
    """Typed fact columns from deduplicated box scores (before the key check)."""
    measures = [F.col(c).alias("m_turnovers" if c == "TO" else f"m_{c}") for c in BOX_SCORE_COUNTS]
    return deduped.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("home_team_id") == F.col("team_id")).alias("dim_is_playing_at_home"),
        contains_code("comment", "DNP").alias("dim_did_not_played"),
        contains_code("comment", "DND").alias("dim_did_not_dressed"),
        contains_code("comment", "NWT").alias("dim_not_with_team"),
        minutes_played("min").alias("m_minutes"),
        *measures,
    ).select(*FACT_GAME_DETAILS.fieldNames())


def fact_game_details(details: DataFrame, games: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """The fact table's rows: deduplicate, attach the game, type and rename."""
    return fact_rows(dedupe_game_details(details, games, order_by))


def fact_key_violations(facts: DataFrame) -> DataFrame:
    """Fact keys (game date, team, player) that repeat or hold a null, with their row counts."""
    return key_violations(facts.select(*FACT_KEY), FACT_KEY, "num_rows")


def fact_key_counts(details: DataFrame, games: DataFrame) -> DataFrame:
    """Fact key violations computed from four columns only, without building the facts.

    Every (game, team, player) with a known game keeps exactly one fact row, so
    the rows sharing a fact key (game date, team, player) are its distinct games.
    Counting those needs game ids and dates, not the survivor window over all
    box-score columns, so a pre-write check costs a narrow scan and one small
    aggregate.
    """
    dates = game_context(games).select("game_id", F.col("game_date_est").alias("dim_game_date"))
    keyed = details.select("game_id", F.col("team_id").alias("dim_team_id"), F.col("player_id").alias("dim_player_id"))
    per_game = keyed.join(dates, "game_id").select(*FACT_KEY, "game_id").distinct()
    return key_violations(per_game.drop("game_id"), FACT_KEY, "num_rows")


def player_absence(facts: DataFrame, integer_ratio: bool = False) -> DataFrame:
    """Per player name: games, games missed as DNP, total points and the share missed.

    The share is a true ratio; ``integer_ratio=True`` truncates it the way an
    integer division would (0 unless every game was missed). Highest share first.
    """
    games = F.count(F.lit(1))
    missed = F.count_if(F.col("dim_did_not_played"))
    agg = facts.groupBy(F.col("dim_player_name").alias("player_name")).agg(
        games.alias("num_games"),
        missed.alias("num_games_missed"),
        F.sum("m_pts").cast("bigint").alias("total_points"),
    )
    if integer_ratio:
        share = (F.col("num_games_missed") / F.col("num_games")).cast("bigint").cast("float")
    else:
        share = (F.col("num_games_missed") / F.col("num_games")).cast("float")
    return agg.withColumn("pct_games_missed", share).orderBy(F.col("pct_games_missed").desc(), "player_name")


def team_season_records(games: DataFrame) -> DataFrame:
    """Per season and team: decided games, wins, losses, points and the longest run of wins.

    Copies of a game count once, and games without a winner don't count. A run
    of wins is the wins between two losses in order of date, then game id.
    """
    decided = games.where(F.col("home_team_wins").isNotNull()).dropDuplicates(["game_id"])

    def side(own: str, other: str, at_home: bool) -> Column:
        won = (F.col("home_team_wins") == 1) if at_home else (F.col("home_team_wins") != 1)
        return F.struct(
            F.col(f"team_id_{own}").alias("team_id"), won.alias("won"), F.lit(at_home).alias("at_home"),
            F.col(f"pts_{own}").alias("own"), F.col(f"pts_{other}").alias("other"),
        )

    sides = F.array(side("home", "away", True), side("away", "home", False))
    played = decided.select("season", "game_id", "game_date_est", F.inline(sides))
    so_far = Window.partitionBy("season", "team_id").orderBy("game_date_est", "game_id")
    played = played.withColumn("lost_before", F.count_if(~F.col("won")).over(so_far))
    runs = played.groupBy("season", "team_id", "lost_before").agg(
        F.count("*").alias("games"),
        F.count_if("won").alias("wins"),
        F.count_if(F.col("won") & F.col("at_home")).alias("home_wins"),
        F.sum("own").alias("own"),
        F.sum("other").alias("other"),
    )
    return runs.groupBy("season", "team_id").agg(
        F.sum("games").alias("num_games"),
        F.sum("wins").alias("wins"),
        (F.sum("games") - F.sum("wins")).alias("losses"),
        F.sum("home_wins").alias("home_wins"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
        F.max("wins").alias("longest_win_streak"),
    )


def player_team_stints(deduped: DataFrame) -> DataFrame:
    """Each player's career as unbroken stays with one team.

    ``deduped`` holds one row per game, team and player. A stint ends when the
    player's next row, by date, game and team, is for another team.
    """
    in_order = Window.partitionBy("player_id").orderBy("game_date_est", "game_id", "team_id")
    moved = ~F.col("team_id").eqNullSafe(F.lag("team_id").over(in_order))
    rows = deduped.select("player_id", "game_date_est", "game_id", "team_id").withColumn("_moved", moved.cast("int"))
    rows = rows.withColumn("stint_number", F.sum("_moved").over(in_order).cast("int"))
    stints = rows.groupBy("player_id", "stint_number", "team_id").agg(
        F.min("game_date_est").alias("first_game_date"), F.max("game_date_est").alias("last_game_date"), F.count(F.lit(1)).alias("num_games")
    )
    latest = F.col("stint_number") == F.max("stint_number").over(Window.partitionBy("player_id"))
    return stints.withColumn("is_latest", latest)


FAULT_KEY = ["game_id", "team_id", "player_id"]


def box_score_faults(details: DataFrame, games: DataFrame) -> DataFrame:
    """Keys of box scores that can't be right, with their number of rows and the reasons in alphabetical order.

    A missing number is no fault in a sum, and exact copies are none either.
    """
    known = dedupe_alike(games.select("game_id", "home_team_id", "visitor_team_id"), ["game_id"]).withColumn("_known", F.lit(True))
    rows = details.join(known, "game_id", "left")
    in_game = F.col("team_id").eqNullSafe(F.col("home_team_id")) | F.col("team_id").eqNullSafe(F.col("visitor_team_id"))
    faults = {
        "bad_minutes": ~F.col("min").rlike(r"\A[0-9]+:[0-9]+\z"),
        "bad_points": F.col("pts") != 2 * F.col("fgm") + F.col("fg3m") + F.col("ftm"),
        "bad_rebounds": F.col("reb") != F.col("oreb") + F.col("dreb"),
        "unknown_game": F.col("_known").isNull(),
        "wrong_team": F.col("_known").isNotNull() & ~in_game,
    }
    whole = F.struct(*[F.col(c) for c in details.columns if c not in FAULT_KEY])
    keys = rows.groupBy(*FAULT_KEY).agg(
        F.count(F.lit(1)).alias("num_rows"),
        (~F.min(whole).eqNullSafe(F.max(whole))).alias("conflicting_copies"),
        *[F.max(F.coalesce(fault, F.lit(False))).alias(name) for name, fault in faults.items()],
    )
    names = sorted([*faults, "conflicting_copies"])
    reasons = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in names]))
    return keys.select(*FAULT_KEY, "num_rows", reasons.alias("reasons")).where(F.size("reasons") > 0)
