"""A property graph of players, teams and games.

Vertices are keyed by (identifier, type) and edges by both endpoints and the
edge type; properties are JSON objects that keep null values. Identifiers are
ids written as decimal text.

Pair edges join each game's players to each other (``a.player_id >
b.player_id``, so every pair is emitted once). The join input is narrowed to
four columns first; output is quadratic in players per game, which rosters
bound. A game id with an unusually large roster shows up as a skewed join
partition, which adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import json_object
from ..sources.schemas import EDGES, VERTICES
from ..sources.tables import materialize
from .dedupe import dedupe_alike, dedupe_by_key

PLAYER, TEAM, GAME = "player", "team", "game"


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def _vertex(identifier: Column, vtype: str, properties: Column) -> list[Column]:
    return [identifier.alias("identifier"), F.lit(vtype).alias("type"), properties.alias("properties")]


def game_vertices(games: DataFrame) -> DataFrame:
    """One vertex per game id: home and away points and the winning team.

    The winner is the home team when ``home_team_wins = 1``, otherwise the away
    team (postponed games with a null result included).
    """
    cols = ["game_id", "pts_home", "pts_away", "home_team_wins", "team_id_home", "team_id_away"]
    one_per_game = dedupe_alike(games.where(F.col("game_id").isNotNull()).select(*cols), ["game_id"])
    winner = F.when(F.col("home_team_wins") == 1, F.col("team_id_home")).otherwise(F.col("team_id_away"))
    props = json_object(pts_home=F.col("pts_home"), pts_away=F.col("pts_away"), winning_team=winner)
    return one_per_game.select(*_vertex(_text("game_id"), GAME, props))


def game_vertex_key_violations(games: DataFrame) -> DataFrame:
    """Game identifiers that would repeat if every raw game row became a vertex."""
    return (
        games.where(F.col("game_id").isNotNull())
        .groupBy(_text("game_id").alias("identifier"))
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") > 1)
        .select("identifier", F.lit(GAME).alias("type"), "num_rows")
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """One vertex per player over raw box-score rows (repeats counted).

    Properties: the greatest name, ``number_of_games`` (rows), ``total_points``
    and the distinct team ids ascending (at most a few per player, so the set
    stays small).
    """
    agg = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").cast("bigint").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    props = json_object(
        player_name=F.col("player_name"),
        number_of_games=F.col("number_of_games"),
        total_points=F.col("total_points"),
        teams=F.col("teams"),
    )
    return agg.select(*_vertex(_text("player_id"), PLAYER, props))


def team_vertices(teams: DataFrame) -> DataFrame:
    """One vertex per team id (its listings are copies)."""
    one_per_team = dedupe_alike(teams, ["team_id"])
    props = json_object(
        abbreviation=F.col("abbreviation"),
        nickname=F.col("nickname"),
        city=F.col("city"),
        arena=F.col("arena"),
        year_founded=F.col("yearfounded"),
    )
    return one_per_team.select(*_vertex(_text("team_id"), TEAM, props))


def player_game_rows(details: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """One box-score row per (player, game), the smallest row surviving by default."""
    return dedupe_by_key(details, ["player_id", "game_id"], order_by)


def _edge(subject: Column, stype: str, obj: Column, otype: str, etype: Column, props: Column) -> list[Column]:
    return [
        subject.alias("subject_identifier"),
        F.lit(stype).alias("subject_type"),
        obj.alias("object_identifier"),
        F.lit(otype).alias("object_type"),
        etype.alias("edge_type"),
        props.alias("properties"),
    ]


def plays_in_edges(player_games: DataFrame) -> DataFrame:
    """Player -> game edges with position, points and team."""
    props = json_object(
        start_position=F.col("start_position"),
        pts=F.col("pts"),
        team_id=F.col("team_id"),
        team_abbreviation=F.col("team_abbreviation"),
    )
    return player_games.select(
        *_edge(_text("player_id"), PLAYER, _text("game_id"), GAME, F.lit("plays_in"), props)
    )


def player_pair_edges(player_games: DataFrame) -> DataFrame:
    """Edges between players of one game, typed by equal team abbreviation.

    Per (subject, object, type): games together and each side's summed points.
    The numerically larger player id is the subject; no reverse edge is stored.
    """
    slim = player_games.select("game_id", "player_id", "team_abbreviation", "pts")
    a = slim.alias("a")
    b = slim.alias("b")
    pairs = a.join(b, (F.col("a.game_id") == F.col("b.game_id")) & (F.col("a.player_id") > F.col("b.player_id")))
    same_team = F.coalesce(F.col("a.team_abbreviation") == F.col("b.team_abbreviation"), F.lit(False))
    typed = pairs.select(
        F.col("a.player_id").alias("subject_id"),
        F.col("b.player_id").alias("object_id"),
        F.when(same_team, "shares_team").otherwise("plays_against").alias("edge_type"),
        F.col("a.pts").alias("subject_pts"),
        F.col("b.pts").alias("object_pts"),
    )
    agg = typed.groupBy("subject_id", "object_id", "edge_type").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("subject_pts").cast("bigint").alias("subject_points"),
        F.sum("object_pts").cast("bigint").alias("object_points"),
    )
    props = json_object(
        num_games=F.col("num_games"),
        subject_points=F.col("subject_points"),
        object_points=F.col("object_points"),
    )
    return agg.select(*_edge(_text("subject_id"), PLAYER, _text("object_id"), PLAYER, F.col("edge_type"), props))


def plays_on_edges(details: DataFrame) -> DataFrame:
    """Player -> team edges for every team a player appeared for, with the
    number of distinct games played for that team."""
    agg = details.groupBy("player_id", "team_id").agg(
        F.count_distinct("game_id").alias("num_games"),
    )
    props = json_object(num_games=F.col("num_games"))
    return agg.select(*_edge(_text("player_id"), PLAYER, _text("team_id"), TEAM, F.lit("plays_on"), props))


def union_vertices(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*VERTICES.fieldNames())
    for p in parts[1:]:
        out = out.unionByName(p.select(*VERTICES.fieldNames()))
    return out


def union_edges(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*EDGES.fieldNames())
    for p in parts[1:]:
        out = out.unionByName(p.select(*EDGES.fieldNames()))
    return out


def edges_with_subject(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with its subject vertex's properties (inner match on type and identifier)."""
    v = vertices.select(
        F.col("identifier").alias("subject_identifier"),
        F.col("type").alias("subject_type"),
        F.col("properties").alias("subject_properties"),
    )
    return edges.withColumnRenamed("properties", "edge_properties").join(
        v, ["subject_identifier", "subject_type"], "inner"
    ).select(
        "subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type",
        "edge_properties", "subject_properties",
    )


def max_points_per_player(matched: DataFrame) -> DataFrame:
    """Highest integer ``pts`` edge property per subject ``player_name``; nulls first, then descending."""
    name = F.get_json_object("subject_properties", "$.player_name")
    pts = F.get_json_object("edge_properties", "$.pts").try_cast("int")
    return (
        matched.groupBy(name.alias("player_name"))
        .agg(F.max(pts).alias("max_points"))
        .orderBy(F.col("max_points").desc_nulls_first(), "player_name")
    )


def match_edges(vertices: DataFrame, edges: DataFrame, subject_type: str, edge_type: str) -> DataFrame:
    """One-hop match: edges of ``edge_type`` whose subject is an existing ``subject_type`` vertex."""
    subjects = vertices.where(F.col("type") == subject_type).select(F.col("identifier").alias("subject_identifier"))
    chosen = edges.where((F.col("subject_type") == subject_type) & (F.col("edge_type") == edge_type))
    return chosen.join(subjects, "subject_identifier", "left_semi").select(*EDGES.fieldNames())


def edge_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("edge_type").agg(F.count(F.lit(1)).alias("count"))


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per edge end whose vertex is missing."""
    keys = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
    ends = F.array(*[
        F.struct(
            F.col(f"{end}_identifier").alias("identifier"),
            F.col(f"{end}_type").alias("type"),
            F.lit(end).alias("missing_end"),
        )
        for end in ("subject", "object")
    ])
    return (
        edges.select(*keys, F.inline(ends))
        .join(vertices.select("identifier", "type"), ["identifier", "type"], "left_anti")
        .select(*keys, "missing_end")
    )


def player_separation(details: DataFrame) -> DataFrame:
    """How many team-mate links lie between each player and the best-connected one.

    Players are linked if they stand in one game's rows of the same team. The
    walk starts at the player with the most team-mates (the smallest id of
    several) and goes from players to their rosters and on to the players
    there, so no pair of players is written. A step can only meet players of
    the last two steps again, so it compares its finds with those alone.
    Players without a path to the start have no row.
    """
    spark = details.sparkSession
    roster = ["game_id", "team_abbreviation"]
    rows = materialize(spark, details.select("player_id", *roster).dropna().distinct())
    mates = rows.join(rows.withColumnRenamed("player_id", "mate_id"), roster).groupBy("player_id")
    start = mates.agg(F.count_distinct("mate_id").alias("mates")).orderBy(F.desc("mates"), "player_id").limit(1)
    steps = [materialize(spark, start.select("player_id", F.lit(0).alias("steps")))]
    while not steps[-1].isEmpty():
        reached = rows.join(steps[-1], "player_id", "left_semi").select(*roster).distinct()
        found = rows.join(reached, roster, "left_semi").select("player_id").distinct()
        for earlier in steps[-2:]:
            found = found.join(earlier, "player_id", "left_anti")
        steps.append(materialize(spark, found.withColumn("steps", F.lit(len(steps)))))
    return reduce(DataFrame.unionByName, steps)


def player_triangles(details: DataFrame) -> DataFrame:
    """How many of each player's team-mates are team-mates of each other.

    Players are linked if they stand in one game's rows of the same team. Each
    link points from the player with fewer links to the one with more (the
    larger id of equals). A triangle then has one player with two links out,
    which finds it once; and few links lead out of any player, so even the
    team-mates of the best-connected one are never all paired. Returns
    player_id, num_teammates, num_triangles and closeness, the share of pairs of
    team-mates that are linked (null with fewer than two).
    """
    spark = details.sparkSession
    roster = ["game_id", "team_abbreviation"]
    rows = details.select("player_id", *roster).dropna().distinct()
    mates = rows.join(rows.withColumnRenamed("player_id", "mate_id"), roster).where("player_id < mate_id")
    links = materialize(spark, mates.select("player_id", "mate_id").distinct())
    ends = links.select(F.explode(F.array("player_id", "mate_id")).alias("player_id"))
    degrees = materialize(spark, ends.groupBy("player_id").agg(F.count(F.lit(1)).alias("num_teammates")))

    order = F.struct(F.col("num_teammates"), F.col("player_id"))
    first, second = degrees.select("player_id", order.alias("a")), degrees.select(F.col("player_id").alias("mate_id"), order.alias("b"))
    ranked = links.join(first, "player_id").join(second, "mate_id")
    out = materialize(spark, ranked.select(F.least("a", "b")["player_id"].alias("low"), F.greatest("a", "b")["player_id"].alias("high")))
    wedges = out.join(out.withColumnRenamed("high", "other"), "low").where("high < other")
    known = links.select(F.col("player_id").alias("high"), F.col("mate_id").alias("other"))
    triangles = wedges.join(known, ["high", "other"]).select(F.explode(F.array("low", "high", "other")).alias("player_id"))
    counts = triangles.groupBy("player_id").agg(F.count(F.lit(1)).alias("num_triangles"))

    players = details.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    found = players.join(degrees, "player_id", "left").join(counts, "player_id", "left").fillna(0, ["num_teammates", "num_triangles"])
    pairs = F.col("num_teammates") * (F.col("num_teammates") - 1) / 2
    return found.withColumn("closeness", F.when(pairs > 0, F.col("num_triangles") / pairs))
