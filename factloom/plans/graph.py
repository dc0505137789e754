"""Property-graph jobs: vertex and edge loads, label and key checks, one-hop queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph
from ..sources.checks import assert_key, assert_labels
from ..sources.schemas import EDGE_KEY, EDGE_TYPES, EDGES, VERTEX_KEY, VERTEX_TYPES, VERTICES
from ..sources.tables import materialize, new_table_root, overwrite_table, read_written
from .common import table


def game_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per game with home and away points and the winning team."""
    return graph.game_vertices(table(spark, data_dir, "games"))


GAME_VERTICES_SQL = """
SELECT DISTINCT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away,
                        'winning_team', CASE WHEN home_team_wins = 1 THEN team_id_home ELSE team_id_away END) AS VARCHAR)
         AS properties
FROM games WHERE game_id IS NOT NULL
"""


def player_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per player, counted over raw box-score rows."""
    return graph.player_vertices(table(spark, data_dir, "game_details"))


PLAYER_VERTICES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(*),
                        'total_points', CAST(sum(pts) AS BIGINT),
                        'teams', list(DISTINCT team_id ORDER BY team_id)) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
"""


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex per team with code, nickname, city, arena and founding year."""
    return graph.team_vertices(table(spark, data_dir, "teams"))


TEAM_VERTICES_SQL = """
SELECT DISTINCT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city,
                        'arena', arena, 'year_founded', yearfounded) AS VARCHAR) AS properties
FROM teams
"""


def _player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.player_game_rows(table(spark, data_dir, "game_details"))


def plays_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One player -> game edge per player and game."""
    return graph.plays_in_edges(_player_games(spark, data_dir))


_PLAYER_GAME_ORDER = ", ".join(
    f'"{c}" ASC NULLS FIRST'
    for c in [
        "team_id", "team_abbreviation", "team_city", "player_name", "start_position", "comment", "min",
        "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb",
        "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
    ]
)

_PLAYER_GAMES = f"""
WITH pg AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY {_PLAYER_GAME_ORDER}) AS rn
    FROM game_details
  ) WHERE rn = 1
)
"""

_PLAYS_IN = """
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM pg
"""

PLAYS_IN_EDGES_SQL = _PLAYER_GAMES + _PLAYS_IN


def player_pair_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-mate and opponent edges between players of the same game."""
    return graph.player_pair_edges(_player_games(spark, data_dir))


_PAIRS = """
SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       CAST(json_object('num_games', count(*), 'subject_points', CAST(sum(a.pts) AS BIGINT),
                        'object_points', CAST(sum(b.pts) AS BIGINT)) AS VARCHAR) AS properties
FROM pg a JOIN pg b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY a.player_id, b.player_id,
         CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END
"""

PLAYER_PAIR_EDGES_SQL = _PLAYER_GAMES + _PAIRS


def plays_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player -> team edges for every team a player appeared for."""
    return graph.plays_on_edges(table(spark, data_dir, "game_details"))


def game_vertex_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game vertex identifiers that would repeat if every raw game row became a vertex."""
    return graph.game_vertex_key_violations(table(spark, data_dir, "games"))


GAME_VERTEX_KEY_VIOLATIONS_SQL = """
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type, count(*) AS num_rows
FROM games WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
"""


def build_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.union_vertices(
        graph.game_vertices(table(spark, data_dir, "games")),
        graph.player_vertices(table(spark, data_dir, "game_details")),
        graph.team_vertices(table(spark, data_dir, "teams")),
    )


def build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    player_games = _player_games(spark, data_dir)
    return graph.union_edges(graph.plays_in_edges(player_games), graph.player_pair_edges(player_games))


def write_vertices(spark: SparkSession, vertices: DataFrame, path: str) -> DataFrame:
    """Check labels and key, then rebuild the vertex table (computed once for both)."""
    vertices = materialize(spark, vertices)
    assert_labels(vertices, ["type"], VERTEX_TYPES, "vertices")
    assert_key(vertices, VERTEX_KEY, "vertices")
    overwrite_table(vertices, path)
    return read_written(spark, path, VERTICES)


def write_edges(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """Check labels and key, then rebuild the edge table (computed once for both)."""
    edges = materialize(spark, edges)
    assert_labels(edges, ["edge_type"], EDGE_TYPES, "edges")
    assert_labels(edges, ["subject_type", "object_type"], VERTEX_TYPES, "edges")
    assert_key(edges, EDGE_KEY, "edges")
    overwrite_table(edges, path)
    return read_written(spark, path, EDGES)


def graph_vertices(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The keyed vertex table of the player, team and game graph, as written."""
    root = table_root or new_table_root(spark, "graph")
    return write_vertices(spark, build_vertices(spark, data_dir), f"{root}/vertices")


GRAPH_VERTICES_SQL = f"{GAME_VERTICES_SQL} UNION ALL {PLAYER_VERTICES_SQL} UNION ALL {TEAM_VERTICES_SQL}"


def graph_edges(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The keyed edge table of the graph, as written."""
    root = table_root or new_table_root(spark, "graph")
    return write_edges(spark, build_edges(spark, data_dir), f"{root}/edges")


GRAPH_EDGES_SQL = _PLAYER_GAMES + _PLAYS_IN + " UNION ALL " + _PAIRS

_GRAPH = f"""
WITH v AS ({GRAPH_VERTICES_SQL}),
e AS ({GRAPH_EDGES_SQL})
"""


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge ends whose vertex is missing from the vertex table."""
    return graph.dangling_edges(build_vertices(spark, data_dir), build_edges(spark, data_dir))


DANGLING_EDGES_SQL = _GRAPH + """
SELECT subject_identifier, subject_type, object_identifier, object_type, edge_type, 'subject' AS missing_end
FROM e WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.identifier = e.subject_identifier AND v.type = e.subject_type)
UNION ALL
SELECT subject_identifier, subject_type, object_identifier, object_type, edge_type, 'object' AS missing_end
FROM e WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.identifier = e.object_identifier AND v.type = e.object_type)
"""


def edges_with_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge with its subject vertex's properties."""
    return graph.edges_with_subject(build_vertices(spark, data_dir), build_edges(spark, data_dir))


EDGES_WITH_SUBJECT_SQL = _GRAPH + """
SELECT e.subject_identifier, e.subject_type, e.object_identifier, e.object_type, e.edge_type,
       e.properties AS edge_properties, v.properties AS subject_properties
FROM e JOIN v ON v.type = e.subject_type AND v.identifier = e.subject_identifier
"""


def max_points_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest single-game points per player name, from edge and vertex properties."""
    # Only player-to-game edges carry points; the far more numerous player pairs are not built.
    players, scored = player_vertices(spark, data_dir), plays_in_edges(spark, data_dir)
    return graph.max_points_per_player(graph.edges_with_subject(players, scored))


MAX_POINTS_PER_PLAYER_SQL = _GRAPH + """
SELECT json_extract_string(v.properties, '$.player_name') AS player_name,
       max(TRY_CAST(json_extract_string(e.properties, '$.pts') AS INTEGER)) AS max_points
FROM e JOIN v ON v.type = e.subject_type AND v.identifier = e.subject_identifier
GROUP BY 1
"""


def player_plays_against_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent edges whose subject is an existing player vertex."""
    return graph.match_edges(build_vertices(spark, data_dir), build_edges(spark, data_dir), "player", "plays_against")


PLAYER_PLAYS_AGAINST_EDGES_SQL = _GRAPH + """
SELECT e.* FROM e
WHERE e.subject_type = 'player' AND e.edge_type = 'plays_against'
  AND EXISTS (SELECT 1 FROM v WHERE v.type = 'player' AND v.identifier = e.subject_identifier)
"""


def player_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-mate links between each player and the best-connected one."""
    return graph.player_separation(table(spark, data_dir, "game_details"))


def edge_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of graph edges per edge type."""
    return graph.edge_type_counts(build_edges(spark, data_dir))


EDGE_TYPE_COUNTS_SQL = _GRAPH + "SELECT edge_type, count(*) AS count FROM e GROUP BY edge_type"


def player_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close-knit each player's circle is: team-mates, and links among them."""
    return graph.player_triangles(table(spark, data_dir, "game_details"))


PLAYER_TRIANGLES_SQL = """
WITH r AS (SELECT DISTINCT player_id, game_id, team_abbreviation FROM game_details WHERE team_abbreviation IS NOT NULL),
links AS (
  SELECT DISTINCT a.player_id AS p, b.player_id AS q
  FROM r a JOIN r b ON a.game_id = b.game_id AND a.team_abbreviation = b.team_abbreviation AND a.player_id <> b.player_id
),
mates AS (SELECT p, count(*) AS n FROM links GROUP BY p),
closed AS (
  SELECT a.p, count(*) AS n FROM links a JOIN links b ON a.p = b.p AND a.q < b.q JOIN links c ON c.p = a.q AND c.q = b.q GROUP BY a.p
)
SELECT x.player_id, coalesce(m.n, 0) AS num_teammates, coalesce(c.n, 0) AS num_triangles,
       CASE WHEN m.n > 1 THEN coalesce(c.n, 0) / (m.n * (m.n - 1) / 2) END AS closeness
FROM (SELECT DISTINCT player_id FROM game_details) x
LEFT JOIN mates m ON m.p = x.player_id LEFT JOIN closed c ON c.p = x.player_id
"""
