"""Fact table, absence report, key checks and the property graph on small hand-made box scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from factloom.operators import facts, graph
from factloom.plans import facts as fact_jobs
from factloom.plans import graph as graph_jobs
from factloom.sources.checks import TableCheckError, assert_key, assert_labels, key_violations

from rows import detail, game, game_details, games, teams


def small_games(spark):
    # Game 2 is listed twice, exactly alike; game 3 has no box scores.
    return games(spark, [game(1, 5, 10, 11), game(2, 6, 11, 10, home_wins=0), game(2, 6, 11, 10, home_wins=0),
                         game(3, 7, 10, 11, home_wins=None)])


def test_minutes_flags_and_measures(spark):
    rows = [
        detail(1, 10, 100, minutes="12:30", comment="DNP - rest"),
        detail(1, 10, 101, minutes=None, comment="dnp - coach"),
        detail(1, 11, 102, minutes="34", comment="DND - injury"),
        detail(1, 11, 103, minutes="", comment="DNP-DND mixup"),
        detail(1, 11, 104, minutes="5:07", comment=None),
        detail(9, 11, 105),  # a game missing from the games table
    ]
    out = {r.dim_player_id: r for r in facts.fact_game_details(game_details(spark, rows), small_games(spark)).collect()}
    assert set(out) == {100, 101, 102, 103, 104}
    assert out[100].m_minutes == pytest.approx(12.5)
    assert out[101].m_minutes is None and out[102].m_minutes is None and out[103].m_minutes is None
    assert out[104].m_minutes == pytest.approx(5 + 7 / 60, rel=1e-6)
    assert (out[100].dim_did_not_played, out[100].dim_did_not_dressed) == (True, False)
    assert not any([out[101].dim_did_not_played, out[101].dim_did_not_dressed, out[101].dim_not_with_team])
    assert out[102].dim_did_not_dressed and not out[102].dim_did_not_played
    assert out[103].dim_did_not_played and out[103].dim_did_not_dressed
    assert out[100].dim_is_playing_at_home and not out[102].dim_is_playing_at_home
    r = out[104]
    assert (r.m_fgm, r.m_fga, r.m_turnovers, r.m_pts, r.m_plus_minus) == (10, 11, 22, 10, 25)


def test_survivor_is_repeatable_and_unknown_games_drop(spark):
    rows = [detail(2, 11, 7, name="Zed"), detail(2, 11, 7, name="Abe"), detail(2, 11, 7, name="Abe")]
    deduped = facts.dedupe_game_details(game_details(spark, rows), small_games(spark)).collect()
    assert len(deduped) == 1 and deduped[0].player_name == "Abe"
    assert deduped[0].game_date_est.day == 6


def test_player_absence_share(spark):
    rows = [detail(g, 10, 1, comment="DNP" if g == 1 else None, pts=None if g == 1 else 4, name="Ann")
            for g in (1, 2, 3)] + [detail(1, 11, 2, comment="DND", name="Bob")]
    g = games(spark, [game(1, 5, 10, 11), game(2, 6, 10, 11), game(3, 7, 10, 11)])
    fact_rows = facts.fact_game_details(game_details(spark, rows), g)
    out = {r.player_name: r for r in facts.player_absence(fact_rows).collect()}
    assert out["Ann"].num_games == 3 and out["Ann"].num_games_missed == 1
    assert out["Ann"].total_points == 8
    assert out["Ann"].pct_games_missed == pytest.approx(1 / 3, rel=1e-6)
    assert out["Bob"].num_games_missed == 0
    ordered = [r.player_name for r in facts.player_absence(fact_rows).collect()]
    assert ordered[0] == "Ann"
    truncated = {r.player_name: r.pct_games_missed for r in facts.player_absence(fact_rows, integer_ratio=True).collect()}
    assert truncated["Ann"] == 0.0


def test_key_check_reports_two_games_on_one_date(spark):
    g = games(spark, [game(1, 5, 10, 11), game(4, 5, 10, 12)])
    rows = [detail(1, 10, 1), detail(4, 10, 1)]
    fact_rows = facts.fact_game_details(game_details(spark, rows), g)
    bad = facts.fact_key_violations(fact_rows).collect()
    assert [(b.dim_team_id, b.dim_player_id, b.num_rows) for b in bad] == [(10, 1, 2)]
    narrow = facts.fact_key_counts(game_details(spark, rows), g).collect()
    assert [(b.dim_game_date, b.dim_team_id, b.dim_player_id, b.num_rows) for b in narrow] == [
        (b.dim_game_date, b.dim_team_id, b.dim_player_id, b.num_rows) for b in bad
    ]
    with pytest.raises(TableCheckError):
        assert_key(fact_rows, ["dim_game_date", "dim_team_id", "dim_player_id"], "facts")


def test_key_and_label_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3)], "k string, v int")
    assert {(r.k, r.num_rows) for r in key_violations(df, ["k"]).collect()} == {("a", 2), (None, 1)}
    with pytest.raises(TableCheckError):
        assert_labels(df, ["k"], ["a"], "t")
    assert_labels(df.where(F.col("k") == "a"), ["k"], ["a"], "t")


def test_fact_table_write_and_rebuild(spark, scratch, sf0001):
    path = f"{scratch}/facts"
    details = fact_jobs.table(spark, sf0001, "game_details")
    gms = fact_jobs.table(spark, sf0001, "games")
    assert facts.fact_key_counts(details, gms).count() == facts.fact_key_violations(
        facts.fact_game_details(details, gms)
    ).count()
    first = fact_jobs.build_fact_table(spark, details, gms, path).count()
    again = fact_jobs.build_fact_table(spark, details, gms, path).count()
    assert first == again > 0


def graph_details(spark):
    # Player 9's row in game 1 appears twice; ids 9 and 10 catch a comparison made on text.
    rows = [
        detail(1, 1, 9, pts=10, abbr="A"), detail(1, 1, 9, pts=10, abbr="A"),
        detail(1, 1, 10, pts=20, abbr="A"), detail(1, 2, 11, pts=None, abbr="B"),
        detail(2, 1, 9, pts=5, abbr="A"), detail(2, 2, 10, pts=7, abbr="B"),
    ]
    return game_details(spark, rows)


def test_player_vertices_count_raw_rows(spark):
    v = {r.identifier: json.loads(r.properties) for r in graph.player_vertices(graph_details(spark)).collect()}
    assert v["9"]["number_of_games"] == 3 and v["9"]["total_points"] == 25
    assert v["11"]["total_points"] is None
    assert v["10"]["teams"] == [1, 2]


def test_pair_edges(spark):
    pg = graph.player_game_rows(graph_details(spark))
    assert graph.plays_in_edges(pg).count() == 5
    edges = {
        (r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties)
        for r in graph.player_pair_edges(pg).collect()
    }
    assert edges == {
        ("10", "9", "shares_team"): {"num_games": 1, "subject_points": 20, "object_points": 10},
        ("10", "9", "plays_against"): {"num_games": 1, "subject_points": 7, "object_points": 5},
        ("11", "9", "plays_against"): {"num_games": 1, "subject_points": None, "object_points": 10},
        ("11", "10", "plays_against"): {"num_games": 1, "subject_points": None, "object_points": 20},
    }


def test_max_points_and_one_hop_match(spark):
    pg = graph.player_game_rows(graph_details(spark))
    vertices = graph.player_vertices(graph_details(spark))
    edges = graph.union_edges(graph.plays_in_edges(pg), graph.player_pair_edges(pg))
    ranked = [(r.player_name, r.max_points) for r in graph.max_points_per_player(graph.edges_with_subject(vertices, edges)).collect()]
    assert ranked == [("Player 11", None), ("Player 10", 20), ("Player 9", 10)]
    matched = graph.match_edges(vertices, edges, "player", "plays_against").count()
    assert matched == 3
    counts = {r.edge_type: r["count"] for r in graph.edge_type_counts(edges).collect()}
    assert counts == {"plays_in": 5, "shares_team": 1, "plays_against": 3}


def test_game_and_team_vertices(spark):
    gv = {r.identifier: json.loads(r.properties) for r in graph.game_vertices(small_games(spark)).collect()}
    assert gv["1"]["winning_team"] == 10 and gv["2"]["winning_team"] == 10 and gv["3"]["winning_team"] == 11
    assert set(gv["1"]) == {"pts_home", "pts_away", "winning_team"}
    t = teams(spark, [(1, "AAA", "Ants", "Austin", None, 1950, None), (1, "AAA", "Ants", "Austin", None, 1950, None)])
    tv = [json.loads(r.properties) for r in graph.team_vertices(t).collect()]
    assert tv == [{"abbreviation": "AAA", "nickname": "Ants", "city": "Austin", "arena": None, "year_founded": 1950}]
    violations = graph.game_vertex_key_violations(small_games(spark)).collect()
    assert [(r.identifier, r.num_rows) for r in violations] == [("2", 2)]


def test_dangling_edges(spark):
    pg = graph.player_game_rows(graph_details(spark))
    edges = graph.plays_in_edges(pg)
    vertices = graph.player_vertices(graph_details(spark))
    missing = {(r.object_identifier, r.missing_end) for r in graph.dangling_edges(vertices, edges).collect()}
    assert missing == {("1", "object"), ("2", "object")}


def test_graph_tables_reject_bad_labels(spark, scratch):
    bad = spark.createDataFrame([("1", "coach", "{}")], "identifier string, type string, properties string")
    with pytest.raises(TableCheckError):
        graph_jobs.write_vertices(spark, bad, f"{scratch}/v")


def test_season_records_by_hand(spark):
    # Team 1 wins twice, loses, then wins; the copy of game 1 and the undecided game 5 don't count.
    rows = [game(1, 1, 1, 2), game(1, 1, 1, 2), game(2, 2, 2, 1, home_wins=0), game(5, 3, 1, 2, home_wins=None), game(3, 4, 1, 2, home_wins=0), game(4, 5, 1, 2)]
    found = {r.team_id: tuple(r)[2:] for r in facts.team_season_records(games(spark, rows)).collect()}
    assert found == {1: (4, 3, 1, 2, 390, 370, 2), 2: (4, 1, 3, 0, 370, 390, 1)}
