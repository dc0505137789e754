"""Visits of users and distances in the player graph, against values worked out by hand or by plain search."""

from __future__ import annotations

import io
from collections import defaultdict
from contextlib import redirect_stdout

from factloom.operators import graph, sessions
from factloom.sources.tables import read_table

from rows import detail, game_details, hit, ts, web_events


def visits(events):
    rows = sessions.user_sessions(events).collect()
    return sorted((int(r.user_id), r.session_start, r.session_end, r.num_hits, r.landing_url, r.exit_url) for r in rows)


def test_visits_end_after_thirty_minutes_of_silence(spark):
    events = web_events(spark, [
        hit(1, 5, hour=10, minute=31, url="/late"),  # 31 minutes after the one before
        hit(1, 5, hour=9, minute=30, url="/b"),
        hit(1, 5, hour=10, minute=0, url="/c", host="b.example", device=None),  # exactly 30 minutes: same visit
        hit(None, 5, hour=10, minute=10),
        hit(2, 5, hour=10, minute=0, url="/x"),
    ])
    assert visits(events) == [
        (1, ts(5, 9, minute=30), ts(5, 10), 2, "/b", "/c"),
        (1, ts(5, 10, minute=31), ts(5, 10, minute=31), 1, "/late", "/late"),
        (2, ts(5, 10), ts(5, 10), 1, "/x", "/x"),
    ]


def test_visits_cross_midnight_and_count_copies_once(spark):
    night = [
        hit(1, 5, hour=23, minute=50, url="/b"), hit(1, 5, hour=23, minute=50, url="/a"),
        hit(1, 6, hour=0, minute=5, url="/d"), hit(1, 6, hour=0, minute=5, url="/c"), hit(1, 6, hour=0, minute=5, url="/c"),
    ]
    assert visits(web_events(spark, night)) == [(1, ts(5, 23, minute=50), ts(6, 0, minute=5), 4, "/a", "/c")]
    assert visits(web_events(spark, [])) == []


def distances(details):
    """A plain breadth-first walk over the same links."""
    rosters, links = defaultdict(set), defaultdict(set)
    for r in details.collect():
        rosters[r.game_id, r.team_abbreviation].add(r.player_id)
    for players in rosters.values():
        for p in players:
            links[p] |= players - {p}
    start = min(links, key=lambda p: (-len(links[p]), p))
    steps, queue = {start: 0}, [start]
    for p in queue:
        for q in links[p] - steps.keys():
            steps[q] = steps[p] + 1
            queue.append(q)
    return steps


def test_separation_walks_a_chain_and_leaves_out_the_unreachable(spark):
    chain = [detail(game, 1, player) for game in range(1, 6) for player in (game, game + 1)]
    rows = chain + chain[:2] + [detail(1, 1, 20), detail(9, 2, 30), detail(9, 2, 31), detail(1, 2, 32)]
    found = graph.player_separation(game_details(spark, rows)).collect()
    assert {r.player_id: r.steps for r in found} == {2: 0, 1: 1, 20: 1, 3: 1, 4: 2, 5: 3, 6: 4}
    assert len(found) == 7
    assert graph.player_separation(game_details(spark, [])).count() == 0
    alone = graph.player_separation(game_details(spark, [detail(1, 1, 8), detail(1, 2, 7)])).collect()
    assert [(r.player_id, r.steps) for r in alone] == [(7, 0)]


def test_separation_equals_a_plain_walk(spark, sf001):
    details = read_table(spark, sf001, "game_details")
    found = graph.player_separation(details).collect()
    assert {r.player_id: r.steps for r in found} == distances(details)


def test_plays_on_edges_join_a_player_to_each_of_its_teams(spark):
    rows = [detail(1, 10, 5), detail(1, 10, 5), detail(2, 10, 5), detail(3, 11, 5), detail(3, 11, 6)]
    edges = graph.plays_on_edges(game_details(spark, rows)).collect()
    assert sorted((r.subject_identifier, r.object_identifier, r.edge_type, r.properties) for r in edges) == [
        ("5", "10", "plays_on", '{"num_games":2}'),
        ("5", "11", "plays_on", '{"num_games":1}'),
        ("6", "11", "plays_on", '{"num_games":1}'),
    ]


def test_hits_are_dealt_out_once_after_copies_are_dropped(spark):
    plan = io.StringIO()
    with redirect_stdout(plan):
        sessions.user_sessions(web_events(spark, [hit(1, 1)])).explain()
    assert plan.getvalue().count("Exchange hashpartitioning") == 3  # copies, hours, users
