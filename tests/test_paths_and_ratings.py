"""Funnels, attribution, ratings, circles of team-mates and careers on hand-made rows and against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from factloom.operators import facts, graph, paths, ratings
from factloom.plans import facts as fact_jobs

from rows import detail, game, game_details, games, hit, web_events

WEEK = dt.timedelta(days=7)


def test_funnel_equals_a_plain_search(spark):
    random.seed(2)
    steps = ["/", "/courses", "/signup"]
    rows = [hit(random.randint(1, 6), random.randint(1, 12), hour=random.randint(0, 23), url=random.choice([*steps, "/?x=1", "/other"])) for _ in range(300)]
    seen = {(int(r[2]), r[0].split("?")[0], r[5]) for r in rows}
    reached = {}
    for user, page, start in seen:
        if page == "/":
            ends = {start}
            for k, step in enumerate(steps):
                if k:
                    ends = {t for u, p, t in seen if u == user and p == step and t > min(ends, default=t) and t <= start + WEEK}
                if ends:
                    reached.setdefault((start.date(), k), set()).add(user)
    found = paths.funnel(web_events(spark, rows), "user_id", F.substring_index("url", "?", 1), "event_time", steps, WEEK).collect()
    assert {r.entry_date for r in found} == {day for day, _ in reached}
    for r in found:
        assert [r.step_1, r.step_2, r.step_3] == [len(reached.get((r.entry_date, k), ())) for k in range(3)]


def test_a_funnel_ends_after_exactly_a_week(spark):
    rows = [hit(1, 1, url="/"), hit(1, 8, url="/courses"), hit(2, 1, url="/"), hit(2, 8, minute=1, url="/courses"), hit(3, 1, url="/"), hit(3, 1, url="/courses")]
    result, = paths.funnel(web_events(spark, rows), "user_id", F.substring_index("url", "?", 1), "event_time", ["/", "/courses"], WEEK).collect()
    assert (result.step_1, result.step_2) == (3, 1)


def test_hits_go_to_the_user_last_seen_on_the_device(spark):
    rows = [
        hit(None, 1, hour=1, url="before"), hit(9, 1, hour=2), hit(4, 1, hour=2), hit(None, 1, hour=2, url="same time"), hit(7, 3, hour=1),
        hit(None, 3, hour=0, url="next days"), hit(None, 9, url="later"), hit(None, 9, url="later"), hit(None, 1, device=None, url="no device"), hit(None, 5, device=2, url="other"),
    ]
    found = sorted((r.url, r.attributed_user_id) for r in paths.attribute_hits(web_events(spark, rows), "device_id", "user_id", "event_time").collect())
    assert found == [("before", None), ("later", 7), ("next days", 4), ("other", None), ("same time", 4)]


def solved(results: list[tuple]) -> dict:
    """Ratings of each pool by elimination."""
    found = {}
    for pool in {r[0] for r in results}:
        names = sorted({x for p, *pair in results if p == pool for x in pair})
        left, right = np.eye(len(names)) * 2, np.ones(len(names))
        for p, winner, loser in results:
            if p == pool:
                w, l = names.index(winner), names.index(loser)
                left[w, w] += 1
                left[l, l] += 1
                left[w, l] -= 1
                left[l, w] -= 1
                right[w] += 0.5
                right[l] -= 0.5
        found |= {(pool, name): r for name, r in zip(names, np.linalg.solve(left, right))}
    return found


def test_ratings_equal_elimination(spark):
    random.seed(3)
    results = [(pool, *random.sample(range(12 + pool), 2)) for pool in (1, 2) for _ in range(300)] + [(3, 1, 2), (4, 1, 2), (4, 2, 1)]
    found = {(r.pool, r.entity): r.rating for r in ratings.ratings(spark.createDataFrame(results, "pool int, winner long, loser long"), "pool", "winner", "loser").collect()}
    expected = solved(results)
    assert set(found) == set(expected)
    assert max(abs(found[k] - expected[k]) for k in found) < 1e-9
    assert ratings.ratings(spark.createDataFrame([], "pool int, winner long, loser long"), "pool", "winner", "loser").count() == 0


def test_season_ratings(spark, sf001):
    rows = fact_jobs.team_ratings(spark, sf001).collect()
    decided = {r.game_id: r for r in spark.read.parquet(f"{sf001}/games.parquet").where("home_team_wins is not null").collect()}
    results = [(r.season, *((r.team_id_home, r.team_id_away) if r.home_team_wins else (r.team_id_away, r.team_id_home))) for r in decided.values()]
    expected = solved(results)
    assert {(r.season, r.team_id): r.num_games for r in rows} == {key: sum(p == key[0] and key[1] in pair for p, *pair in results) for key in expected}
    assert all(abs(r.rating - expected[r.season, r.team_id]) < 1e-9 for r in rows)


def test_triangles_equal_a_plain_count(spark):
    random.seed(4)
    rows = [(g, team, p) for g in range(25) for team in (1, 2) for p in random.sample(range(40), random.randint(1, 5))] + [(99, 1, 77)]
    links = {frozenset(pair) for g, team, p in rows for h, other, q in rows if (g, team) == (h, other) and p != q for pair in [(p, q)]}
    found = {r.player_id: r for r in graph.player_triangles(game_details(spark, [detail(*r) for r in rows + rows[:5]])).collect()}
    for player in {r[2] for r in rows}:
        mates = {q for link in links if player in link for q in link - {player}}
        closed = sum(frozenset(pair) in links for pair in itertools.combinations(mates, 2))
        pairs = len(mates) * (len(mates) - 1) / 2
        r = found.pop(player)
        assert (r.num_teammates, r.num_triangles, r.closeness) == (len(mates), closed, closed / pairs if pairs else None)
    assert not found


def test_careers_and_returns_to_a_team(spark):
    played = games(spark, [game(g, day, 1, 2) for g, day in [(1, 1), (2, 2), (3, 3), (4, 3), (5, 9)]])
    rows = game_details(spark, [detail(1, 1, 7), detail(2, 1, 7), detail(3, 2, 7), detail(4, 1, 7), detail(5, 1, 7), detail(5, 1, 7), detail(6, 2, 7)])
    stints = sorted(tuple(r[c] for c in ("stint_number", "team_id", "num_games", "is_latest")) for r in facts.player_team_stints(facts.dedupe_game_details(rows, played)).collect())
    assert stints == [(1, 1, 2, False), (2, 2, 1, False), (3, 1, 2, True)]


def test_faulty_box_scores_are_set_aside(spark, scratch):
    def score(*key, **changes):
        names = ["fgm", "fg3m", "ftm", "pts", "oreb", "dreb", "reb"]
        row = game_details(spark, [detail(*key, minutes=changes.pop("min", "30:00"))]).first().asDict()
        row |= dict(zip(names, [3, 1, 2, 9, 2, 3, 5])) | changes
        return tuple(row.values())

    rows = [score(1, 1, 5), score(1, 1, 5), score(1, 1, 6, pts=10), score(1, 1, 7, min="12"), score(1, 1, 7), score(1, 3, 8), score(2, 1, 9, reb=1), score(1, 2, 4, pts=None, min=None)]
    game_details(spark, rows).write.parquet(f"{scratch}/game_details.parquet")
    games(spark, [game(1, 1, 1, 2), game(1, 1, 1, 2)]).write.parquet(f"{scratch}/games.parquet")
    found = {r.player_id: (r.num_rows, r.reasons) for r in fact_jobs.screen_box_scores(spark, scratch, scratch).collect()}
    assert found == {6: (1, ["bad_points"]), 7: (2, ["bad_minutes", "conflicting_copies"]), 8: (1, ["wrong_team"]), 9: (1, ["bad_rebounds", "unknown_game"])}
    assert sorted(r.player_id for r in spark.read.parquet(f"{scratch}/screened").collect()) == [4, 5, 5]
    assert sorted(r.player_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [6, 7, 7, 8, 9]
