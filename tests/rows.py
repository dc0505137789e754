"""Builders for small hand-made input tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from factloom.sources.schemas import DEVICES, GAME_DETAILS, GAMES, TEAMS, WEB_EVENTS


def ts(day: int, hour: int = 12, month: int = 1, minute: int = 0) -> dt.datetime:
    return dt.datetime(2023, month, day, hour, minute)


def hit(user, day, device=1, host="a.example", month=1, hour=12, minute=0, url="/", referrer=None):
    """One page hit; made-up values for the tests."""
    return (url, referrer, None if user is None else Decimal(user),
            None if device is None else Decimal(device), host, ts(day, hour, month, minute))


def web_events(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENTS)


def devices(spark, rows):
    """rows: (device_id, browser_type)."""
    full = [(Decimal(d), b, None, None, None, None, None, None, None) for d, b in rows]
    return spark.createDataFrame(full, DEVICES)


def game(game_id, day, home, away, home_wins=1, pts_home=100, pts_away=90, season=2022):
    return (game_id, dt.date(2023, 1, day), "Final", home, away, season, home, pts_home, 0.5, 20, 40,
            away, pts_away, 0.4, 18, 38, home_wins)


def games(spark, rows):
    return spark.createDataFrame(rows, GAMES)


def detail(game_id, team_id, player_id, pts=10, name=None, abbr=None, comment=None, minutes="30:00", position=None):
    """One box-score row; made-up values for the tests. Counts are pts + i so a swapped column shows."""
    counts = [pts + i if pts is not None else None for i in range(16)]
    counts[14] = pts
    fg = 0.5 if pts is not None else None
    return (
        game_id, team_id, abbr or f"T{team_id}", f"City {team_id}", player_id, name or f"Player {player_id}",
        position, comment, minutes,
        counts[0], counts[1], fg, counts[2], counts[3], fg, counts[4], counts[5], fg,
        *counts[6:16],
    )


def game_details(spark, rows):
    return spark.createDataFrame(rows, GAME_DETAILS)


def teams(spark, rows):
    return spark.createDataFrame(rows, TEAMS)
