"""Jobs on a few hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from factloom.plans import activity, facts, reduced
from factloom.sources.schemas import GAME_DETAILS

from rows import detail, devices, game_details, hit, teams, web_events

JAN = lambda day: dt.date(2023, 1, day)


@pytest.fixture()
def tables(spark, scratch):
    """A folder with a few made-up hits: user 1 on January 1, 2, 15 and February 3, user 2 on January 15 only."""
    rows = [
        hit(1, 1), hit(1, 1), hit(1, 2, hour=9), hit(1, 2, hour=10), hit(1, 15), hit(1, 15, hour=13), hit(2, 15, host="b.example"),
        hit(1, 3, month=2), hit(None, 4), hit(3, 5, host=None),
    ]
    web_events(spark, rows).write.parquet(f"{scratch}/web_events.parquet")
    return scratch


def test_hits_are_loaded_once(spark, tables):
    for _ in range(2):
        loaded = facts.load_web_events(spark, tables, f"{tables}/out")
        assert loaded.count() == 9
        assert loaded.where("event_date = '2023-01-02'").count() == 2


def test_preview_of_one_more_day(spark, tables):
    row, = reduced.reduce_preview(spark, tables).collect()
    assert (int(row.user_id), row.month_start, row.metric_name) == (1, JAN(1), "site_hits")
    assert row.metric_array == [2, 2] + [0] * 12 + [2]


def test_rolling_over_to_february(spark, tables):
    found = {int(r.user_id): (r.mask_bits, r.bits_set, r.monthly_active, r.weekly_active, r.daily_active) for r in activity.roll_over_user_activity(spark, tables).collect()}
    february_3 = "0" * 25 + "1" + "0" * 6  # 25 days before the 28th
    assert found[1] == (february_3, 1, True, False, False)
    assert found[2] == ("0" * 32, 0, False, False, False)


def test_host_snapshots_day_by_day_over_a_stop(spark, tables):
    activity.hosts_cumulated_daily_step(spark, tables, f"{tables}/out", JAN(1), JAN(2))
    snaps = activity.hosts_cumulated_daily_step(spark, tables, f"{tables}/out", JAN(1), JAN(15))
    found = {(r.host, r.snapshot_date.day): [d.day for d in r.dates_active] for r in snaps.collect()}
    assert len(found) == 16
    assert found["a.example", 1] == [1] and found["a.example", 14] == [2, 1]
    assert found["a.example", 15] == [15, 2, 1] and found["b.example", 15] == [15]


@pytest.mark.parametrize("job, names", [(reduced.hosts_reduced_daily_step, ("host", "user_array")), (reduced.reduce_daily_step, ("user_id", None))])
def test_month_arrays_day_by_day_over_a_stop(spark, tables, job, names):
    job(spark, tables, f"{tables}/out", JAN(1), JAN(2))
    rows = job(spark, tables, f"{tables}/out", JAN(1), JAN(15)).collect()
    key, users = names
    first = next(r for r in rows if r[key] in ("a.example", 1))
    other = next(r for r in rows if r[key] in ("b.example", 2))
    assert first.metric_array == [1 if users else 2, 2] + [0] * 12 + [2]  # host arrays leave copies out
    assert other.metric_array == [0] * 14 + [1]
    assert not users or first[users] == [1, 1] + [0] * 12 + [1]


def test_copies_are_dropped(spark, scratch):
    web_events(spark, [hit(1, 1), hit(1, 1), hit(1, 1, url="/b"), hit(None, 1, device=None), hit(None, 1, device=None)]).write.parquet(f"{scratch}/web_events.parquet")
    devices(spark, [(1, "Chrome"), (1, "Chrome"), (1, "chrome"), (2, None), (2, None)]).write.parquet(f"{scratch}/devices.parquet")
    team = (7, "ABC", "Name", "City", None, 1950, None)
    teams(spark, [team, team, (8, *team[1:])]).write.parquet(f"{scratch}/teams.parquet")
    rows = [detail(1, 1, 5), detail(1, 1, 5), detail(1, 1, 5, pts=3), detail(2, 1, 5)]
    game_details(spark, rows).write.parquet(f"{scratch}/game_details.parquet")
    assert facts.dedupe_web_events(spark, scratch).count() == 3
    assert sorted((int(r.device_id), r.browser_type or "") for r in facts.dedupe_devices(spark, scratch).collect()) == [(1, "Chrome"), (1, "chrome"), (2, "")]
    assert sorted(r.team_id for r in facts.dedupe_teams(spark, scratch).collect()) == [7, 8]
    kept = facts.dedupe_game_detail_rows(spark, scratch)
    assert kept.columns == GAME_DETAILS.fieldNames() and sorted((r.game_id, r.pts) for r in kept.collect()) == [(1, 3), (1, 10), (2, 10)]
    assert [tuple(r) for r in facts.duplicate_game_detail_keys(spark, scratch).collect()] == [(1, 1, 5, 3)]
