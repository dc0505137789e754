"""Cumulative snapshots, streaks, masks and flags on small hand-made hits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from factloom.operators import bitmask, cumulative
from factloom.plans import activity
from factloom.sources.schemas import USERS_CUMULATED
from factloom.sources.tables import read_written

from rows import hit, web_events


def jan(d: int) -> dt.date:
    return dt.date(2023, 1, d)


def four_day_hits(spark):
    # Entity 1: two identical hits on day 1, one on day 2 and one on day 4; entity 2: one on day 3.
    rows = [hit(1, 1), hit(1, 1), hit(1, 2), hit(1, 4), hit(2, 3), hit(None, 2), hit(3, 2, month=2)]
    return web_events(spark, rows)


def snapshot_map(df, key="user_id"):
    return {(int(r[key]), r.snapshot_date.day): [d.day for d in r.dates_active] for r in df.collect()}


def test_cumulate_range_carries_history_forward(spark):
    ev = four_day_hits(spark)
    snaps = cumulative.cumulate_range(activity.user_days(ev, jan(1), jan(4)), "user_id", jan(1), jan(4))
    assert snapshot_map(snaps) == {
        (1, 1): [1], (1, 2): [2, 1], (1, 3): [2, 1], (1, 4): [4, 2, 1],
        (2, 3): [3], (2, 4): [3],
    }


def test_daily_steps_equal_backfill_and_resume(spark, scratch):
    ev = four_day_hits(spark)
    path = f"{scratch}/users"
    first = activity.run_user_steps(spark, ev, path, jan(1), jan(2))
    assert first == [jan(1), jan(2)]
    resumed = activity.run_user_steps(spark, ev, path, jan(1), jan(4))
    assert resumed == [jan(3), jan(4)]
    stepped = snapshot_map(read_written(spark, path, USERS_CUMULATED))
    backfill = cumulative.cumulate_range(activity.user_days(ev, jan(1), jan(4)), "user_id", jan(1), jan(4))
    assert stepped == snapshot_map(backfill)
    # Re-running one day replaces its partition with the same rows.
    activity.user_step(spark, activity.user_days(ev, jan(3), jan(3)), path, jan(3))
    assert snapshot_map(read_written(spark, path, USERS_CUMULATED)) == stepped


def test_restate_folds_in_late_rows(spark, scratch):
    path = f"{scratch}/users"
    on_time = web_events(spark, [hit(1, 1), hit(1, 4), hit(2, 3)])
    activity.build_users_cumulated(spark, on_time, path, jan(1), jan(5))
    late = web_events(spark, [hit(1, 1), hit(1, 4), hit(2, 3), hit(2, 2), hit(3, 4)])
    restated = activity.restate_user_snapshots(spark, late, path, jan(3), jan(5))
    # The late row of user 2 on day 2 lies before the restated range and stays unseen,
    # as in the state of day 2; the late row of user 3 on day 4 is folded in.
    assert snapshot_map(restated) == {
        (1, 3): [1], (1, 4): [4, 1], (1, 5): [4, 1],
        (2, 3): [3], (2, 4): [3], (2, 5): [3],
        (3, 4): [4], (3, 5): [4],
    }
    untouched = read_written(spark, path, USERS_CUMULATED).where(F.col("snapshot_date") < F.lit(jan(3)))
    assert snapshot_map(untouched) == {(1, 1): [1], (1, 2): [1]}


def test_streaks_restart_after_an_idle_day(spark):
    ev = four_day_hits(spark)
    streaks = cumulative.activity_streaks(activity.user_days(ev, jan(1), jan(4)), "user_id")
    assert snapshot_map(streaks) == {(1, 1): [1], (1, 2): [2, 1], (1, 4): [4], (2, 3): [3]}


def test_masks_for_both_anchors(spark):
    ev = four_day_hits(spark)
    snap = cumulative.snapshot_as_of(activity.user_days(ev, jan(1), jan(4)), "user_id", jan(1), jan(4))
    today = {int(r.user_id): r for r in bitmask.activity_mask(snap, "user_id", jan(4)).collect()}
    assert today[1].mask_value == 2952790016 and today[1].mask_bits.startswith("10110000")
    assert today[1].bits_set == 3
    assert today[2].mask_value == 1073741824 and today[2].mask_bits.startswith("01000000")
    yesterday = {int(r.user_id): r for r in bitmask.activity_mask(snap, "user_id", jan(4), anchor="yesterday").collect()}
    assert yesterday[1].mask_value == 5905580032 and yesterday[1].mask_bits.startswith("01100000")
    assert yesterday[1].bits_set == 2
    assert yesterday[2].mask_value == 2147483648 and yesterday[2].mask_bits.startswith("10000000")
    flags = {int(r.user_id): r for r in bitmask.activity_flags(bitmask.activity_mask(snap, "user_id", jan(4))).collect()}
    assert flags[1].daily_active and not flags[2].daily_active
    assert all(f.weekly_active and f.monthly_active for f in flags.values())


def test_mask_sum_equals_or_and_string_is_32_bits(spark):
    # One user active on each of the 31 days: every bit but the last is set.
    ev = web_events(spark, [hit(7, d) for d in range(1, 32)])
    snap = cumulative.snapshot_as_of(activity.user_days(ev), "user_id", jan(1), jan(31))
    row = bitmask.activity_mask(snap, "user_id", jan(31)).first()
    assert row.mask_bits == "1" * 31 + "0"
    assert row.mask_value == int(row.mask_bits, 2)
    assert row.bits_set == 31


def test_flags_sorted_most_active_first(spark):
    ev = web_events(spark, [hit(1, 31), hit(2, 30), hit(2, 31), hit(3, 1)])
    snap = cumulative.snapshot_as_of(activity.user_days(ev), "user_id", jan(1), jan(31))
    rows = bitmask.activity_flags(bitmask.activity_mask(snap, "user_id", jan(31))).collect()
    assert [int(r.user_id) for r in rows][0] == 2
    by_user = {int(r.user_id): r for r in rows}
    assert not by_user[3].weekly_active and by_user[3].monthly_active


def test_host_mask_counts_hits_with_a_user_and_a_host(spark):
    rows = [
        hit(1, 31, host="a.example"), hit(2, 25, host="a.example"), hit(1, 31, host="a.example"),
        hit(3, 1, host="b.example"),
        hit(None, 31, host="c.example"), hit(4, 31, host=None), hit(5, 2, host="d.example", month=2),
    ]
    out = {r.host: r for r in activity.host_activity_flags(web_events(spark, rows)).collect()}
    assert set(out) == {"a.example", "b.example"}
    a, b = out["a.example"], out["b.example"]
    assert a.mask_bits == "1000001" + "0" * 25 and a.bits_set == 2
    assert a.daily_active and a.weekly_active and a.monthly_active
    assert b.mask_bits == "0" * 30 + "10" and b.bits_set == 1
    assert b.monthly_active and not b.weekly_active and not b.daily_active


def test_calendar_and_bit_values(spark):
    ev = web_events(spark, [hit(1, 31), hit(1, 1)])
    snap = cumulative.snapshot_as_of(activity.user_days(ev), "user_id", jan(1), jan(31))
    cal = cumulative.activity_calendar(snap, "user_id", jan(1), jan(31))
    bits = {r.series_date.day: r for r in bitmask.activity_bit_values(cal, jan(31)).collect()}
    assert len(bits) == 31
    assert bits[31].bit_value == 2 ** 31 and bits[31].bit_string == "1" + "0" * 31
    assert bits[1].bit_value == 2 and bits[15].bit_value == 0
    assert all(len(r.bit_string) == 32 for r in bits.values())


def test_explode_undoes_snapshot_and_counts(spark):
    ev = four_day_hits(spark)
    pairs = activity.user_days(ev, jan(1), jan(4))
    snaps = cumulative.cumulate_range(pairs, "user_id", jan(1), jan(4))
    last = snaps.where(F.col("snapshot_date") == F.lit(jan(4)))
    exploded = {(int(r.user_id), r.date_active) for r in cumulative.explode_active_dates(last, "user_id").collect()}
    assert exploded == {(int(r.user_id), r.date_active) for r in pairs.distinct().collect()}
    counts = {int(r.user_id): r.num_snapshots for r in cumulative.snapshot_counts(snaps, "user_id").collect()}
    assert counts == {1: 4, 2: 2}


def test_twenty_digit_ids_keep_their_value(spark):
    big = "10060569187331700000"
    ev = web_events(spark, [hit(big, 5)])
    snaps = cumulative.cumulate_range(activity.user_days(ev), "user_id", jan(1), jan(31))
    assert {r.user_id for r in snaps.collect()} == {Decimal(big)}


def test_event_timeline_keeps_equal_times_of_distinct_rows(spark):
    rows = [hit(1, 2, url="/a"), hit(1, 2, url="/b"), hit(1, 2, url="/a"), hit(1, 1, hour=3), hit(None, 1)]
    ev = web_events(spark, rows).distinct()
    line = cumulative.event_timeline(ev.where(F.col("user_id").isNotNull()), "host", "event_time").first()
    assert [t.day for t in line.event_times] == [1, 2, 2]


def test_minute_counts_keep_equal_times_and_drop_copies(spark):
    rows = [hit(1, 2, url="/a"), hit(1, 2, url="/b"), hit(1, 2, url="/a"), hit(2, 2, minute=1), hit(1, 2, host="b.example")]
    counts = cumulative.minute_counts(web_events(spark, rows).distinct(), "host", "event_time").collect()
    assert sorted((r.host, r.minute.minute, r.num_events) for r in counts) == [("a.example", 0, 2), ("a.example", 1, 1), ("b.example", 0, 1)]


def test_late_losses_count_users_seen_only_after_the_close(spark):
    day = lambda k, hour=12: dt.datetime(2023, 1, k, hour)
    # User 1 is in time once, user 2 only late, on the stroke of midnight; a hit without a user is late as well.
    rows = [(1, day(1), day(1)), (1, day(1), day(3)), (2, day(1), day(2, 0)), (None, day(1), day(2)), (2, day(2), day(2))]
    events = spark.createDataFrame(rows, "user_id long, event_time timestamp_ntz, arrived_at timestamp_ntz")
    count = lambda wait: sorted(tuple(r)[1:] for r in cumulative.late_losses(events, "user_id", "event_time", "arrived_at", wait).collect())
    assert count(dt.timedelta(0)) == [(1, 0, 1, 0), (4, 3, 2, 1)]
    assert count(dt.timedelta(hours=1)) == [(1, 0, 1, 0), (4, 2, 2, 0)]


def test_a_second_backfill_leaves_nothing_of_the_first(spark, scratch):
    path = f"{scratch}/users"
    activity.build_users_cumulated(spark, web_events(spark, [hit(1, 1), hit(2, 3)]), path, jan(1), jan(4))
    activity.build_users_cumulated(spark, web_events(spark, [hit(2, 3)]), path, jan(1), jan(3))
    # Days 1 and 2 have no rows any more; day 4 lies outside the second range and stays.
    rows = snapshot_map(read_written(spark, path, USERS_CUMULATED))
    assert rows == {(2, 3): [3], (1, 4): [1], (2, 4): [3]}


def test_equal_flags_are_sorted_into_several_partitions(spark):
    rows = [(k, 1, 1) for k in range(20_000)]
    mask = spark.createDataFrame(rows, "user_id long, mask_value long, bits_set int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert bitmask.activity_flags(mask).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
