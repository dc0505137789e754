"""Browser maps, upserts, month arrays and their roll-ups on small hand-made hits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from factloom.operators import activity_map, reduced
from factloom.plans import maps as map_jobs
from factloom.plans import reduced as reduced_jobs
from factloom.sources.checks import TableCheckError
from factloom.sources.schemas import ARRAY_METRICS, USER_DEVICES_CUMULATED
from factloom.sources.tables import read_written, upsert

from rows import devices, hit, web_events

BIG = "10060569187331700000"


def jan(d: int) -> dt.date:
    return dt.date(2023, 1, d)


def map_inputs(spark):
    # Device 1 is Chrome (listed twice), 2 is Chrome, 3 is Firefox; device 9 is unknown.
    devs = devices(spark, [(1, "Chrome"), (1, "Chrome"), (2, "Chrome"), (3, "Firefox"), (4, None)])
    ev = web_events(spark, [hit(BIG, 1, device=1), hit(BIG, 1, device=1), hit(BIG, 1, device=2),
                            hit(BIG, 2, device=3), hit(BIG, 3, device=9), hit(5, 4, device=4),
                            hit(None, 2, device=1)])
    return ev, devs


def test_browser_activity_counts_device_days(spark):
    ev, devs = map_inputs(spark)
    out = {(r.user_id, r.browser_type): r for r in activity_map.user_browser_activity(ev, devs).collect()}
    chrome = out[(Decimal(BIG), "Chrome")]
    assert chrome.num_events == 2 and chrome.event_dates == [jan(1)]
    assert out[(Decimal(BIG), "Firefox")].num_events == 1
    assert (Decimal(5), None) in out


def test_device_browser_conflicts_count_inflated_matches(spark):
    devs = devices(spark, [
        (1, "Chrome"), (1, "Firefox"), (1, "Firefox"),
        (2, "Chrome"), (2, None),
        (3, "Safari"), (3, "Safari"),
        (4, "Edge"), (4, "Opera"),
    ])
    ev = web_events(spark, [
        hit(1, 1, device=1), hit(1, 1, device=1), hit(1, 2, device=1), hit(2, 2, device=1),
        hit(None, 3, device=1), hit(3, 1, device=2), hit(3, 1, device=None),
    ])
    out = {int(r.device_id): r for r in activity_map.device_browser_conflicts(ev, devs).collect()}
    assert set(out) == {1, 4}
    one = out[1]
    assert one.browser_types == ["Chrome", "Firefox"] and one.num_listings == 2
    assert (one.num_users, one.num_device_days, one.extra_matches) == (2, 3, 3)
    # The inflation equals what the browser join counts beyond one match per device-day.
    joined = activity_map.user_browser_activity(ev.where(F.col("device_id") == 1), devs)
    assert sum(r.num_events for r in joined.collect()) - one.num_device_days == one.extra_matches
    assert (out[4].num_users, out[4].num_device_days, out[4].extra_matches) == (0, 0, 0)


def test_activity_map_round_trip_and_int_dates(spark):
    ev, devs = map_inputs(spark)
    uba = activity_map.user_browser_activity(ev, devs)
    maps = activity_map.user_activity_map(uba)
    rows = {r.user_id: r.activity for r in maps.collect()}
    assert rows == {Decimal(BIG): {"Chrome": [jan(1)], "Firefox": [jan(2)]}}
    back = {(r.user_id, r.browser_type, tuple(r.date_list)) for r in activity_map.explode_activity_map(maps).collect()}
    expected = {(r.user_id, r.browser_type, tuple(r.event_dates)) for r in uba.where("browser_type IS NOT NULL").collect()}
    assert back == expected
    ints = activity_map.datelist_int(maps).first().activity
    assert ints == {"Chrome": [20230101], "Firefox": [20230102]}


def test_map_upsert_replaces_whole_maps(spark, scratch):
    _, devs = map_inputs(spark)
    path = f"{scratch}/maps"
    old = web_events(spark, [hit(1, 1, device=1), hit(2, 1, device=3)])
    new = web_events(spark, [hit(1, 20, month=2, device=3)])
    map_jobs.write_user_maps(spark, map_jobs.build_user_devices(old, devs), path)
    after = {int(r.user_id): r.activity for r in map_jobs.write_user_maps(spark, map_jobs.build_user_devices(new, devs), path).collect()}
    assert after == {1: {"Firefox": [dt.date(2023, 2, 20)]}, 2: {"Firefox": [jan(1)]}}
    # Writing the same batch again leaves the same table.
    again = {int(r.user_id): r.activity for r in map_jobs.write_user_maps(spark, map_jobs.build_user_devices(new, devs), path).collect()}
    assert again == after


def test_upsert_rejects_a_repeated_key(spark, scratch):
    batch = spark.createDataFrame(
        [(Decimal(1), {"Chrome": [jan(1)]}), (Decimal(1), {"Edge": [jan(2)]})], USER_DEVICES_CUMULATED
    ).withColumn("b", F.lit(0))
    with pytest.raises(TableCheckError):
        upsert(spark, batch, f"{scratch}/t", ["user_id", "b"], ["b"], batch.schema)


def test_merge_maps_is_idempotent(spark):
    a = spark.createDataFrame([(Decimal(1), {"Chrome": [jan(2)]})], USER_DEVICES_CUMULATED)
    b = spark.createDataFrame([(Decimal(1), {"Chrome": [jan(1), jan(2)], "Edge": [jan(3)]})], USER_DEVICES_CUMULATED)
    once = activity_map.merge_activity_maps(a, b)
    twice = activity_map.merge_activity_maps(once, b)
    assert once.first().activity == twice.first().activity == {"Chrome": [jan(1), jan(2)], "Edge": [jan(3)]}


def month_hits(spark):
    rows = [hit(1, 1), hit(1, 1), hit(1, 2), hit(1, 4), hit(2, 3), hit(2, 28, month=2), hit(None, 1)]
    return web_events(spark, rows)


def arrays(df):
    return {(int(r.user_id), r.month_start.month): [int(v) for v in r.metric_array] for r in df.collect()}


def test_reduce_range_places_values_by_day(spark):
    out = arrays(reduced_jobs.build_user_arrays(month_hits(spark), jan(1), jan(4)))
    assert out == {(1, 1): [2, 1, 0, 1], (2, 1): [0, 0, 1, 0]}
    span = arrays(reduced_jobs.build_user_arrays(month_hits(spark), jan(1), dt.date(2023, 3, 31)))
    assert len(span[(1, 1)]) == 31 and len(span[(2, 2)]) == 28 and span[(2, 2)][27] == 1
    assert (1, 2) not in span


def test_reduce_steps_equal_backfill_across_month_end(spark, scratch):
    ev = month_hits(spark)
    path = f"{scratch}/arrays"
    days = [jan(30), jan(31), dt.date(2023, 2, 1)]
    ev = ev.unionByName(web_events(spark, [hit(3, 31), hit(3, 1, month=2)]))
    hits = reduced.user_daily_hits(ev)
    for d in [jan(d) for d in range(1, 30)]:
        reduced_jobs.user_array_step(spark, hits, path, d)
    for d in days:
        reduced_jobs.user_array_step(spark, hits, path, d)
    # A repeated day changes nothing and lengthens nothing.
    reduced_jobs.user_array_step(spark, hits, path, jan(31))
    stepped = arrays(read_written(spark, path, ARRAY_METRICS))
    backfill = arrays(reduced_jobs.build_user_arrays(ev, jan(1), dt.date(2023, 2, 1)))
    assert stepped == backfill


def test_sums_and_daily_expansion(spark):
    arr = reduced_jobs.build_user_arrays(month_hits(spark), jan(1), jan(4))
    summed = reduced.sum_metric_arrays(arr).first()
    assert summed.total_metric == [2.0, 1.0, 1.0]
    daily = {r.daily_date.day: r.total_daily_hits for r in reduced.expand_to_daily(reduced.sum_metric_arrays(arr)).collect()}
    assert daily == {1: 2.0, 2: 1.0, 3: 1.0}
    short = spark.createDataFrame([(Decimal(1), jan(1), "site_hits", [1.0])], ARRAY_METRICS)
    assert reduced.sum_metric_arrays(short).first().total_metric == [1.0, None, None]


def test_host_arrays_dedupe_and_align(spark):
    rows = [hit(1, 1), hit(1, 1), hit(2, 1, host="b.example"), hit(2, 2), hit(3, 2), hit(None, 3), hit(4, 3, device=None)]
    daily = reduced.host_daily_metrics(web_events(spark, rows))
    arr = reduced.reduce_range(daily, "host", "event_date", reduced_jobs.HOST_ARRAYS, jan(1), jan(4))
    got = {r.host: ([int(v) for v in r.user_array], [int(v) for v in r.metric_array]) for r in arr.collect()}
    assert got == {"a.example": ([1, 2, 0, 0], [1, 2, 0, 0]), "b.example": ([1, 0, 0, 0], [1, 0, 0, 0])}
    lengths = reduced.array_length_pairs(arr, "host", ["user_array", "metric_array"]).collect()
    assert all(r.user_array_length == r.metric_array_length == 4 for r in lengths)


def test_length_histogram(spark):
    arr = reduced_jobs.build_user_arrays(month_hits(spark), jan(1), dt.date(2023, 2, 28))
    hist = {(r.month_start.month, r.array_length): r.num_rows for r in reduced.array_length_histogram(arr).collect()}
    assert hist == {(1, 31): 2, (2, 28): 1}
