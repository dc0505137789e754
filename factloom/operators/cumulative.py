"""Cumulative activity snapshots.

A snapshot row holds, for one entity and one day, every date the entity was
active on so far, newest first. Two ways to build the table:

* ``cumulate_range`` is a set-based backfill: each entity's distinct active days
  are gathered once (a partial ``collect_set`` per map task, so a hot entity
  ships at most one small set per task), then ``sequence`` fans them out to one
  row per snapshot day. One shuffle from raw rows, no per-day loop.
* ``cumulate_step`` advances yesterday's snapshot by one day with a full outer
  join, for daily incremental runs.

``restate_snapshots`` rebuilds the days from a given date on from the snapshot
of the day before, which is how late rows are folded in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import DateLike, as_date, date_lit, event_day, ts_in_days


def activity_days(events: DataFrame, key: str, ts: str, start: DateLike, end: DateLike) -> DataFrame:
    """``(key, date_active)`` for every row with a non-null key on a day in range; not deduplicated."""
    return events.where(F.col(key).isNotNull() & ts_in_days(ts, start, end)).select(
        key, event_day(ts).alias("date_active")
    )


def daily_activity(events: DataFrame, key: str, ts: str, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct ``(key, date_active)`` pairs in range."""
    return activity_days(events, key, ts, start, end).distinct()


def active_date_sets(activity: DataFrame, key: str) -> DataFrame:
    """Per entity, its distinct active dates ascending, and the first of them."""
    return activity.groupBy(key).agg(F.array_sort(F.collect_set("date_active")).alias("_dates")).select(
        key, "_dates", F.col("_dates")[0].alias("_first")
    )


def snapshots_from_sets(sets: DataFrame, key: str, from_day: DateLike, end: DateLike) -> DataFrame:
    """Fan entity date sets out to one snapshot row per day in ``[max(first, from_day), end]``."""
    from_day, end = as_date(from_day), as_date(end)
    start = F.greatest(F.col("_first"), date_lit(from_day))
    days = sets.where(F.col("_first") <= date_lit(end)).select(
        key, "_dates", F.explode(F.sequence(start, date_lit(end))).alias("snapshot_date")
    )
    upto = F.filter("_dates", lambda d: d <= F.col("snapshot_date"))
    return days.select(key, F.reverse(upto).alias("dates_active"), "snapshot_date")


def range_date_sets(activity: DataFrame, key: str, start: DateLike, end: DateLike) -> DataFrame:
    """``active_date_sets`` of the activity dated ``start`` to ``end``."""
    in_range = activity.where(F.col("date_active").between(date_lit(start), date_lit(end)))
    return active_date_sets(in_range, key)


def cumulate_range(activity: DataFrame, key: str, start: DateLike, end: DateLike) -> DataFrame:
    """One snapshot per entity and day from its first active day in range to ``end``.

    ``activity`` holds ``(key, date_active)`` rows, duplicates allowed.
    Columns: ``key``, ``dates_active`` (newest first), ``snapshot_date``.
    """
    return snapshots_from_sets(range_date_sets(activity, key, start, end), key, start, end)


def snapshot_as_of(activity: DataFrame, key: str, start: DateLike, as_of: DateLike) -> DataFrame:
    """Only the snapshot dated ``as_of``: each entity's active dates in range, newest first.

    Equals ``cumulate_range(...).where(snapshot_date == as_of)`` without fanning
    out the earlier days.
    """
    in_range = activity.where(F.col("date_active").between(date_lit(start), date_lit(as_of)))
    return active_date_sets(in_range, key).select(
        key, F.reverse("_dates").alias("dates_active"), date_lit(as_of).alias("snapshot_date")
    )


def cumulate_step(previous: DataFrame, today: DataFrame, key: str, day: DateLike) -> DataFrame:
    """Advance yesterday's snapshot by one day.

    ``previous`` holds the snapshot dated ``day - 1``; ``today`` the entities
    active on ``day`` (duplicates allowed). A new entity gets ``[day]``, an idle
    one keeps its list, an active one gets ``day`` prepended; every row is
    stamped ``day``.
    """
    d = date_lit(day)
    t = today.select(key).distinct().withColumn("_active", F.lit(True))
    y = previous.select(key, F.col("dates_active").alias("_prev"))
    merged = y.join(t, key, "full")
    dates = (
        F.when(F.col("_prev").isNull(), F.array(d))
        .when(F.col("_active").isNull(), F.col("_prev"))
        .otherwise(F.array_prepend(F.col("_prev"), d))
    )
    return merged.select(key, dates.alias("dates_active"), d.alias("snapshot_date"))


def restate_snapshots(
    state: DataFrame, activity: DataFrame, key: str, from_day: DateLike, end: DateLike
) -> DataFrame:
    """Snapshots for ``from_day`` to ``end``, rebuilt from the snapshot of the day before.

    ``state`` is the snapshot dated ``from_day - 1`` (``key``, ``dates_active``);
    ``activity`` holds ``(key, date_active)`` rows including late arrivals. Only
    activity from ``from_day`` on is read, so the work is bounded by the
    restated days, not by all history.
    """
    f, e = as_date(from_day), as_date(end)
    recent = activity.where(F.col("date_active").between(date_lit(f), date_lit(e)))
    new_sets = recent.groupBy(key).agg(F.collect_set("date_active").alias("_new"))
    old = state.select(key, F.col("dates_active").alias("_old"))
    empty = F.array().cast("array<date>")
    merged = old.join(new_sets, key, "full").select(
        key,
        F.array_sort(F.array_union(F.coalesce("_old", empty), F.coalesce("_new", empty))).alias("_dates"),
    )
    sets = merged.select(key, "_dates", F.col("_dates")[0].alias("_first"))
    return snapshots_from_sets(sets, key, f, e)


def activity_streaks(activity: DataFrame, key: str) -> DataFrame:
    """Per entity and active day, the unbroken run of active days ending there, newest first.

    Each entity's sorted day set is built once (one shuffle, partial sets per
    task). Days of one run share ``day - position`` (the island id); the run's
    first day is the island minimum, a window that reuses the entity
    partitioning, and the run's dates are generated, not collected.
    """
    days = active_date_sets(activity, key).select(key, F.posexplode("_dates").alias("_pos", "date_active"))
    with_island = days.withColumn("_island", F.date_sub(F.col("date_active"), F.col("_pos")))
    run_start = F.min("date_active").over(Window.partitionBy(key, "_island"))
    return with_island.select(
        key,
        F.col("date_active").alias("snapshot_date"),
        F.sequence(F.col("date_active"), run_start, F.expr("INTERVAL -1 DAY")).alias("dates_active"),
    )


def activity_calendar(snapshot: DataFrame, key: str, start: DateLike, end: DateLike) -> DataFrame:
    """One row per entity of ``snapshot`` and calendar day, with a was-active flag."""
    series = F.explode(F.sequence(date_lit(start), date_lit(end))).alias("series_date")
    return snapshot.select(key, "dates_active", series).select(
        key,
        "series_date",
        F.coalesce(F.array_contains("dates_active", F.col("series_date")), F.lit(False)).alias("is_active"),
    )


def explode_active_dates(snapshot: DataFrame, key: str) -> DataFrame:
    """A snapshot's date lists back to one row per entity and active date."""
    return snapshot.select(key, F.explode("dates_active").alias("date_active"))


def snapshot_counts(snapshots: DataFrame, key: str) -> DataFrame:
    """Snapshot rows per entity, to spot gaps or fan-out."""
    return snapshots.groupBy(key).agg(F.count(F.lit(1)).alias("num_snapshots"))


def event_timeline(events: DataFrame, key: str, ts: str) -> DataFrame:
    """Per entity, all its event times ascending, repeats of equal times kept.

    Times are first gathered per entity and day (a bounded slice even for a hot
    entity), sorted there, and the day slices are concatenated in day order, so
    the final per-entity step only concatenates pre-sorted arrays. The output row
    is as large as the entity's events: keep the range short for hot entities.
    """
    per_day = events.groupBy(key, event_day(ts).alias("_day")).agg(F.array_sort(F.collect_list(ts)).alias("_times"))
    slices = per_day.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_day", "_times"))).alias("_slices"))
    return slices.select(key, F.flatten(F.transform("_slices", lambda s: s["_times"])).alias("event_times"))


def minute_counts(events: DataFrame, key: str, ts: str) -> DataFrame:
    """Per entity and minute with events, how many there were: a timeline whose rows stay small for hot entities."""
    return events.groupBy(key, F.date_trunc("minute", ts).cast("timestamp_ntz").alias("minute")).agg(F.count(F.lit(1)).alias("num_events"))


def received_in_time(ts: str, received: str, wait: dt.timedelta = dt.timedelta(0)) -> Column:
    """Whether an event was received before its day closed, which is ``wait`` after the day's end."""
    return F.col(received) < F.date_add(event_day(ts), 1).cast("timestamp_ntz") + F.lit(wait)


def late_losses(events: DataFrame, key: str, ts: str, received: str, wait: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Per day, what a load at the day's close misses.

    Returns event_date, num_events, late_events (received after the close),
    active (entities with an event) and missed (those whose events were all
    late). Events without an entity count as events only.
    """
    late = F.sum((~received_in_time(ts, received, wait)).cast("long"))
    per_day = events.groupBy(event_day(ts).alias("event_date"), key).agg(F.count(F.lit(1)).alias("_events"), late.alias("_late"))
    known = F.col(key).isNotNull()
    return per_day.groupBy("event_date").agg(
        F.sum("_events").alias("num_events"),
        F.sum("_late").alias("late_events"),
        F.count_if(known).alias("active"),
        F.count_if(known & (F.col("_late") == F.col("_events"))).alias("missed"),
    )
