"""Cumulative activity jobs over page hits: who was active when, snapshots, masks.

Each job takes the Spark session and the folder holding the raw tables. Jobs
that write a table put it in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) unless ``table_root`` is given,
and return the table as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, day_range, ts_in_days
from ..operators import bitmask, cumulative
from ..sources.checks import assert_key
from ..sources.schemas import HOSTS_CUMULATED, USERS_CUMULATED
from ..sources.state import StateTable
from ..sources.tables import materialize, new_table_root, read_partition, read_written, replace_days, replace_partitions, table_exists, upsert
from .common import JAN_END, JAN_START, SPAN_END, SPAN_START, run_daily, stage_by_day, table, web_events

SNAPSHOT_KEY = ["user_id", "snapshot_date"]
HOST_SNAPSHOT_KEY = ["host", "snapshot_date"]


def user_days(events: DataFrame, start: dt.date = JAN_START, end: dt.date = JAN_END) -> DataFrame:
    """(user_id, date_active) rows of non-null users in range, not deduplicated."""
    return cumulative.activity_days(events, "user_id", "event_time", start, end)


def host_days(events: DataFrame, start: dt.date = JAN_START, end: dt.date = JAN_END) -> DataFrame:
    """(host, date_active) rows of hits with a non-null user and host."""
    return cumulative.activity_days(events.where(F.col("user_id").isNotNull()), "host", "event_time", start, end)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, day) pairs with activity in January 2023."""
    return cumulative.daily_activity(web_events(spark, data_dir), "user_id", "event_time", JAN_START, JAN_END)


DAILY_ACTIVE_USERS_SQL = """
SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date_active
FROM web_events
WHERE user_id IS NOT NULL
  AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
"""


def build_users_cumulated(
    spark: SparkSession, events: DataFrame, path: str, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Backfill user snapshots for ``[start, end]`` into ``path``, partitioned by day.

    The key is checked before writing; only the range's partitions are replaced.
    """
    # One date set for each user gives one snapshot for each user and day, so the sets' key is what to check.
    sets = materialize(spark, cumulative.range_date_sets(user_days(events, start, end), "user_id", start, end))
    assert_key(sets, ["user_id"], "users_cumulated")
    snaps = cumulative.snapshots_from_sets(sets, "user_id", start, end).select(*USERS_CUMULATED.fieldNames())
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    replace_days(snaps, path, "snapshot_date", days)
    return read_written(spark, path, USERS_CUMULATED)


def users_cumulated(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Daily cumulative user snapshots for a range of days (January 2023 by default), newest date first."""
    root = table_root or new_table_root(spark, "users_cumulated")
    return build_users_cumulated(spark, web_events(spark, data_dir), f"{root}/users_cumulated", start, end)


_PAIRS_JAN = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
),
days AS (
  SELECT CAST(x AS DATE) AS snapshot_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY) t(x)
),
snaps AS (
  SELECT p.user_id, s.snapshot_date, list(p.d ORDER BY p.d DESC) AS dates_active
  FROM pairs p JOIN days s ON p.d <= s.snapshot_date
  GROUP BY p.user_id, s.snapshot_date
)
"""

USERS_CUMULATED_SQL = _PAIRS_JAN + "SELECT user_id, dates_active, snapshot_date FROM snaps"


def users_cumulated_daily_step(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Build user snapshots one day at a time from the previous day's snapshot, for January 2023 by default."""
    root = table_root or new_table_root(spark, "users_cumulated_daily")
    run_user_steps(spark, web_events(spark, data_dir), f"{root}/users_cumulated", start, end)
    return read_written(spark, f"{root}/users_cumulated", USERS_CUMULATED)


def user_step(spark: SparkSession, active: DataFrame, path: str, day: dt.date) -> None:
    """One daily step: snapshot of ``day - 1`` plus the users active on ``day``; replaces partition ``day``.

    ``active`` holds (user_id, date_active) rows; only those dated ``day`` are
    used, and only they are shuffled.
    """
    state = StateTable(spark, path, USERS_CUMULATED, "user_id", ["snapshot_date"])
    today = active.where(F.col("date_active") == F.lit(day)).select("user_id")
    snap = cumulative.cumulate_step(state.read(snapshot_date=day - dt.timedelta(days=1)), today, "user_id", day)
    state.replace(snap, snapshot_date=day)


def run_user_steps(spark: SparkSession, events: DataFrame, path: str, start: dt.date, end: dt.date) -> list[dt.date]:
    """Run the user step for each day of ``[start, end]``, resuming after the last completed day.

    The remaining days' distinct (user, day) pairs are staged once, so the raw
    hits are scanned once per run rather than once per day.
    """

    def make_step(todo: list[dt.date]):
        active = cumulative.daily_activity(events, "user_id", "event_time", todo[0], todo[-1])
        staged = stage_by_day(spark, active, "date_active", "users_cumulated_input")
        return lambda d: user_step(spark, staged, path, d)

    return run_daily(spark, day_range(start, end), make_step, f"{path}_progress")


def restate_users_cumulated(
    spark: SparkSession, data_dir: str, from_day: dt.date = dt.date(2023, 1, 20), table_root: str | None = None
) -> DataFrame:
    """Rebuild user snapshots from ``from_day`` through January 31 from the snapshot of the day before.

    The January table is built first; the restatement then reads its
    ``from_day - 1`` partition as state and replaces only the partitions from
    ``from_day`` on. Returns the restated snapshots.
    """
    root = table_root or new_table_root(spark, "restate_users")
    path = f"{root}/users_cumulated"
    events = web_events(spark, data_dir)
    build_users_cumulated(spark, events, path)
    return restate_user_snapshots(spark, events, path, from_day, JAN_END)


def restate_user_snapshots(
    spark: SparkSession, events: DataFrame, path: str, from_day: dt.date, end: dt.date
) -> DataFrame:
    """Recompute the snapshots of ``[from_day, end]`` in ``path`` and replace those partitions."""
    f = as_date(from_day)
    state = read_written(spark, path, USERS_CUMULATED).where(F.col("snapshot_date") == F.lit(f - dt.timedelta(days=1)))
    restated = cumulative.restate_snapshots(state, user_days(events, f, end), "user_id", f, end)
    restated = restated.select(*USERS_CUMULATED.fieldNames())
    replace_partitions(restated, path, ["snapshot_date"])
    return read_written(spark, path, USERS_CUMULATED).where(F.col("snapshot_date") >= F.lit(f))


RESTATE_USERS_CUMULATED_SQL = USERS_CUMULATED_SQL + " WHERE snapshot_date >= DATE '2023-01-20'"


def build_hosts_cumulated(
    spark: SparkSession, events: DataFrame, path: str, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    snaps = cumulative.cumulate_range(host_days(events, start, end), "host", start, end).select(*HOSTS_CUMULATED.fieldNames())
    upsert(spark, snaps, path, HOST_SNAPSHOT_KEY, ["snapshot_date"], HOSTS_CUMULATED)
    return read_written(spark, path, HOSTS_CUMULATED)


def hosts_cumulated(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Daily cumulative host snapshots for a range of days, January 2023 by default (hits with a user and a host)."""
    root = table_root or new_table_root(spark, "hosts_cumulated")
    return build_hosts_cumulated(spark, web_events(spark, data_dir), f"{root}/hosts_cumulated", start, end)


_HOST_PAIRS_JAN = """
WITH pairs AS (
  SELECT DISTINCT host, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL AND host IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
)
"""

HOSTS_CUMULATED_SQL = _HOST_PAIRS_JAN + """,
days AS (
  SELECT CAST(x AS DATE) AS snapshot_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY) t(x)
)
SELECT p.host, s.snapshot_date, list(p.d ORDER BY p.d DESC) AS dates_active
FROM pairs p JOIN days s ON p.d <= s.snapshot_date
GROUP BY p.host, s.snapshot_date
"""


def host_step(spark: SparkSession, active: DataFrame, path: str, day: dt.date) -> None:
    """One daily host step: it holds every host of its day, so it replaces partition ``day``.

    ``active`` holds (host, date_active) rows; only those dated ``day`` are used.
    """
    state = StateTable(spark, path, HOSTS_CUMULATED, "host", ["snapshot_date"])
    today = active.where(F.col("date_active") == F.lit(day)).select("host")
    snap = cumulative.cumulate_step(state.read(snapshot_date=day - dt.timedelta(days=1)), today, "host", day)
    state.replace(snap, snapshot_date=day)


def hosts_cumulated_daily_step(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Build host snapshots one day at a time, replacing each day, for January 2023 by default."""
    root = table_root or new_table_root(spark, "hosts_cumulated_daily")
    path = f"{root}/hosts_cumulated"
    events = web_events(spark, data_dir)

    def make_step(todo: list[dt.date]):
        active = host_days(events, todo[0], todo[-1]).distinct()
        staged = stage_by_day(spark, active, "date_active", "hosts_cumulated_input")
        return lambda d: host_step(spark, staged, path, d)

    run_daily(spark, day_range(start, end), make_step, f"{path}_progress")
    return read_written(spark, path, HOSTS_CUMULATED)


def host_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and active January day, the current run of consecutive active days, newest first."""
    streaks = cumulative.activity_streaks(host_days(web_events(spark, data_dir)), "host")
    return streaks.select("host", "snapshot_date", "dates_active")


HOST_ACTIVITY_STREAKS_SQL = _HOST_PAIRS_JAN + """,
islands AS (
  SELECT host, d, d - CAST(row_number() OVER (PARTITION BY host ORDER BY d) AS INTEGER) AS grp FROM pairs
)
SELECT a.host, a.d AS snapshot_date, list(b.d ORDER BY b.d DESC) AS dates_active
FROM islands a JOIN islands b ON a.host = b.host AND a.grp = b.grp AND b.d <= a.d
GROUP BY a.host, a.d
"""


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows per user over January, to spot gaps or fan-out in how snapshots are built."""
    snaps = cumulative.cumulate_range(user_days(web_events(spark, data_dir)), "user_id", JAN_START, JAN_END)
    return cumulative.snapshot_counts(snaps, "user_id")


SNAPSHOT_COUNTS_SQL = _PAIRS_JAN + "SELECT user_id, count(*) AS num_snapshots FROM snaps GROUP BY user_id"


def explode_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023-01-31 user snapshot's date lists as one row per user and active date."""
    return cumulative.explode_active_dates(january_snapshot(web_events(spark, data_dir)), "user_id")


EXPLODE_ACTIVE_DATES_SQL = DAILY_ACTIVE_USERS_SQL


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, its distinct January hits' times ascending (hits with a user and a host)."""
    ev = web_events(spark, data_dir)
    jan = ev.where(
        F.col("user_id").isNotNull() & F.col("host").isNotNull() & ts_in_days("event_time", JAN_START, JAN_END)
    ).distinct()
    return cumulative.event_timeline(jan, "host", "event_time")


EVENT_TIMELINE_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM web_events
  WHERE user_id IS NOT NULL AND host IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
)
SELECT host, list(event_time ORDER BY event_time) AS event_times FROM rows GROUP BY host
"""


def host_minute_hits(spark: SparkSession, data_dir: str, start: dt.date = JAN_START, end: dt.date = JAN_END) -> DataFrame:
    """Per host and minute, its distinct hits (those with a user): the timeline to use for very busy hosts."""
    hits = web_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("host").isNotNull() & ts_in_days("event_time", start, end)
    )
    return cumulative.minute_counts(hits.distinct(), "host", "event_time")


HOST_MINUTE_HITS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM web_events
  WHERE user_id IS NOT NULL AND host IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
)
SELECT host, date_trunc('minute', event_time) AS minute, count(*) AS num_events FROM rows GROUP BY ALL
"""


def late_hit_losses(spark: SparkSession, data_dir: str, wait: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Per day, the hits received after the daily load and the users it misses for that reason.

    The load runs ``wait`` after midnight. Exact copies count once. Shows how
    long to wait, and which days to restate.
    """
    hits = table(spark, data_dir, "web_event_arrivals").where(ts_in_days("event_time", SPAN_START, SPAN_END))
    return cumulative.late_losses(hits.distinct(), "user_id", "event_time", "arrived_at", wait)


LATE_HIT_LOSSES_SQL = """
WITH hits AS (
  SELECT DISTINCT user_id, event_time, arrived_at, CAST(event_time AS DATE) AS event_date
  FROM web_event_arrivals
  WHERE event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-04-01'
),
in_time AS (
  SELECT DISTINCT event_date, user_id FROM hits
  WHERE user_id IS NOT NULL AND CAST(arrived_at AS DATE) <= event_date
),
seen AS (SELECT event_date, count(*) AS n FROM in_time GROUP BY event_date)
SELECT h.event_date, count(*) AS num_events,
       count(*) FILTER (CAST(h.arrived_at AS DATE) > h.event_date) AS late_events,
       count(DISTINCT h.user_id) AS active,
       count(DISTINCT h.user_id) - coalesce(any_value(s.n), 0) AS missed
FROM hits h LEFT JOIN seen s ON s.event_date = h.event_date
GROUP BY h.event_date
"""


# Masks as of the last day of January.

def january_snapshot(events: DataFrame) -> DataFrame:
    """The user snapshot dated 2023-01-31, computed without the earlier days."""
    return cumulative.snapshot_as_of(user_days(events), "user_id", JAN_START, JAN_END)


def activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user of the 2023-01-31 snapshot and January day, whether the user was active."""
    snap = january_snapshot(web_events(spark, data_dir))
    return cumulative.activity_calendar(snap, "user_id", JAN_START, JAN_END)


_CALENDAR = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
),
days AS (
  SELECT CAST(x AS DATE) AS series_date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY) t(x)
),
cal AS (
  SELECT u.user_id, s.series_date,
         EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = u.user_id AND p.d = s.series_date) AS is_active
  FROM (SELECT DISTINCT user_id FROM pairs) u CROSS JOIN days s
)
"""

ACTIVITY_CALENDAR_SQL = _CALENDAR + "SELECT user_id, series_date, is_active FROM cal"


def activity_bit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each January day's weight in the 2023-01-31 activity mask, as integer and bit string."""
    cal = activity_calendar(spark, data_dir)
    return bitmask.activity_bit_values(cal, JAN_END).select("user_id", "series_date", "bit_value", "bit_string")


ACTIVITY_BIT_VALUES_SQL = _CALENDAR + """
SELECT user_id, series_date,
       CASE WHEN is_active THEN CAST(pow(2, 31 - (DATE '2023-01-31' - series_date)) AS BIGINT) ELSE 0 END AS bit_value,
       lpad(bin(CASE WHEN is_active THEN CAST(pow(2, 31 - (DATE '2023-01-31' - series_date)) AS BIGINT) ELSE 0 END), 32, '0') AS bit_string
FROM cal
"""


def _mask(spark: SparkSession, data_dir: str, anchor: str) -> DataFrame:
    snap = january_snapshot(web_events(spark, data_dir))
    return bitmask.activity_mask(snap, "user_id", JAN_END, days=31, anchor=anchor)


def activity_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the 32-bit mask of the 31 days up to 2023-01-31 (leftmost bit the as-of day)."""
    return _mask(spark, data_dir, "today")


ACTIVITY_MASK_SQL = _CALENDAR + """,
w AS (
  SELECT user_id, CASE WHEN is_active THEN CAST(pow(2, 31 - (DATE '2023-01-31' - series_date)) AS BIGINT) ELSE 0 END AS v
  FROM cal
)
SELECT user_id, CAST(sum(v) AS BIGINT) AS mask_value, lpad(bin(bit_or(v)), 32, '0') AS mask_bits,
       CAST(bit_count(bit_or(v)) AS INTEGER) AS bits_set
FROM w GROUP BY user_id
"""


def activity_mask_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mask with weights shifted one place: the as-of day falls outside the 32 bits."""
    return _mask(spark, data_dir, "yesterday")


ACTIVITY_MASK_YESTERDAY_SQL = _CALENDAR + """,
w AS (
  SELECT user_id, CASE WHEN is_active THEN CAST(pow(2, 32 - (DATE '2023-01-31' - series_date)) AS BIGINT) ELSE 0 END AS v
  FROM cal
)
SELECT user_id, CAST(sum(v) AS BIGINT) AS mask_value,
       lpad(bin(bit_or(v) & 4294967295), 32, '0') AS mask_bits,
       CAST(bit_count(bit_or(v) & 4294967295) AS INTEGER) AS bits_set
FROM w GROUP BY user_id
"""


def active_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw hits: users active on 2023-01-31, in its last seven days and in January; most active first."""
    mask = _mask(spark, data_dir, "today")
    return bitmask.activity_flags(mask).select(
        "user_id", "mask_bits", "bits_set", "monthly_active", "weekly_active", "daily_active"
    )


ACTIVE_USER_FLAGS_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
),
m AS (
  SELECT user_id, bit_or(CAST(pow(2, 31 - (DATE '2023-01-31' - d)) AS BIGINT)) AS bits, count(*) AS n,
         max(d) AS last_day
  FROM pairs GROUP BY user_id
)
SELECT user_id, lpad(bin(bits), 32, '0') AS mask_bits, CAST(n AS INTEGER) AS bits_set,
       n > 0 AS monthly_active, last_day >= DATE '2023-01-25' AS weekly_active,
       last_day = DATE '2023-01-31' AS daily_active
FROM m
"""


def host_activity_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the 32-bit mask of the 31 days up to 2023-01-31 and its daily,
    weekly and monthly flags; most active first.

    The user mask job applied to host snapshots: the 2023-01-31 host snapshot
    (hits with a user and a host) folded into bits, leftmost the as-of day.
    """
    return host_activity_flags(web_events(spark, data_dir))


def host_activity_flags(events: DataFrame) -> DataFrame:
    snap = cumulative.snapshot_as_of(host_days(events), "host", JAN_START, JAN_END)
    mask = bitmask.activity_mask(snap, "host", JAN_END, days=31, anchor="today")
    return bitmask.activity_flags(mask).select(
        "host", "mask_bits", "bits_set", "monthly_active", "weekly_active", "daily_active"
    )


HOST_ACTIVITY_MASK_SQL = """
WITH pairs AS (
  SELECT DISTINCT host, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL AND host IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
),
m AS (
  SELECT host, bit_or(CAST(pow(2, 31 - (DATE '2023-01-31' - d)) AS BIGINT)) AS bits, count(*) AS n,
         max(d) AS last_day
  FROM pairs GROUP BY host
)
SELECT host, lpad(bin(bits), 32, '0') AS mask_bits, CAST(n AS INTEGER) AS bits_set,
       n > 0 AS monthly_active, last_day >= DATE '2023-01-25' AS weekly_active,
       last_day = DATE '2023-01-31' AS daily_active
FROM m
"""


def roll_over_user_activity(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    start: dt.date = dt.date(2023, 2, 1),
    end: dt.date = dt.date(2023, 2, 28),
) -> DataFrame:
    """Carry the stored user snapshots on from ``start`` to ``end``, then report who was active
    on that day, in its last week and in its last 31 days; most active first.

    The snapshot of the day before ``start`` is the state; if ``table_root``
    has none, the days before are built first. Earlier snapshots stay as they are.
    """
    events = web_events(spark, data_dir)
    path = f"{table_root or new_table_root(spark, 'rolled_over')}/users_cumulated"
    before = start - dt.timedelta(days=1)
    if not table_exists(spark, f"{path}/snapshot_date={before}"):
        build_users_cumulated(spark, events, path, JAN_START, before)
    state = read_partition(spark, path, USERS_CUMULATED, snapshot_date=before)
    snaps = cumulative.restate_snapshots(state, user_days(events, start, end), "user_id", start, end)
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    replace_days(materialize(spark, snaps.select(*USERS_CUMULATED.fieldNames())), path, "snapshot_date", days)
    last = read_partition(spark, path, USERS_CUMULATED, snapshot_date=end)
    return bitmask.activity_flags(bitmask.activity_mask(last, "user_id", end)).select(
        "user_id", "mask_bits", "bits_set", "monthly_active", "weekly_active", "daily_active"
    )


ROLL_OVER_USER_ACTIVITY_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-03-01'
),
m AS (
  SELECT user_id, count(*) FILTER (d >= DATE '2023-01-29') AS n, max(d) AS last_day,
         coalesce(sum(CAST(pow(2, 31 - (DATE '2023-02-28' - d)) AS BIGINT)) FILTER (d >= DATE '2023-01-29'), 0) AS bits
  FROM pairs GROUP BY user_id
)
SELECT user_id, lpad(bin(CAST(bits AS BIGINT)), 32, '0') AS mask_bits, CAST(n AS INTEGER) AS bits_set,
       n > 0 AS monthly_active, last_day >= DATE '2023-02-22' AS weekly_active, last_day = DATE '2023-02-28' AS daily_active
FROM m
"""
