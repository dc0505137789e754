"""Reduced-fact jobs: daily metrics and monthly day-indexed arrays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import day_range, ts_in_days, ts_on_day
from ..operators import reduced
from ..sources.schemas import ARRAY_METRICS, HOSTS_REDUCED
from ..sources.state import StateTable
from ..sources.tables import new_table_root, read_written, upsert
from .common import JAN_END, JAN_START, SPAN_END, SPAN_START, run_daily, stage_by_day, web_events

ARRAY_KEY = ["user_id", "month_start", "metric_name"]
HOST_ARRAY_KEY = ["host", "month_start", "metric_name"]
ARRAY_PARTITIONS = ["month_start", "metric_name"]
HITS = {"metric_array": "num_site_hits"}
HOST_ARRAYS = {"user_array": "distinct_users", "metric_array": "site_hits"}


def user_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day, the number of raw page hits."""
    return reduced.user_daily_hits(web_events(spark, data_dir))


USER_DAILY_HITS_SQL = """
SELECT user_id, CAST(event_time AS DATE) AS event_date, count(*) AS num_site_hits
FROM web_events WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day, hits and exact distinct users after removing repeated rows."""
    return reduced.host_daily_metrics(web_events(spark, data_dir))


_HOST_DAILY = """
WITH clean AS (
  SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL
),
hd AS (
  SELECT host, CAST(event_time AS DATE) AS event_date, count(*) AS site_hits, count(DISTINCT user_id) AS distinct_users
  FROM clean GROUP BY 1, 2
)
"""

HOST_DAILY_METRICS_SQL = _HOST_DAILY + "SELECT * FROM hd"


def build_user_arrays(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Hit arrays per user and month for ``[start, end]`` (raw hits, repeats counted)."""
    return reduced.count_arrays(events, "user_id", "event_time", start, end).select(*ARRAY_METRICS.fieldNames())


def user_array_metrics(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Hit arrays per user and month, for January 2023 by default, upserted by (user, month, metric)."""
    root = table_root or new_table_root(spark, "user_array_metrics")
    path = f"{root}/array_metrics"
    arrays = build_user_arrays(web_events(spark, data_dir), start, end)
    upsert(spark, arrays, path, ARRAY_KEY, ARRAY_PARTITIONS, ARRAY_METRICS)
    return read_written(spark, path, ARRAY_METRICS)


def _array_sql(start: str, end: str) -> str:
    """Dense month arrays built by a calendar join: every day of each month up to ``end``."""
    return f"""
WITH daily AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, count(*) AS n
  FROM web_events
  WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '{start}' AND event_time < TIMESTAMP '{end}' + INTERVAL 1 DAY
  GROUP BY 1, 2
),
days AS (
  SELECT CAST(x AS DATE) AS d FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(x)
),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month_start FROM daily),
grid AS (
  SELECT um.user_id, um.month_start, days.d
  FROM um JOIN days ON CAST(date_trunc('month', days.d) AS DATE) = um.month_start
),
arr AS (
  SELECT g.user_id, g.month_start, 'site_hits' AS metric_name,
         list(CAST(coalesce(daily.n, 0) AS FLOAT) ORDER BY g.d) AS metric_array
  FROM grid g LEFT JOIN daily ON daily.user_id = g.user_id AND daily.d = g.d
  GROUP BY 1, 2
)
"""


USER_ARRAY_METRICS_SQL = _array_sql("2023-01-01", "2023-01-31") + "SELECT * FROM arr"
USER_ARRAY_METRICS_SPAN_SQL = _array_sql("2023-01-01", "2023-03-31") + "SELECT * FROM arr"


def build_span_arrays(
    spark: SparkSession, events: DataFrame, path: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    arrays = build_user_arrays(events, start, end)
    upsert(spark, arrays, path, ARRAY_KEY, ARRAY_PARTITIONS, ARRAY_METRICS, check_batch_key=False)
    return read_written(spark, path, ARRAY_METRICS)


def user_array_metrics_span(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Hit arrays per user and month over the whole span, across month ends."""
    root = table_root or new_table_root(spark, "user_array_metrics_span")
    return build_span_arrays(spark, web_events(spark, data_dir), f"{root}/array_metrics", start, end)


def span_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span's month arrays without writing them, for audits and roll-ups."""
    return build_user_arrays(web_events(spark, data_dir), SPAN_START, SPAN_END)


def _month_part(day: dt.date) -> dict:
    """The partition that a day's step reads and replaces; the step holds every row of it."""
    return {"month_start": day.replace(day=1), "metric_name": reduced.SITE_HITS}


def user_array_step(spark: SparkSession, daily_hits: DataFrame, path: str, day: dt.date) -> None:
    """Advance the stored month arrays by ``day``: reads only that month's state.

    ``daily_hits`` holds (user_id, event_date, num_site_hits) rows; only those
    dated ``day`` are used.
    """
    expected = lambda: daily_hits.agg(F.approx_count_distinct("user_id")).first()[0]
    table, part = StateTable(spark, path, ARRAY_METRICS, "user_id", ARRAY_PARTITIONS, expected), _month_part(day)
    daily = table.dealt(daily_hits.where(F.col("event_date") == F.lit(day)))
    table.replace(reduced.reduce_step(table.read(**part), daily, "user_id", day, HITS), **part)


def reduce_daily_step(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Build the span's month arrays one day at a time from the stored month state.

    The remaining days' hits per user and day are counted in one pass and
    staged by day, so each step reads one day's counts, not the raw hits.
    """
    root = table_root or new_table_root(spark, "reduce_daily_step")
    path = f"{root}/array_metrics"
    events = web_events(spark, data_dir)

    def make_step(todo: list[dt.date]):
        hits = reduced.user_daily_hits(events.where(ts_in_days("event_time", todo[0], todo[-1])))
        staged = stage_by_day(spark, hits, "event_date", "array_metrics_input")
        return lambda d: user_array_step(spark, staged, path, d)

    run_daily(spark, day_range(start, end), make_step, f"{path}_progress")
    return read_written(spark, path, ARRAY_METRICS)


REDUCE_DAILY_STEP_SQL = USER_ARRAY_METRICS_SPAN_SQL


def build_host_arrays(events: DataFrame, start: dt.date = JAN_START, end: dt.date = JAN_END) -> DataFrame:
    daily = reduced.host_daily_metrics(events.where(ts_in_days("event_time", start, end)))
    return reduced.reduce_range(daily, "host", "event_date", HOST_ARRAYS, start, end).select(
        *HOSTS_REDUCED.fieldNames()
    )


def write_host_arrays(
    spark: SparkSession, events: DataFrame, path: str, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    upsert(spark, build_host_arrays(events, start, end), path, HOST_ARRAY_KEY, ARRAY_PARTITIONS, HOSTS_REDUCED)
    return read_written(spark, path, HOSTS_REDUCED)


def hosts_reduced_activity(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Per host and month, arrays of daily distinct users and daily hits, aligned by day, for January 2023 by default."""
    root = table_root or new_table_root(spark, "hosts_reduced_activity")
    return write_host_arrays(spark, web_events(spark, data_dir), f"{root}/hosts_reduced_activity", start, end)


HOSTS_REDUCED_ACTIVITY_SQL = _HOST_DAILY + """,
jan AS (SELECT * FROM hd WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
days AS (
  SELECT CAST(x AS DATE) AS d FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY) t(x)
),
grid AS (SELECT h.host, days.d FROM (SELECT DISTINCT host FROM jan) h CROSS JOIN days)
SELECT g.host, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(jan.distinct_users, 0) AS FLOAT) ORDER BY g.d) AS user_array,
       list(CAST(coalesce(jan.site_hits, 0) AS FLOAT) ORDER BY g.d) AS metric_array
FROM grid g LEFT JOIN jan ON jan.host = g.host AND jan.event_date = g.d
GROUP BY g.host
"""


def host_array_step(spark: SparkSession, host_daily: DataFrame, path: str, day: dt.date) -> None:
    """Advance the stored host arrays by ``day``.

    ``host_daily`` holds (host, event_date, site_hits, distinct_users) rows;
    only those dated ``day`` are used.
    """
    expected = lambda: host_daily.agg(F.approx_count_distinct("host")).first()[0]
    table, part = StateTable(spark, path, HOSTS_REDUCED, "host", ARRAY_PARTITIONS, expected), _month_part(day)
    daily = table.dealt(host_daily.where(F.col("event_date") == F.lit(day)))
    table.replace(reduced.reduce_step(table.read(**part), daily, "host", day, HOST_ARRAYS), **part)


def hosts_reduced_daily_step(
    spark: SparkSession, data_dir: str, table_root: str | None = None, start: dt.date = JAN_START, end: dt.date = JAN_END
) -> DataFrame:
    """Build the host arrays one day at a time, for January 2023 by default.

    Each day's host metrics depend on that day's hits only, so they are
    computed for all remaining days in one pass and staged by day.
    """
    root = table_root or new_table_root(spark, "hosts_reduced_daily_step")
    path = f"{root}/hosts_reduced_activity"
    events = web_events(spark, data_dir)

    def make_step(todo: list[dt.date]):
        metrics = reduced.host_daily_metrics(events.where(ts_in_days("event_time", todo[0], todo[-1])))
        staged = stage_by_day(spark, metrics, "event_date", "hosts_reduced_input")
        return lambda d: host_array_step(spark, staged, path, d)

    run_daily(spark, day_range(start, end), make_step, f"{path}_progress")
    return read_written(spark, path, HOSTS_REDUCED)


HOSTS_REDUCED_DAILY_STEP_SQL = HOSTS_REDUCED_ACTIVITY_SQL


def reduce_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview one user's January array after applying 2023-01-15, without writing.

    The user is the one with the most raw January hits (ties: smallest id),
    chosen as a one-row top-1. The state is that user's array built from
    January 1-14; no row when the user is idle on the 15th.
    """
    day = dt.date(2023, 1, 15)
    events = web_events(spark, data_dir)
    jan = events.where(F.col("user_id").isNotNull() & ts_in_days("event_time", JAN_START, JAN_END))
    top = (
        jan.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("user_id").asc())
        .limit(1)
        .select("user_id")
    )
    state = build_user_arrays(events, JAN_START, day - dt.timedelta(days=1)).join(top, "user_id", "left_semi")
    today = reduced.user_daily_hits(events.where(ts_on_day("event_time", day)), by_day=False).join(
        top, "user_id", "left_semi"
    )
    state_if_active = state.join(today.select("user_id"), "user_id", "left_semi")
    step = reduced.reduce_step(state_if_active, today, "user_id", day, HITS)
    return step.select(*ARRAY_METRICS.fieldNames())


REDUCE_PREVIEW_SQL = """
WITH jan AS (
  SELECT * FROM web_events WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
),
top AS (SELECT user_id FROM jan GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1),
days AS (
  SELECT CAST(x AS DATE) AS d FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-15', INTERVAL 1 DAY) t(x)
),
daily AS (
  SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM jan WHERE user_id = (SELECT user_id FROM top) GROUP BY 1
)
SELECT (SELECT user_id FROM top) AS user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(daily.n, 0) AS FLOAT) ORDER BY days.d) AS metric_array
FROM days LEFT JOIN daily ON daily.d = days.d
HAVING max(CASE WHEN days.d = DATE '2023-01-15' THEN coalesce(daily.n, 0) END) > 0
"""


def array_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many month-array rows have each length, per month, over the span's arrays."""
    return reduced.array_length_histogram(span_arrays(spark, data_dir))


ARRAY_LENGTH_HISTOGRAM_SQL = _array_sql("2023-01-01", "2023-03-31") + """
SELECT month_start, CAST(len(metric_array) AS INTEGER) AS array_length, count(*) AS num_rows FROM arr GROUP BY 1, 2
"""


def array_length_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host array row, the lengths of its user and hit arrays."""
    return reduced.array_length_pairs(build_host_arrays(web_events(spark, data_dir)), "host", ["user_array", "metric_array"])


ARRAY_LENGTH_PAIRS_SQL = _HOST_DAILY + """
SELECT DISTINCT host, DATE '2023-01-01' AS month_start, 31 AS user_array_length, 31 AS metric_array_length
FROM hd WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""


def sum_metric_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the first three days of the span's month arrays, per metric and month."""
    return reduced.sum_metric_arrays(span_arrays(spark, data_dir))


SUM_METRIC_ARRAYS_SQL = _array_sql("2023-01-01", "2023-03-31") + """
SELECT metric_name, month_start,
       [CAST(sum(metric_array[1]) AS DOUBLE), CAST(sum(metric_array[2]) AS DOUBLE), CAST(sum(metric_array[3]) AS DOUBLE)]
         AS total_metric
FROM arr GROUP BY 1, 2
"""


def expand_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summed first-three-day totals as one dated row per day."""
    return reduced.expand_to_daily(reduced.sum_metric_arrays(span_arrays(spark, data_dir)))


EXPAND_TO_DAILY_SQL = """
WITH daily AS (
  SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM web_events
  WHERE user_id IS NOT NULL AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-04-01'
  GROUP BY 1
)
SELECT 'site_hits' AS metric_name, CAST(date_trunc('month', d) AS DATE) AS month_start,
       CAST(n AS DOUBLE) AS total_daily_hits, d AS daily_date
FROM daily WHERE day(d) <= 3
"""
