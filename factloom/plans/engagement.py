"""Engagement jobs over the whole span: active totals, retention, churn, visits
and estimated distinct users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import event_day, month_start, ts_in_days
from ..operators import cumulative, engagement, paths, sessions
from .common import SPAN_END, SPAN_START, web_events

CHURN_START = dt.date(2023, 2, 1)


def span_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, date_active) rows of non-null users over the span; repeats are
    left to the per-user day sets, which absorb them before the shuffle."""
    return cumulative.activity_days(web_events(spark, data_dir), "user_id", "event_time", SPAN_START, SPAN_END)


def daily_active_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly (7-day) and monthly (31-day) active users for every day of the span."""
    return engagement.active_totals(spark, span_pairs(spark, data_dir), SPAN_START, SPAN_END)


_SPAN_PAIRS = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-04-01'
),
days AS (
  SELECT CAST(x AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-31', INTERVAL 1 DAY) t(x)
)
"""

DAILY_ACTIVE_TOTALS_SQL = _SPAN_PAIRS + """
SELECT day AS snapshot_date,
       count(DISTINCT CASE WHEN d = day THEN user_id END) AS daily_active_users,
       count(DISTINCT CASE WHEN d BETWEEN day - 6 AND day THEN user_id END) AS weekly_active_users,
       count(DISTINCT CASE WHEN d BETWEEN day - 30 AND day THEN user_id END) AS monthly_active_users
FROM days LEFT JOIN pairs ON pairs.d BETWEEN days.day - 30 AND days.day
GROUP BY day
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-activity cohort active again k days later, k = 0..30."""
    return engagement.user_retention(span_pairs(spark, data_dir), SPAN_END, max_offset=30)


USER_RETENTION_SQL = _SPAN_PAIRS + """,
firsts AS (SELECT user_id, min(d) AS cohort_date FROM pairs GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date),
offsets AS (SELECT CAST(k AS INTEGER) AS day_offset FROM range(0, 31) t(k))
SELECT s.cohort_date, o.day_offset, s.cohort_size,
       (SELECT count(*) FROM firsts f JOIN pairs p ON p.user_id = f.user_id
        WHERE f.cohort_date = s.cohort_date AND p.d = s.cohort_date + o.day_offset) AS retained_users,
       CAST((SELECT count(*) FROM firsts f JOIN pairs p ON p.user_id = f.user_id
             WHERE f.cohort_date = s.cohort_date AND p.d = s.cohort_date + o.day_offset) AS DOUBLE) / s.cohort_size
         AS retention_rate
FROM sizes s CROSS JOIN offsets o
WHERE s.cohort_date + o.day_offset <= DATE '2023-03-31'
"""


def user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of February and March: users monthly active the day before, and those who dropped out."""
    return engagement.user_churn(spark, span_pairs(spark, data_dir), CHURN_START, SPAN_END)


USER_CHURN_SQL = _SPAN_PAIRS + """,
mau AS (
  SELECT day, user_id FROM days JOIN pairs ON pairs.d BETWEEN days.day - 30 AND days.day GROUP BY day, user_id
),
prev AS (SELECT day + 1 AS snapshot_date, user_id FROM mau),
counts AS (
  SELECT p.snapshot_date, count(*) AS prev_monthly_active_users,
         count(*) FILTER (WHERE m.user_id IS NULL) AS churned_users
  FROM prev p LEFT JOIN mau m ON m.day = p.snapshot_date AND m.user_id = p.user_id
  GROUP BY p.snapshot_date
)
SELECT days.day AS snapshot_date,
       coalesce(c.prev_monthly_active_users, 0) AS prev_monthly_active_users,
       coalesce(c.churned_users, 0) AS churned_users,
       CASE WHEN coalesce(c.prev_monthly_active_users, 0) > 0
            THEN CAST(c.churned_users AS DOUBLE) / c.prev_monthly_active_users END AS churn_rate
FROM days LEFT JOIN counts c ON c.snapshot_date = days.day
WHERE days.day BETWEEN DATE '2023-02-01' AND DATE '2023-03-31'
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day (HyperLogLog++, 1% relative standard deviation)."""
    ev = web_events(spark, data_dir).where(F.col("user_id").isNotNull() & ts_in_days("event_time", SPAN_START, SPAN_END))
    return engagement.estimated_distinct(ev, [event_day("event_time").alias("event_date")], "user_id")


def approx_host_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per host and month (hits with a user, device and host)."""
    ev = web_events(spark, data_dir).where(
        F.col("user_id").isNotNull()
        & F.col("device_id").isNotNull()
        & F.col("host").isNotNull()
        & ts_in_days("event_time", SPAN_START, SPAN_END)
    )
    return engagement.estimated_distinct(ev, ["host", month_start(event_day("event_time")).alias("month_start")], "user_id")


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the span, how many users are new, retained, resurrected, churned or dormant."""
    return engagement.growth_accounting(spark, span_pairs(spark, data_dir), SPAN_START, SPAN_END)


USER_GROWTH_ACCOUNTING_SQL = _SPAN_PAIRS + """
, firsts AS (SELECT user_id, min(d) AS first_day FROM pairs GROUP BY user_id)
, states AS (
  SELECT days.day, f.first_day = days.day AS is_new, t.d IS NOT NULL AS today, y.d IS NOT NULL AS yesterday
  FROM days JOIN firsts f ON f.first_day <= days.day
  LEFT JOIN pairs t ON t.user_id = f.user_id AND t.d = days.day
  LEFT JOIN pairs y ON y.user_id = f.user_id AND y.d = days.day - 1
)
SELECT days.day AS snapshot_date,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (today AND yesterday) AS retained_users,
       count(*) FILTER (today AND NOT yesterday AND NOT is_new) AS resurrected_users,
       count(*) FILTER (NOT today AND yesterday) AS churned_users,
       count(*) FILTER (NOT today AND NOT yesterday) AS dormant_users
FROM days LEFT JOIN states USING (day)
GROUP BY days.day
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes of silence, with landing and exit pages."""
    return sessions.user_sessions(web_events(spark, data_dir))


USER_SESSIONS_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
instants AS (SELECT user_id, event_time, count(*) AS n, min(url) AS url FROM hits GROUP BY user_id, event_time),
marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE, true) AS starts
  FROM instants
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(sum(n) AS BIGINT) AS num_hits,
       arg_min(url, event_time) AS landing_url, arg_max(url, event_time) AS exit_url
FROM numbered GROUP BY user_id, visit
"""


SIGNUP_STEPS = {"entered_users": "/", "courses_users": "/courses", "signup_users": "/signup", "checkout_users": "/checkout/step-2"}


def signup_funnel(spark: SparkSession, data_dir: str, within: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per day on which users enter by the home page, how many get to courses, signup and checkout within a week."""
    page = F.substring_index("url", "?", 1)
    found = paths.funnel(web_events(spark, data_dir), "user_id", page, "event_time", list(SIGNUP_STEPS.values()), within)
    return found.toDF("entry_date", *SIGNUP_STEPS)


SIGNUP_FUNNEL_SQL = """
WITH hits AS (SELECT DISTINCT user_id, split_part(url, '?', 1) AS page, event_time AS t FROM web_events WHERE user_id IS NOT NULL),
home AS (SELECT user_id, t AS t1 FROM hits WHERE page = '/'),
courses AS (
  SELECT h.user_id, t1, min(x.t) AS t2 FROM home h
  LEFT JOIN hits x ON x.user_id = h.user_id AND x.page = '/courses' AND x.t > t1 AND x.t <= t1 + INTERVAL 168 HOUR GROUP BY ALL
),
signup AS (
  SELECT h.user_id, t1, t2, min(x.t) AS t3 FROM courses h
  LEFT JOIN hits x ON x.user_id = h.user_id AND x.page = '/signup' AND x.t > t2 AND x.t <= t1 + INTERVAL 168 HOUR GROUP BY ALL
),
checkout AS (
  SELECT h.user_id, t1, t2, t3, min(x.t) AS t4 FROM signup h
  LEFT JOIN hits x ON x.user_id = h.user_id AND x.page = '/checkout/step-2' AND x.t > t3 AND x.t <= t1 + INTERVAL 168 HOUR GROUP BY ALL
)
SELECT CAST(t1 AS DATE) AS entry_date, count(DISTINCT user_id) AS entered_users,
       count(DISTINCT CASE WHEN t2 IS NOT NULL THEN user_id END) AS courses_users,
       count(DISTINCT CASE WHEN t3 IS NOT NULL THEN user_id END) AS signup_users,
       count(DISTINCT CASE WHEN t4 IS NOT NULL THEN user_id END) AS checkout_users
FROM checkout GROUP BY 1
"""


def attribute_anonymous_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page hits without a user, each with the user last seen on the same device."""
    return paths.attribute_hits(web_events(spark, data_dir), "device_id", "user_id", "event_time")


ATTRIBUTE_ANONYMOUS_HITS_SQL = """
WITH unknown AS (
  SELECT DISTINCT url, referrer, device_id, host, event_time FROM web_events WHERE user_id IS NULL AND device_id IS NOT NULL
),
seen AS (
  SELECT device_id, event_time, min(user_id) AS user_id FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
)
SELECT u.*, s.user_id AS attributed_user_id
FROM unknown u ASOF LEFT JOIN seen s ON s.device_id = u.device_id AND u.event_time >= s.event_time
"""
