"""Per-user browser activity maps: build, upsert, unnest and re-encode."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_in_days
from ..operators import activity_map
from ..sources.schemas import USER_DEVICES_CUMULATED
from ..sources.tables import bucket_column, kept_buckets, materialize, new_table_root, read_written, upsert
from .common import SPAN_END, table, web_events

# Keyed map tables are partitioned by a hash bucket of user_id, so an upsert
# rewrites only the buckets its users fall in.
BUCKET_USERS = 250_000  # users in a bucket of a new table
USER_MAPS_STORED = T.StructType([*USER_DEVICES_CUMULATED.fields, T.StructField("user_bucket", T.IntegerType(), True)])


def user_browser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and browser, matched device-days and distinct active dates, over all history."""
    return activity_map.user_browser_activity(web_events(spark, data_dir), table(spark, data_dir, "devices"))


_BROWSER_ACTIVITY = """
WITH ev AS (SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS event_date FROM web_events WHERE user_id IS NOT NULL),
dev AS (SELECT DISTINCT * FROM devices),
j AS (SELECT ev.user_id, dev.browser_type, ev.event_date FROM ev JOIN dev ON ev.device_id = dev.device_id),
uba AS (
  SELECT user_id, browser_type, count(*) AS num_events, list(DISTINCT event_date ORDER BY event_date) AS event_dates
  FROM j GROUP BY user_id, browser_type
)
"""

USER_BROWSER_ACTIVITY_SQL = _BROWSER_ACTIVITY + "SELECT * FROM uba"


def device_browser_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices listed with two or more browsers, with the users and device-days
    whose matches ``user_browser_activity`` counts more than once."""
    return activity_map.device_browser_conflicts(web_events(spark, data_dir), table(spark, data_dir, "devices"))


DEVICE_BROWSER_CONFLICTS_SQL = """
WITH dev AS (SELECT DISTINCT * FROM devices),
listing AS (
  SELECT device_id, list(DISTINCT browser_type ORDER BY browser_type) FILTER (WHERE browser_type IS NOT NULL) AS browser_types,
         count(*) AS num_listings, count(DISTINCT browser_type) AS num_browsers
  FROM dev GROUP BY device_id
),
c AS (SELECT * FROM listing WHERE num_browsers >= 2),
dd AS (
  SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS event_date
  FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
),
u AS (
  SELECT device_id, count(DISTINCT user_id) AS num_users, count(*) AS num_device_days
  FROM dd WHERE device_id IN (SELECT device_id FROM c) GROUP BY device_id
)
SELECT c.device_id, c.browser_types, c.num_listings,
       coalesce(u.num_users, 0) AS num_users, coalesce(u.num_device_days, 0) AS num_device_days,
       coalesce(u.num_device_days, 0) * (c.num_listings - 1) AS extra_matches
FROM c LEFT JOIN u ON c.device_id = u.device_id
"""


def write_user_maps(spark: SparkSession, maps: DataFrame, path: str) -> DataFrame:
    """Upsert user maps into the keyed table at ``path``: a user's whole map is
    replaced, not merged; a user repeated within the batch is an error. The first
    batch settles how many buckets the table has."""
    stored, maps = USER_MAPS_STORED, materialize(spark, maps)
    buckets = kept_buckets(spark, path, lambda: max(4, -(-maps.count() // BUCKET_USERS)))
    batch = maps.withColumn("user_bucket", bucket_column(["user_id"], buckets))
    upsert(spark, batch, path, ["user_id", "user_bucket"], ["user_bucket"], stored)
    return read_written(spark, path, stored).select(*USER_DEVICES_CUMULATED.fieldNames())


def build_user_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    return activity_map.user_activity_map(activity_map.user_browser_activity(events, devices))


def user_devices_cumulated(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Per user, browser -> ascending active dates, written as a keyed table by upsert."""
    root = table_root or new_table_root(spark, "user_devices_cumulated")
    maps = build_user_devices(web_events(spark, data_dir), table(spark, data_dir, "devices"))
    return write_user_maps(spark, maps, f"{root}/user_devices_cumulated")


USER_DEVICES_CUMULATED_SQL = _BROWSER_ACTIVITY + """
SELECT user_id, map_from_entries(list({'k': browser_type, 'v': event_dates} ORDER BY browser_type)) AS activity
FROM uba WHERE browser_type IS NOT NULL GROUP BY user_id
"""


def upsert_user_devices(
    spark: SparkSession, data_dir: str, split_day: dt.date = dt.date(2023, 2, 1), table_root: str | None = None
) -> DataFrame:
    """Write maps from hits before ``split_day``, then upsert maps from ``split_day``
    through the end of the span: touched users get the new map, others keep theirs."""
    root = table_root or new_table_root(spark, "upsert_user_devices")
    path = f"{root}/user_devices_cumulated"
    events = web_events(spark, data_dir)
    devices = table(spark, data_dir, "devices")
    before = events.where(F.col("event_time") < F.lit(split_day).cast("timestamp_ntz"))
    after = events.where(ts_in_days("event_time", split_day, SPAN_END))
    write_user_maps(spark, build_user_devices(before, devices), path)
    return write_user_maps(spark, build_user_devices(after, devices), path)


def _maps_sql(where: str) -> str:
    return f"""
WITH ev AS (SELECT DISTINCT user_id, device_id, CAST(event_time AS DATE) AS event_date FROM web_events
            WHERE user_id IS NOT NULL AND {where}),
dev AS (SELECT DISTINCT * FROM devices),
j AS (SELECT ev.user_id, dev.browser_type, ev.event_date FROM ev JOIN dev ON ev.device_id = dev.device_id
      WHERE dev.browser_type IS NOT NULL),
uba AS (SELECT user_id, browser_type, list(DISTINCT event_date ORDER BY event_date) AS event_dates
        FROM j GROUP BY user_id, browser_type)
SELECT user_id, map_from_entries(list({{'k': browser_type, 'v': event_dates}} ORDER BY browser_type)) AS activity
FROM uba GROUP BY user_id
"""


UPSERT_USER_DEVICES_SQL = f"""
WITH old AS ({_maps_sql("event_time < TIMESTAMP '2023-02-01'")}),
new AS ({_maps_sql("event_time >= TIMESTAMP '2023-02-01' AND event_time < TIMESTAMP '2023-04-01'")})
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE user_id NOT IN (SELECT user_id FROM new)
"""


def explode_activity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's browser map back to one row per user and browser."""
    return activity_map.explode_activity_map(build_user_devices(web_events(spark, data_dir), table(spark, data_dir, "devices")))


EXPLODE_ACTIVITY_MAP_SQL = _BROWSER_ACTIVITY + """
SELECT user_id, browser_type, event_dates AS date_list FROM uba WHERE browser_type IS NOT NULL
"""


def datelist_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date in each user's browser map rewritten as a YYYYMMDD integer."""
    return activity_map.datelist_int(build_user_devices(web_events(spark, data_dir), table(spark, data_dir, "devices")))


DATELIST_INT_SQL = _BROWSER_ACTIVITY + """
SELECT user_id,
       map_from_entries(list({'k': browser_type,
                              'v': list_transform(event_dates, lambda d: CAST(strftime(d, '%Y%m%d') AS INTEGER))}
                             ORDER BY browser_type)) AS activity
FROM uba WHERE browser_type IS NOT NULL GROUP BY user_id
"""
