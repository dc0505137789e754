"""Looking after the stored activity tables: rebuilding all of them, and erasing users."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import day_range
from ..sources.schemas import ARRAY_METRICS, USERS_CUMULATED
from ..sources.tables import new_table_root, read_written, replace_listed, table_exists
from ..sources.versions import new_build, publish, published
from . import activity, maps, reduced
from .common import web_events
from .facts import LOADED_WEB_EVENTS

REBUILT = {
    "users_cumulated": ("snapshot_date", F.size, "dates_active"),
    "hosts_cumulated": ("snapshot_date", F.size, "dates_active"),
    "user_array_metrics_span": ("month_start", None, "metric_array"),
    "hosts_reduced_activity": ("month_start", None, "metric_array"),
}


def rebuild_activity_tables(
    spark: SparkSession,
    data_dir: str,
    table_root: str | None = None,
    start: dt.date = dt.date(2023, 1, 20),
    end: dt.date = dt.date(2023, 2, 28),
) -> DataFrame:
    """Rebuild the snapshots and month arrays of users and hosts from the hits of ``start`` to ``end``.

    All four tables are published together once they are complete; until then
    readers of ``published(spark, table_root)`` see the old ones. Returns for each table
    and partition its rows and the sum of what its lists hold: dates, or hits.
    """
    day_range(start, end)  # refuses a start after the end
    root = table_root or new_table_root(spark, "activity")
    build, events = new_build(root), web_events(spark, data_dir)
    activity.build_users_cumulated(spark, events, f"{build}/users_cumulated", start, end)
    activity.build_hosts_cumulated(spark, events, f"{build}/hosts_cumulated", start, end)
    reduced.build_span_arrays(spark, events, f"{build}/user_array_metrics_span", start, end)
    reduced.write_host_arrays(spark, events, f"{build}/hosts_reduced_activity", start, end)
    publish(spark, root, build)
    return activity_table_sizes(spark, published(spark, root))


def activity_table_sizes(spark: SparkSession, build: str) -> DataFrame:
    """Rows and list totals of each partition of the four tables in ``build``."""
    parts = []
    for name, (partition, size, column) in REBUILT.items():
        held = size(column) if size else F.aggregate(column, F.lit(0.0), lambda total, x: total + x)
        sizes = spark.read.parquet(f"{build}/{name}").groupBy(F.col(partition).cast("date").alias("partition_date")).agg(
            F.count(F.lit(1)).alias("num_rows"), F.sum(held).cast("long").alias("total")
        )
        parts.append(sizes.select(F.lit(name).alias("table_name"), "partition_date", "num_rows", "total"))
    return reduce(DataFrame.unionByName, parts)


REBUILD_ACTIVITY_TABLES_SQL = """
WITH hits AS (
  SELECT *, CAST(event_time AS DATE) AS d FROM web_events
  WHERE event_time >= TIMESTAMP '2023-01-20' AND event_time < TIMESTAMP '2023-03-01'
),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(TIMESTAMP '2023-01-20', TIMESTAMP '2023-02-28', INTERVAL 1 DAY) t(x)),
active AS (
  SELECT DISTINCT 'users_cumulated' AS table_name, CAST(user_id AS VARCHAR) AS entity, d FROM hits WHERE user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'hosts_cumulated', host, d FROM hits WHERE user_id IS NOT NULL AND host IS NOT NULL
),
counts AS (
  SELECT 'user_array_metrics_span' AS table_name, CAST(user_id AS VARCHAR) AS entity, d FROM hits WHERE user_id IS NOT NULL
  UNION ALL
  SELECT 'hosts_reduced_activity', host, d
  FROM (SELECT DISTINCT * FROM hits WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL)
)
SELECT table_name, day AS partition_date, count(DISTINCT entity) AS num_rows, count(*) AS total
FROM active JOIN days ON d <= day GROUP BY table_name, day
UNION ALL
SELECT table_name, CAST(date_trunc('month', d) AS DATE), count(DISTINCT entity), count(*) FROM counts GROUP BY 1, 2
"""


@dataclass
class StoredTable:
    """A stored table that holds users."""

    path: str
    schema: T.StructType
    partition_by: list[str]


def user_tables(root: str) -> dict[str, StoredTable]:
    """The tables below ``root`` that hold users, by the name of the job that writes them."""
    return {
        "load_web_events": StoredTable(f"{root}/web_events", LOADED_WEB_EVENTS, ["event_date"]),
        "users_cumulated": StoredTable(f"{root}/users_cumulated", USERS_CUMULATED, ["snapshot_date"]),
        "user_array_metrics_span": StoredTable(f"{root}/array_metrics", ARRAY_METRICS, ["month_start", "metric_name"]),
        "user_devices_cumulated": StoredTable(f"{root}/user_devices_cumulated", maps.USER_MAPS_STORED, ["user_bucket"]),
    }


def erase_users(spark: SparkSession, requests: DataFrame, tables: dict[str, StoredTable], log: str) -> DataFrame:
    """Remove all rows of the users in ``requests`` (user_id) from the stored ``tables``, and report what was removed.

    Only partitions that hold such a user are rewritten; no file keeps a removed
    row. Rows without a user stay. ``log`` is a folder for this set of requests:
    if the job stops, running it again with the same folder finishes what is
    left and still reports the rows from before. Returns table_name,
    rows_before, rows_removed and rows_left, which are counted afterwards.
    """
    asked = requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    started = f"{log.rstrip('/')}/rows_before"
    for name, table in tables.items():
        stored = read_written(spark, table.path, table.schema)
        if not table_exists(spark, started) or spark.read.parquet(started).where(F.col("table_name") == name).isEmpty():
            count = stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"))
            count.write.mode("append").parquet(started)
        parts = F.array(*[F.col(c).cast("string") for c in table.partition_by])
        touched = [tuple(r[0]) for r in stored.join(asked, "user_id", "left_semi").select(parts).distinct().collect()]  # at most one for each folder
        if touched:
            in_touched = reduce(lambda a, b: a | b, [parts == F.array(*[F.lit(v) for v in values]) for values in touched])
            replace_listed(stored.where(in_touched).join(asked, "user_id", "left_anti"), table.path, table.partition_by, touched)
    left = reduce(DataFrame.unionByName, [
        read_written(spark, table.path, table.schema).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_left"))
        for name, table in tables.items()
    ])
    report = spark.read.parquet(started).join(left, "table_name")
    return report.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_removed"), "rows_left")
