"""Jobs that store a small summary of each day or month and answer other periods from what is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import event_day, ts_in_days
from ..operators import reduced, summaries
from ..sources.tables import clustered, new_table_root, overwrite_table
from .common import SPAN_END, SPAN_START, web_events


def _visits(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """user_id, host and event_date of the hits with a user, a device and a host."""
    known = F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & F.col("host").isNotNull()
    hits = web_events(spark, data_dir).where(known & ts_in_days("event_time", start, end))
    return hits.select("user_id", "host", event_day("event_time").alias("event_date"))


def _stored(spark: SparkSession, df: DataFrame, path: str, partition: str, *key: str) -> DataFrame:
    overwrite_table(clustered(df, [partition], list(key)), path, [partition])
    return spark.read.schema(df.schema).parquet(path)


def store_host_audiences(
    spark: SparkSession, data_dir: str, root: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END
) -> DataFrame:
    """Write ``{root}/user_numbers`` and ``{root}/host_audiences``: the users of each host and day as bits."""
    visits = _visits(spark, data_dir, start, end)
    overwrite_table(summaries.numbered(visits, "user_id", "host"), f"{root}/user_numbers")
    numbers = spark.read.parquet(f"{root}/user_numbers")
    sets = summaries.audiences(visits, numbers, "user_id", "host", "event_date")
    return _stored(spark, sets, f"{root}/host_audiences", "event_date", "host", "bucket")


def host_audience_by_period(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Exact distinct users of each host, and of all hosts together, by day, week and month.

    Hits are read once, to store each host's daily audience. Every figure comes
    from the stored audiences; ``audience_sizes`` answers for any other days and
    hosts in the same way.
    """
    stored = store_host_audiences(spark, data_dir, table_root or new_table_root(spark, "host_audiences"))
    by_host = stored.withColumn("scope", F.lit("host"))
    everywhere = summaries.merged(stored, "event_date").select("*", F.lit("*").alias("host"), F.lit("all").alias("scope"))
    starts = {"day": F.col("event_date"), "week": F.trunc("event_date", "week"), "month": F.trunc("event_date", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    return summaries.audience_sizes(by_host.unionByName(everywhere).select("*", F.inline(periods)), "scope", "host", "period", "period_start")


HOST_AUDIENCE_BY_PERIOD_SQL = """
WITH visits AS (
  SELECT DISTINCT user_id, host, CAST(event_time AS DATE) AS d FROM web_events
  WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL
    AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-04-01'
),
scopes AS (SELECT 'host' AS scope, host, user_id, d FROM visits UNION ALL SELECT 'all', '*', user_id, d FROM visits),
periods AS (
  SELECT scope, host, user_id, p AS period, CAST(date_trunc(p, d) AS DATE) AS period_start
  FROM scopes CROSS JOIN (VALUES ('day'), ('week'), ('month')) t(p)
)
SELECT scope, host, period, period_start, count(DISTINCT user_id) AS distinct_users FROM periods GROUP BY ALL
"""

HIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def user_hits_distribution(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of hits per user and day, for each day and month.

    One sketch for each day is stored; months merge those of their days. The
    rank of an estimate is within 0.005 of the quantile.
    """
    root = table_root or new_table_root(spark, "user_hits_distribution")
    hits = reduced.user_daily_hits(web_events(spark, data_dir))
    stored = _stored(spark, summaries.quantile_sketches(hits, "num_site_hits", "event_date"), f"{root}/daily_hit_sketches", "event_date")
    starts = {"day": F.col("event_date"), "month": F.trunc("event_date", "month")}
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()])
    return summaries.merged_quantiles(stored.select("*", F.inline(periods)), HIT_QUANTILES, "period", "period_start")


def host_returning_users(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Per host and pair of months, about how many users visited it in both.

    One sketch for each host and month is stored; pairs of months are compared
    by their sketches alone. Months with up to 16,384 users are exact.
    """
    root = table_root or new_table_root(spark, "host_returning_users")
    visits = _visits(spark, data_dir, SPAN_START, SPAN_END).withColumn("month_start", F.trunc("event_date", "month"))
    sketches = summaries.member_sketches(visits, "user_id", "host", "month_start")
    stored = _stored(spark, sketches, f"{root}/monthly_user_sketches", "month_start", "host")
    return summaries.shared_members(stored, "host", "month_start").toDF("host", "month_a", "month_b", "shared_users")
