"""Visits: runs of one user's page hits without a long silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_day


def user_sessions(events: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """One row per visit of a user, with its hits and its landing and exit page.

    A hit more than ``silence_minutes`` after the user's previous one starts a
    new visit. Exact copies of a hit count once; hits without a user are left
    out. Of several pages at the first or last instant, the smallest url stands.

    Copies are dropped before anything is gathered. The hits of each hour are
    then dealt out once, where those of one instant become one row and are joined
    up to visits. Few visits fit into an hour, so only those are gathered by
    user: the hits of a very busy user are spread over as many tasks as it has
    active hours.
    """
    hour = ["user_id", "event_date", "event_hour"]
    hits = events.where(F.col("user_id").isNotNull()).distinct().select(
        "user_id", event_day("event_time").alias("event_date"), F.hour("event_time").alias("event_hour"), "event_time", "url"
    )
    instants = hits.repartition(*hour).groupBy(*hour, "event_time").agg(F.count(F.lit(1)).alias("num_hits"), F.min("url").alias("url"))
    spans = instants.select(
        *hour,
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        "num_hits",
        F.col("url").alias("landing_url"),
        F.col("url").alias("exit_url"),
    )
    return _joined_up(_joined_up(spans, hour, silence_minutes), ["user_id"], silence_minutes)


def _joined_up(spans: DataFrame, key: list[str], silence_minutes: int) -> DataFrame:
    """Merge spans of a key that follow each other without a longer silence; spans must not overlap."""
    in_order = Window.partitionBy(*key).orderBy("session_start")
    latest = F.lag("session_end").over(in_order) + F.make_dt_interval(mins=F.lit(silence_minutes))
    starts = F.coalesce(F.col("session_start") > latest, F.lit(True))
    numbered = spans.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(in_order))
    return numbered.groupBy(*key, "_visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("num_hits").alias("num_hits"),
        F.min_by("landing_url", "session_start").alias("landing_url"),
        F.max_by("exit_url", "session_end").alias("exit_url"),
    ).drop("_visit")
