"""Shared parameters and helpers of the named jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import new_table_root, read_table, read_written, table_exists

# The modelled month and the whole span of the page-hit data.
JAN_START = dt.date(2023, 1, 1)
JAN_END = dt.date(2023, 1, 31)
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2023, 3, 31)


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


PROGRESS = T.StructType([T.StructField("step_day", T.DateType(), False)])


def completed_days(spark: SparkSession, progress_path: str) -> set[dt.date]:
    """Days whose step finished, from the job's progress log (a few rows per day at most)."""
    if not table_exists(spark, progress_path):
        return set()
    return {r.step_day for r in read_written(spark, progress_path, PROGRESS).distinct().collect()}


def stage_by_day(spark: SparkSession, inputs: DataFrame, day_col: str, label: str) -> DataFrame:
    """Write a day-by-day job's inputs once, partitioned by ``day_col``, and read them back.

    ``inputs`` holds every remaining day's pre-aggregated rows, computed in
    one pass over the raw table instead of one filtered scan per day. Rows are
    range-partitioned on (day, other columns) before the write, so each task
    writes a few day folders and a busy day is spread over several tasks. The
    copy goes to a fresh folder under the shared folder; each step then reads
    only its own day's folder (partition pruning on a file index listed once).
    """
    path = new_table_root(spark, label)
    others = [c for c in inputs.columns if c != day_col]
    inputs.repartitionByRange(day_col, *others).write.partitionBy(day_col).parquet(path)
    return spark.read.schema(inputs.schema).parquet(path).select(*inputs.columns)


def run_daily(
    spark: SparkSession,
    days: Iterable[dt.date],
    make_step: Callable[[list[dt.date]], Callable[[dt.date], None]],
    progress_path: str,
) -> list[dt.date]:
    """Apply a daily step to each day in order, resuming after the last completed day.

    ``make_step`` receives the days still to run (so it can prepare their
    inputs once) and returns the step for one day. A step writes its own
    output; when it returns, the day is appended to the progress log. A stop
    between the write and the log entry only repeats that day on resume,
    which every step tolerates (a repeated day replaces its rows). Returns
    the days run.
    """
    days = sorted(days)
    done = completed_days(spark, progress_path)
    last = max(done) if done else None
    todo = [d for d in days if last is None or d > last]
    if not todo:
        return todo
    step = make_step(todo)
    for d in todo:
        step(d)
        spark.range(1).select(F.lit(d).alias("step_day")).write.mode("append").parquet(progress_path)
    return todo


def date_filter(col: str, start: dt.date, end: dt.date):
    return F.col(col).between(F.lit(start), F.lit(end))
