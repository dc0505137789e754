"""Days that close by themselves: each user's daily hits on a stream, given out once.

A hit is in time if it is received before its day closes, some days after the
day's end. The stream only stores hits, batch by batch; hits that come later
go to a table of their own. Once the newest day seen is far enough ahead, the
days behind it are counted from the stored hits and given out. What was read in
which order therefore doesn't matter, and no hits are held in memory.

Which days close is noted before they are written, and that they are written
afterwards, so a stop in between neither loses nor repeats a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import event_day
from ..sources.schemas import DECIMAL_ID, WEB_EVENT_ARRIVALS
from ..sources.tables import new_table_root, read_written
from .jobs import run_stream, store_batch

OPEN_DAYS = 1  # how long a day stays open after its end
DISORDER = dt.timedelta(days=7)  # how far files of different runs may come out of order
FILES = 64  # files that one batch reads

USER_DAYS = T.StructType(
    [T.StructField("user_id", DECIMAL_ID), T.StructField("event_date", T.DateType()), T.StructField("num_site_hits", T.LongType())]
)
BATCH = T.StructField("batch_id", T.LongType())
STORED_HITS = T.StructType([*WEB_EVENT_ARRIVALS.fields, BATCH])
CLOSED_DAYS = T.StructType([T.StructField("closes", T.TimestampType()), USER_DAYS["user_id"], USER_DAYS["num_site_hits"], BATCH])
CLOSINGS = T.StructType([BATCH, T.StructField("last_day", T.DateType())])
GIVEN_OUT = T.StructType([BATCH])


class OutOfOrderError(RuntimeError):
    """Rows came for days that had been given out already."""


def _instant(day: Column) -> Column:
    """The start of a day as a timestamp, the same in every time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def _in_time(open_days: int) -> Column:
    return F.to_date("arrived_at") <= F.date_add(event_day("event_time"), open_days)


def _after(day: dt.date | None) -> Column:
    """Hits of later days than ``day``; all hits without one."""
    return F.lit(True) if day is None else F.col("event_time") >= F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")


def closing_counts(hits: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Per user and day, the distinct hits: ``closes`` (the instant at which the day closes), user_id, num_site_hits."""
    closes = _instant(F.date_add(event_day("event_time"), open_days + 1)).alias("closes")
    distinct = hits.select(*WEB_EVENT_ARRIVALS.fieldNames()).distinct()
    return distinct.groupBy(closes, "user_id").agg(F.count(F.lit(1)).alias("num_site_hits"))


def _last_closed(spark: SparkSession, root: str, before: int | None = None) -> dt.date | None:
    """The last day that is closed, or was before a batch."""
    closings = read_written(spark, f"{root}/closings", CLOSINGS)
    earlier = closings if before is None else closings.where(F.col("batch_id") < before)
    return earlier.agg(F.max("last_day")).first()[0]


def _user_days(counts: DataFrame, open_days: int) -> DataFrame:
    day = F.date_from_unix_date((F.unix_seconds("closes") / 86_400).cast("int") - open_days - 1)
    return counts.select("user_id", day.alias("event_date"), "num_site_hits")


def _give_out(spark: SparkSession, root: str, open_days: int) -> None:
    """Append the days that are noted as closed but not yet as given out to ``{root}/closed_days``."""
    hits = read_written(spark, f"{root}/hits_in_time", STORED_HITS)
    closings = read_written(spark, f"{root}/closings", CLOSINGS)
    for closing in closings.join(read_written(spark, f"{root}/given_out", GIVEN_OUT), "batch_id", "left_anti").orderBy("batch_id").collect():
        closed = (F.col("batch_id") <= closing.batch_id) & _after(_last_closed(spark, root, closing.batch_id)) & ~_after(closing.last_day)
        store_batch(closing_counts(hits.where(closed), open_days), f"{root}/closed_days", closing.batch_id)
        store_batch(spark.range(1).select(F.lit(True).alias("complete")), f"{root}/given_out", closing.batch_id)


def close_days(spark: SparkSession, root: str, open_days: int = OPEN_DAYS, disorder: dt.timedelta = DISORDER) -> None:
    """Close the days that lie far enough behind the newest one and give them out."""
    closed = read_written(spark, f"{root}/closings", CLOSINGS).agg(F.max("batch_id")).first()[0]
    new = read_written(spark, f"{root}/hits_in_time", STORED_HITS).where(F.col("batch_id") > F.lit(-1 if closed is None else closed))
    batch_id, newest = new.agg(F.max("batch_id"), F.max(event_day("event_time"))).first()
    if newest is not None:
        last = max(newest - dt.timedelta(days=open_days + 1) - disorder, _last_closed(spark, root) or dt.date.min)
        store_batch(spark.range(1).select(F.lit(last).alias("last_day")), f"{root}/closings", batch_id)
    _give_out(spark, root, open_days)


def run_closed_user_days(
    spark: SparkSession,
    source_dir: str,
    root: str,
    open_days: int = OPEN_DAYS,
    disorder: dt.timedelta | None = None,
    files_per_batch: int = FILES,
) -> None:
    """Read the files that have not been read yet; append closed days to ``{root}/closed_days`` and late hits to ``{root}/late_hits``.

    Days close when all files are read, so those may come in any order. With
    ``disorder``, days close after each batch already, and files may be out of
    order by that much. Rows for days that were given out before are an error.
    """
    dropped: dict[int, int] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = batch.where(F.col("user_id").isNotNull())
        in_time, closed = hits.where(_in_time(open_days)), _last_closed(spark, root, batch_id)
        if closed is not None:
            dropped[batch_id] = in_time.where(~_after(closed)).count()
        store_batch(in_time.where(_after(closed)), f"{root}/hits_in_time", batch_id)
        known = read_written(spark, f"{root}/late_hits", STORED_HITS).where(F.col("batch_id") < batch_id).drop("batch_id")
        late = hits.where(~_in_time(open_days)).distinct().join(known, known.columns, "left_anti")
        store_batch(late, f"{root}/late_hits", batch_id)
        if disorder is not None:
            close_days(spark, root, open_days, disorder)

    run_stream(spark, source_dir, handle, f"{root}/_checkpoint", "web_event_arrivals", files_per_batch)
    close_days(spark, root, open_days, DISORDER if disorder is None else disorder)
    if any(dropped.values()):
        raise OutOfOrderError(f"files came further out of order than allowed; {sum(dropped.values())} rows were not counted")


def closed_and_open(spark: SparkSession, root: str, open_days: int = OPEN_DAYS) -> DataFrame:
    """All days so far, as if the open ones closed now: for a source that has come to its end."""
    still_open = read_written(spark, f"{root}/hits_in_time", STORED_HITS).where(_after(_last_closed(spark, root)))
    closed = read_written(spark, f"{root}/closed_days", CLOSED_DAYS).drop("batch_id")
    days = _user_days(closed.unionByName(closing_counts(still_open, open_days)), open_days)
    return days.select(*USER_DAYS.fieldNames())


def streaming_closed_user_days(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Per user and day, the hits received before the day closed, a day after its end; late hits are kept apart."""
    root = table_root or new_table_root(spark, "closed_user_days")
    run_closed_user_days(spark, data_dir, root)
    return closed_and_open(spark, root)


STREAMING_CLOSED_USER_DAYS_SQL = """
WITH hits AS (SELECT DISTINCT * FROM web_event_arrivals WHERE user_id IS NOT NULL)
SELECT user_id, CAST(event_time AS DATE) AS event_date, count(*) AS num_site_hits
FROM hits WHERE CAST(arrived_at AS DATE) <= CAST(event_time AS DATE) + 1 GROUP BY 1, 2
"""
