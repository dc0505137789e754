"""Following visitors over time: funnels through a site, and hits without a user."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import event_day, micros


def funnel(events: DataFrame, key: str, page: Column, ts: str, steps: list[str], within: dt.timedelta) -> DataFrame:
    """Per day of entry, how many entities reach each of ``steps``, pages to be seen one after the other.

    An entity that sees the first page on a day has reached step k if it sees
    the first k pages in order from then on, the last at most ``within`` after
    the first; other pages may lie between them. Columns: entry_date and
    ``step_1`` to ``step_n``, each a number of distinct entities.

    Every hit learns the earliest time at which the pages after it can be seen
    through: one pass backwards in time for each step, each over the results of
    the one before. No hits are paired, and all passes share one sort.
    """
    hits = events.where(F.col(key).isNotNull()).select(key, page.alias("_page"), ts)
    hits = hits.where(F.col("_page").isin(steps)).distinct().withColumn("_at", micros(ts))
    later = Window.partitionBy(key).orderBy((-F.col("_at"))).rangeBetween(Window.unboundedPreceding, -1)
    # _i_k: when steps i to k can be seen through at the earliest, if step i comes after this hit
    for length in range(1, len(steps)):
        ends = {f"_{i}_{i + length - 1}": (i, F.col("_at") if length == 1 else F.col(f"_{i + 1}_{i + length - 1}")) for i in range(1, len(steps) - length + 1)}
        hits = hits.select("*", *[F.min(F.when(F.col("_page") == steps[i], end)).over(later).alias(name) for name, (i, end) in ends.items()])
    limit = F.col("_at") + int(within.total_seconds() * 1_000_000)
    reached = [F.lit(True)] + [F.coalesce(F.col(f"_1_{k}") <= limit, F.lit(False)) for k in range(1, len(steps))]
    names = [f"step_{k + 1}" for k in range(len(steps))]
    entries = hits.where(F.col("_page") == steps[0]).groupBy(event_day(ts).alias("entry_date"), key)
    best = entries.agg(*[F.max(r).alias(name) for name, r in zip(names, reached)])
    return best.groupBy("entry_date").agg(*[F.count_if(name).alias(name) for name in names])


def attribute_hits(events: DataFrame, device: str, user: str, ts: str, name: str = "attributed_user_id") -> DataFrame:
    """Hits without a user, each with the user last seen on its device at or before it.

    Of several users at that latest time the smallest counts; without any the
    new column is null. Exact copies count once.

    Hits are dealt by device and day, so a very busy device is spread over
    its days. The user known at the start of a day comes from one row for each
    earlier day of the device.
    """
    others = [c for c in events.columns if c != user]
    known = events.where(F.col(device).isNotNull() & F.col(user).isNotNull()).withColumn("_day", event_day(ts))
    seen = F.struct(F.col(ts).alias("at"), (-F.col(user)).alias("below"))  # the greatest one is the latest, then the smallest user
    last_of_day = known.groupBy(device, "_day").agg(F.max(seen).alias("_last"))
    unknown = events.where(F.col(device).isNotNull() & F.col(user).isNull()).select(*others).distinct().withColumn("_day", event_day(ts))
    days = last_of_day.unionByName(unknown.select(device, "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy(device, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(device).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    start_of_day = days.select(device, "_day", F.max("_last").over(earlier).alias("_seen")).where(F.col("_seen").isNotNull())
    places = [
        unknown.withColumn("_hit", F.lit(True)),
        known.select(device, "_day", ts, seen.alias("_seen")).distinct(),
        start_of_day.withColumn(ts, F.col("_day").cast("timestamp_ntz")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), places)
    so_far = Window.partitionBy(device, "_day").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_latest", F.max("_seen").over(so_far)).where("_hit")
    return rows.select(*others, (-F.col("_latest.below")).cast(events.schema[user].dataType).alias(name))
