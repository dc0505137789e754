"""Active-user totals, churn, retention and estimated distinct users.

Rolling distinct counts are computed exactly without exploding each active day
into every window it belongs to. For a user's active days ``a1 < a2 < ...`` the
days on which the user counts in a ``w``-day window form the intervals
``[a_i, min(a_i + w - 1, a_{i+1} - 1)]``, which do not overlap. Each interval
adds +1 at its start and -1 after its end; summing those deltas per day and
taking a running total gives the distinct users per day. Each user's next
active day comes from its sorted day set (one shuffle from raw rows, with a
partial set per task); the daily step works on one row per calendar day, so the
only unpartitioned window runs over a table bounded by the calendar, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import DateLike, as_date, date_lit

WINDOWS = {"daily_active_users": 1, "weekly_active_users": 7, "monthly_active_users": 31}


def calendar(spark: SparkSession, start: DateLike, end: DateLike, name: str = "snapshot_date") -> DataFrame:
    """One row per day from ``start`` to ``end``."""
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name))


def user_day_sets(activity: DataFrame) -> DataFrame:
    """Per user, its distinct active days ascending, from ``(user_id, date_active)`` rows.

    A partial ``collect_set`` runs before the shuffle, so a busy user ships at
    most one set of days per task. The result is partitioned by user, which
    every later per-user step reuses.
    """
    return activity.groupBy("user_id").agg(F.array_sort(F.collect_set("date_active")).alias("_dates"))


def _with_next_day(sets: DataFrame) -> DataFrame:
    """One row per active day with the user's next active day (null after the last)."""
    return sets.select(
        "user_id",
        F.posexplode("_dates").alias("_pos", "date_active"),
        "_dates",
    ).select("user_id", "date_active", F.try_element_at("_dates", F.col("_pos") + 2).alias("_next"))


def active_totals(spark: SparkSession, activity: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct users active on each day, in the last 7 days and in the last 31 days.

    ``activity`` holds ``(user_id, date_active)`` rows, duplicates allowed. One
    row per day of ``[start, end]``; windows reaching before ``start`` hold fewer days.
    """
    e = as_date(end)
    spans = _with_next_day(user_day_sets(activity))
    deltas = [F.struct(F.col("date_active").alias("day"), *[F.lit(1).alias(n) for n in WINDOWS])]
    for name, width in WINDOWS.items():
        cover_end = F.least(F.date_add("date_active", width - 1), F.coalesce(F.date_sub("_next", 1), date_lit(e)))
        deltas.append(
            F.struct(
                F.date_add(cover_end, 1).alias("day"),
                *[F.lit(-1 if n == name else 0).alias(n) for n in WINDOWS],
            )
        )
    per_day = (
        spans.select(F.explode(F.array(*deltas)).alias("d"))
        .select("d.*")
        .groupBy("day")
        .agg(*[F.sum(n).alias(n) for n in WINDOWS])
    )
    # Deltas dated before ``start`` still count towards the running totals, so the
    # calendar is joined in full and filtered after the running sum.
    days = calendar(spark, start, end).join(
        per_day.withColumnRenamed("day", "snapshot_date"), "snapshot_date", "full"
    )
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(
        "snapshot_date",
        *[F.coalesce(F.sum(n).over(running), F.lit(0)).cast("bigint").alias(n) for n in WINDOWS],
    )
    return totals.where(F.col("snapshot_date").between(date_lit(start), date_lit(end)))


def user_churn(spark: SparkSession, activity: DataFrame, start: DateLike, end: DateLike, window: int = 31) -> DataFrame:
    """Per day ``d`` in ``[start, end]``: users monthly active on ``d - 1`` and those of
    them no longer monthly active on ``d``.

    A user leaves on ``d`` exactly when it was active on ``d - window`` and on no
    day from then through ``d``: an active day whose next active day comes more
    than ``window`` days later (or never).
    """
    spans = _with_next_day(user_day_sets(activity))
    leaves = F.date_add("date_active", window)
    churn = (
        spans.where(F.col("_next").isNull() | (F.col("_next") > leaves))
        .groupBy(leaves.alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("churned_users"))
    )
    s = as_date(start)
    prev_start = s.fromordinal(s.toordinal() - 1)
    totals = active_totals(spark, activity, prev_start, end).select(
        F.date_add("snapshot_date", 1).alias("snapshot_date"),
        F.col("monthly_active_users").alias("prev_monthly_active_users"),
    )
    out = calendar(spark, start, end).join(totals, "snapshot_date", "left").join(churn, "snapshot_date", "left")
    prev = F.coalesce("prev_monthly_active_users", F.lit(0)).cast("bigint")
    churned = F.coalesce("churned_users", F.lit(0)).cast("bigint")
    return out.select(
        "snapshot_date",
        prev.alias("prev_monthly_active_users"),
        churned.alias("churned_users"),
        F.when(prev != 0, churned / prev).cast("double").alias("churn_rate"),
    )


def user_retention(activity: DataFrame, end: DateLike, max_offset: int = 30) -> DataFrame:
    """Per first-activity cohort and day offset ``k`` in ``0..max_offset`` (on or
    before ``end``): cohort size, users active again on ``cohort + k``, and their share.

    Each user's day set gives its cohort (the first day) and its offsets in
    place, so the only shuffles after the per-user sets are small aggregates
    keyed by cohort.
    """
    sets = user_day_sets(activity).select(F.col("_dates")[0].alias("cohort_date"), "_dates")
    offsets = F.filter(
        F.transform("_dates", lambda d: F.datediff(d, F.col("cohort_date"))), lambda k: k <= max_offset
    )
    retained = (
        sets.select("cohort_date", F.explode(offsets).alias("day_offset"))
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )
    sizes = sets.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_k = F.least(F.lit(max_offset), F.datediff(date_lit(end), "cohort_date"))
    grid = sizes.where(F.col("cohort_date") <= date_lit(end)).select(
        "cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), last_k)).alias("day_offset")
    )
    retained_n = F.coalesce("retained_users", F.lit(0)).cast("bigint")
    return grid.join(retained, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        retained_n.alias("retained_users"),
        (retained_n / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def estimated_distinct(df: DataFrame, by: list, column: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``column`` per group.

    Each map task keeps one sketch per group and only sketches are shuffled, so
    even a group holding a large share of all rows costs one sketch per task. A
    sketch grows with its group's values up to ``2**lg_k`` registers; the
    relative standard deviation is about ``1 / sqrt(2**lg_k)``.
    """
    sketch = F.hll_sketch_agg(F.col(column).cast("string"), F.lit(lg_k))
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_users"))


def growth_accounting(spark: SparkSession, pairs: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per day of ``[start, end]``, every user seen so far as new, retained, resurrected, churned or dormant.

    ``pairs`` holds (user_id, date_active) rows from ``start`` on; repeats count
    once. Each active day is compared with the user's day before it, then only
    one row per day is left to sum up.
    """
    earlier = F.lag("date_active").over(Window.partitionBy("user_id").orderBy("date_active"))
    days = pairs.select("user_id", "date_active").distinct().withColumn("earlier", earlier)
    daily = days.groupBy(F.col("date_active").alias("snapshot_date")).agg(
        F.count("*").alias("active"),
        F.count_if(F.col("earlier").isNull()).alias("new_users"),
        F.count_if(F.date_diff("date_active", "earlier") == 1).alias("retained_users"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("snapshot_date"))
    counts = calendar.join(daily, "snapshot_date", "left").na.fill(0)
    by_day = Window.orderBy("snapshot_date")  # one row per calendar day
    yesterday = F.coalesce(F.lag("active").over(by_day), F.lit(0))
    counts = counts.withColumns({"yesterday": yesterday, "seen": F.sum("new_users").over(by_day)})
    churned = F.col("yesterday") - F.col("retained_users")
    return counts.select(
        "snapshot_date",
        "new_users",
        "retained_users",
        (F.col("active") - F.col("new_users") - F.col("retained_users")).alias("resurrected_users"),
        churned.alias("churned_users"),
        (F.col("seen") - F.col("active") - churned).alias("dormant_users"),
    )
