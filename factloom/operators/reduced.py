"""Reduced facts: one row per entity, month and metric holding a day-indexed array.

Element ``i`` (1-based) of a month array is the value on day ``i`` of that month,
0 when idle. Values are *placed by day of month*, never appended, so re-running
or skipping a day cannot shift an array.

``count_arrays`` builds hit arrays for a span from raw rows in one aggregate
(31 conditional counts per entity and month). ``reduce_range`` builds arrays
from any daily values: they are gathered per (entity, month) into a day ->
value map (at most 31 entries), and the dense array is generated from it with
``transform(sequence(...))``. ``reduce_step`` advances stored month arrays by
one day for incremental runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DateLike, as_date, date_lit, event_day, month_start, ts_in_days

SITE_HITS = "site_hits"


def user_daily_hits(events: DataFrame, by_day: bool = True) -> DataFrame:
    """Per user and day, the number of raw hits (repeats counted).

    ``by_day=False`` groups by user only, for rows of a single day: the
    aggregate is then partitioned by the user alone, which a following join
    on the user reuses without another shuffle.
    """
    keys = ["user_id", event_day("event_time").alias("event_date")] if by_day else ["user_id"]
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("num_site_hits"))
    )


def host_daily_metrics(events: DataFrame, by_day: bool = True) -> DataFrame:
    """Per host and day, after dropping rows missing a user, device or host and
    exact repeats: ``site_hits`` and exact ``distinct_users``. ``by_day=False``
    groups by host only, for rows of a single day."""
    clean = events.where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull() & F.col("host").isNotNull()
    ).distinct()
    keys = ["host", event_day("event_time").alias("event_date")] if by_day else ["host"]
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("site_hits"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def _month_length(month: Column, end: DateLike) -> Column:
    """Days of ``month`` up to ``end``: a full month, or the processed part of the last one."""
    last = F.least(F.last_day(month), date_lit(end))
    return F.datediff(last, month) + 1


def _dense(values: Column, length: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), length), lambda i: F.coalesce(F.try_element_at(values, i), F.lit(0.0).cast("float")))


def reduce_range(
    daily: DataFrame,
    key: str,
    day: str,
    values: dict[str, str],
    start: DateLike,
    end: DateLike,
    metric_name: str = SITE_HITS,
) -> DataFrame:
    """Month arrays from daily rows ``(key, day, value columns...)`` over ``[start, end]``.

    ``values`` maps output array names to daily value columns. Arrays of a month
    run to its last day, or to ``end`` in the month holding ``end``. Columns:
    ``key, month_start, metric_name, *values``.
    """
    s, e = as_date(start), as_date(end)
    in_range = daily.where(F.col(day).between(date_lit(s), date_lit(e)))
    dom = F.dayofmonth(day)
    aggs = [
        F.map_from_entries(F.collect_list(F.struct(dom, F.col(src).cast("float")))).alias(f"_m_{name}")
        for name, src in values.items()
    ]
    per_month = in_range.groupBy(key, month_start(day).alias("month_start")).agg(*aggs)
    length = _month_length(F.col("month_start"), e)
    return per_month.select(
        key,
        "month_start",
        F.lit(metric_name).alias("metric_name"),
        *[_dense(F.col(f"_m_{name}"), length).alias(name) for name in values],
    )


def count_arrays(
    events: DataFrame,
    key: str,
    ts: str,
    start: DateLike,
    end: DateLike,
    metric_name: str = SITE_HITS,
    column: str = "metric_array",
) -> DataFrame:
    """Month arrays of raw row counts per entity, straight from event rows.

    One aggregate per (entity, month) holds 31 conditional counts, one per day
    of the month, so there is a single shuffle and the partial aggregate before
    it turns any number of an entity's rows into one row per task. Arrays run
    to the month's last day, or to ``end`` in the month holding ``end``.
    """
    s, e = as_date(start), as_date(end)
    rows = events.where(F.col(key).isNotNull() & ts_in_days(ts, s, e))
    dom = F.dayofmonth(event_day(ts))
    counts = F.array(*[F.count_if(dom == i) for i in range(1, 32)])
    per_month = rows.groupBy(key, month_start(event_day(ts)).alias("month_start")).agg(counts.alias("_counts"))
    length = _month_length(F.col("month_start"), e)
    dense = F.slice(F.transform("_counts", lambda c: c.cast("float")), 1, length)
    return per_month.select(key, "month_start", F.lit(metric_name).alias("metric_name"), dense.alias(column))


def place_value(array: Column, position: Column, value: Column) -> Column:
    """``array`` with element ``position`` set to ``value``, zero-padded up to it."""
    arr = F.coalesce(array, F.array().cast("array<float>"))
    size = F.size(arr)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(size, position)),
        lambda i: F.when(i == position, value.cast("float"))
        .when(i <= size, F.element_at(arr, i))
        .otherwise(F.lit(0.0).cast("float")),
    )


def reduce_step(
    state: DataFrame,
    daily: DataFrame,
    key: str,
    day: DateLike,
    values: dict[str, str],
    metric_name: str = SITE_HITS,
) -> DataFrame:
    """Advance the month arrays of ``day``'s month by one day.

    ``state`` holds that month's rows for ``metric_name`` (``key``, and the array
    columns named in ``values``); ``daily`` the day's values per entity. Every
    array gets the day's value at position day-of-month (0 for a known idle
    entity); an entity new to the month is zero-padded first. A repeated day
    replaces its element, so arrays never grow past the latest day.
    """
    d = as_date(day)
    pos = F.lit(d.day)
    today = daily.select(key, *[F.col(src).alias(f"_v_{name}") for name, src in values.items()])
    prev = state.select(key, *[F.col(name).alias(f"_a_{name}") for name in values])
    merged = prev.join(today, key, "full")
    return merged.select(
        key,
        F.lit(d.replace(day=1)).alias("month_start"),
        F.lit(metric_name).alias("metric_name"),
        *[
            place_value(F.col(f"_a_{name}"), pos, F.coalesce(F.col(f"_v_{name}"), F.lit(0))).alias(name)
            for name in values
        ],
    )


def array_length_histogram(reduced: DataFrame, column: str = "metric_array") -> DataFrame:
    """Rows per (month, array length): one length per month in a correct build."""
    return reduced.groupBy("month_start", F.size(column).cast("int").alias("array_length")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def array_length_pairs(reduced: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row's array lengths side by side."""
    return reduced.select(key, "month_start", *[F.size(c).cast("int").alias(f"{c}_length") for c in columns])


def sum_metric_arrays(reduced: DataFrame, first_n: int = 3, column: str = "metric_array") -> DataFrame:
    """Element-wise sums of the first ``first_n`` elements across entities, per
    (metric, month); an element no array reaches is null."""
    sums = [F.sum(F.try_element_at(column, F.lit(i))).cast("double") for i in range(1, first_n + 1)]
    return reduced.groupBy("metric_name", "month_start").agg(F.array(*sums).alias("total_metric"))


def expand_to_daily(summed: DataFrame, column: str = "total_metric", value_name: str = "total_daily_hits") -> DataFrame:
    """One dated row per array element: ``month_start + position - 1``."""
    return summed.select(
        "metric_name", "month_start", F.posexplode(column).alias("_pos", value_name)
    ).select("metric_name", "month_start", value_name, F.date_add("month_start", F.col("_pos")).alias("daily_date"))
