"""Deduplication of raw rows.

* ``dedupe_rows``: one copy of each identical row (nulls compare equal). This is
  a hash aggregate on all columns with a map-side partial step, so exact copies
  collapse before the shuffle and a hot key cannot pile up in one task: the
  shuffle key is the whole row.
* ``dedupe_in_ranges``: the same rows, dealt out for a clustered write by the
  one shuffle that also brings copies together.
* ``dedupe_by_key``: one row per key with a *total* order choosing the survivor,
  so a re-run and an independent SQL check keep the same row. ``row_number() = 1``
  becomes a window group limit, applied per partition before the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.checks import duplicate_keys

__all__ = ["dedupe_rows", "dedupe_in_ranges", "dedupe_by_key", "dedupe_alike", "duplicate_keys", "survivor_order"]

SAMPLE_ROWS = 100_000  # rows in which crowded values are looked for; they affect the plan alone
CROWDED = 50  # sampled rows from which a value counts as crowded
ROWS_PER_TASK = 500_000  # bounds what a task holds while it drops copies


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column."""
    return df.distinct()


def dedupe_in_ranges(df: DataFrame, column: str) -> DataFrame:
    """One row per distinct row, range-partitioned on ``column``, then the other columns.

    A range holds all copies of its rows, so they are dropped where they arrive
    and each row is shuffled once. No range can split the copies of one row:
    where very many rows share a value of ``column``, copies collapse map-side
    before they are dealt out.
    """
    rows, code = df.count(), F.xxhash64(column)
    sample = df.select(code.alias("code")).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=0)
    often = sample.groupBy("code").count().where(F.col("count") >= CROWDED)
    crowded = [r["code"] for r in often.collect()]  # about SAMPLE_ROWS / CROWDED at most
    if crowded:
        df = df.where(~code.isin(crowded)).unionByName(dedupe_rows(df.where(code.isin(crowded))))
    order = [F.col(c) for c in [column, *[c for c in df.columns if c != column]]]
    tasks = rows // ROWS_PER_TASK
    enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(*order) if enough else df.repartitionByRange(tasks, *order)).distinct()


def survivor_order(df: DataFrame, keys: list[str]) -> list[Column]:
    """All non-key columns ascending, nulls first: a total order on distinct rows."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order_by`` (default: the smallest row)."""
    order_by = order_by or survivor_order(df, keys)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedupe_alike(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    Any copy gives the same values, so a cheap first-value aggregate suffices;
    it is partial-aggregated before the shuffle.
    """
    return df.dropDuplicates(keys)
