"""Key and label checks that stand in for primary keys and enum types.

Each check returns a DataFrame of violations, so it can be reported, and an
``assert_*`` twin raises before a table is written. Checks project only the
columns they test, so Catalyst prunes everything else from the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TableCheckError(ValueError):
    """Raised when a table about to be written breaks its key or label rules."""


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def key_violations(df: DataFrame, keys: list[str], count_name: str = "num_rows") -> DataFrame:
    """Key values that repeat or hold a null part, with their number of rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) > 1) | any_null)
    )


def assert_key(df: DataFrame, keys: list[str], table: str) -> None:
    """Fail when ``keys`` repeat or hold a null in ``df``."""
    bad = key_violations(df.select(*keys), keys).limit(5).collect()
    if bad:
        raise TableCheckError(f"{table}: key {keys} repeats or is null, e.g. {[r.asDict() for r in bad]}")


def label_violations(df: DataFrame, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose ``column`` is null or outside ``allowed``."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(*allowed))


def assert_labels(df: DataFrame, columns: list[str], allowed: list[str], table: str) -> None:
    """Fail when any of ``columns`` holds a label outside ``allowed``."""
    for column in columns:
        bad = label_violations(df.select(column), column, allowed).limit(5).collect()
        if bad:
            raise TableCheckError(f"{table}: {column} outside {allowed}, e.g. {[r[0] for r in bad]}")
