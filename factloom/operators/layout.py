"""A row order in which filters on any of several columns can skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000  # rows from which the bounds are taken; they affect the layout alone
BITS = 8  # each column is cut into 2**BITS ranges with about as many rows


def range_bounds(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """For each column, 2**BITS - 1 values that cut a sample of its rows into equal parts."""
    code = F.pmod(F.xxhash64(*columns), F.lit(1 << 30))
    share = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    rows = df.where(code < int(share * (1 << 30))).select(*columns).limit(2 * SAMPLE_ROWS).collect()
    bounds, parts = {}, 1 << BITS
    for k, column in enumerate(columns):
        values = sorted(r[k] for r in rows if r[k] is not None)
        bounds[column] = [values[len(values) * i // parts] for i in range(1, parts)] if values else []
    return bounds


def _rank(column: str, bounds: list, kind: str) -> Column:
    """How many of the sorted ``bounds`` a value reaches, by halving; 0 for null."""
    if not bounds:
        return F.lit(0)
    known = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{kind}>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(BITS))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.col(column) >= F.get(known, at + step - 1), at + step).otherwise(at)
    )


def interleaved(df: DataFrame, columns: list[str], name: str = "_order") -> DataFrame:
    """``df`` with a number that takes the bits of all columns' ranks in turn, the highest first.

    Rows with numbers close to each other are close in every one of the columns.
    """
    bounds = range_bounds(df, columns)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    ranked = df.select("*", *[_rank(c, bounds[c], kinds[c]).alias(f"_rank_{k}") for k, c in enumerate(columns)])
    bits = [
        F.shiftleft(F.shiftright(f"_rank_{k}", bit).bitwiseAND(F.lit(1)), bit * len(columns) + len(columns) - 1 - k)
        for k in range(len(columns)) for bit in range(BITS)
    ]
    order = bits[0]
    for bit in bits[1:]:
        order = order.bitwiseOR(bit)
    return ranked.withColumn(name, order).drop(*[f"_rank_{k}" for k in range(len(columns))])


def write_clustered(df: DataFrame, path: str, columns: list[str], files: int | None = None) -> None:
    """Store ``df`` so that each file spans a small range of every one of ``columns``.

    Parquet keeps the least and greatest value of each column in a file, so a
    search for one value reads only the files whose range holds it. ``files``
    defaults to what Spark makes of the size. Frequent values are split over
    several files. Storing again replaces the table.
    """
    rows = interleaved(df, columns)
    order = ["_order", *[c for c in columns]]
    dealt = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("_order").write.mode("overwrite").parquet(path)
