"""32-bit activity masks folded from a snapshot's date list.

The mask is computed in place with ``aggregate`` over each entity's
``dates_active`` array: no cross join with a calendar and no regrouping, so it
is a map-only step after the snapshot.

Two anchors:

* ``"today"``: a day of age ``a`` (``as_of - day``) weighs ``2 ** (31 - a)``, so
  the leftmost of 32 bits is the as-of day and the rightmost is always 0 for a
  31-day window. The weights' sum equals their OR.
* ``"yesterday"``: weights ``2 ** (32 - a)``. The as-of day weighs ``2 ** 32`` and
  falls outside the 32-bit string, so the leftmost bit is the day before; the
  integer sum still includes ``2 ** 32``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DateLike, LOW_32_BITS, bit_weight, bits32, date_lit

# Bit tests on a "today"-anchored mask: the as-of day alone, the last seven days.
DAILY_BIT = 0x80000000
WEEKLY_BITS = 0xFE000000

ANCHOR_SHIFT = {"today": 31, "yesterday": 32}


def _shift(anchor: str) -> int:
    if anchor not in ANCHOR_SHIFT:
        raise ValueError(f"anchor must be one of {sorted(ANCHOR_SHIFT)}")
    return ANCHOR_SHIFT[anchor]


def _age(as_of: DateLike, day: Column) -> Column:
    return F.datediff(date_lit(as_of), day)


def activity_bit_values(calendar: DataFrame, as_of: DateLike, anchor: str = "today") -> DataFrame:
    """Each calendar row's weight in the mask, as an integer and a 32-character bit string."""
    shift = _shift(anchor)
    age = _age(as_of, F.col("series_date"))
    value = F.when(F.col("is_active"), bit_weight(F.lit(shift) - age)).otherwise(F.lit(0).cast("long"))
    return calendar.withColumn("bit_value", value).withColumn("bit_string", bits32(F.col("bit_value")))


def activity_mask(snapshot: DataFrame, key: str, as_of: DateLike, days: int = 31, anchor: str = "today") -> DataFrame:
    """Per entity: ``mask_value`` (sum of weights), ``mask_bits`` (their OR, 32 bits) and ``bits_set``.

    Only dates of age ``0 .. days - 1`` count. ``days`` may not exceed 32.
    """
    if not 1 <= days <= 32:
        raise ValueError("days must be between 1 and 32")
    shift = _shift(anchor)
    in_window = F.filter("dates_active", lambda d: (_age(as_of, d) >= 0) & (_age(as_of, d) < days))
    zero = F.lit(0).cast("long")

    def weight(d: Column) -> Column:
        return bit_weight(F.lit(shift) - _age(as_of, d))

    total = F.aggregate(in_window, zero, lambda acc, d: acc + weight(d))
    ored = F.aggregate(in_window, zero, lambda acc, d: acc.bitwiseOR(weight(d)))
    low = ored.bitwiseAND(F.lit(LOW_32_BITS))
    return snapshot.select(
        key,
        total.alias("mask_value"),
        bits32(low).alias("mask_bits"),
        F.bit_count(low).cast("int").alias("bits_set"),
    )


def activity_flags(mask: DataFrame) -> DataFrame:
    """Monthly (any bit), weekly (any of the leftmost seven) and daily (leftmost) activity
    of a ``"today"``-anchored mask (whose sum equals its OR); most active first."""
    bits = F.col("mask_value")
    return mask.select(
        *[c for c in mask.columns if c != "mask_value"],
        (bits != 0).alias("monthly_active"),
        (bits.bitwiseAND(F.lit(WEEKLY_BITS)) != 0).alias("weekly_active"),
        (bits.bitwiseAND(F.lit(DAILY_BIT)) != 0).alias("daily_active"),
    ).orderBy(F.col("bits_set").desc(), mask.columns[0])  # the key splits rows with the same count over tasks
