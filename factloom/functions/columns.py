"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation (higher-order array functions run
interpreted, but inside the JVM)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str

LOW_32_BITS = 0xFFFFFFFF


def as_date(value: DateLike) -> dt.date:
    """A ``datetime.date`` from a date or an ISO ``YYYY-MM-DD`` string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def day_range(start: DateLike, end: DateLike) -> list[dt.date]:
    """Every calendar day from ``start`` to ``end`` inclusive; ``start`` must not follow ``end``."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def event_day(ts: str | Column) -> Column:
    """Calendar day of a zone-free timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def ts_in_days(ts: str, start: DateLike, end: DateLike) -> Column:
    """``ts`` falls on a day from ``start`` to ``end`` inclusive.

    Written as a half-open timestamp range with zone-free bounds, so Parquet
    receives it as a pushed filter on the raw column.
    """
    lo = date_lit(start).cast("timestamp_ntz")
    hi = F.lit(as_date(end) + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def ts_on_day(ts: str, day: DateLike) -> Column:
    return ts_in_days(ts, day, day)


def month_start(day: str | Column) -> Column:
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def yyyymmdd(day: Column) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def bit_weight(shift: Column) -> Column:
    """``2 ** shift`` as a long."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))


def bits32(mask: Column) -> Column:
    """The low 32 bits of ``mask`` as a zero-padded binary string, most significant bit first."""
    return F.lpad(F.bin(mask.bitwiseAND(F.lit(LOW_32_BITS))), 32, "0")


def json_object(**fields: Column) -> Column:
    """A JSON object with the given keys in order; null values are kept as JSON null."""
    return F.to_json(F.struct(*[col.alias(name) for name, col in fields.items()]), {"ignoreNullFields": "false"})


def minutes_played(text: str | Column) -> Column:
    """``MM:SS`` as fractional minutes (float); null unless digits stand on both sides of one colon."""
    c = F.col(text) if isinstance(text, str) else text
    ok = c.rlike(r"^[0-9]+:[0-9]+$")
    mins = F.split_part(c, F.lit(":"), F.lit(1)).try_cast("double")
    secs = F.split_part(c, F.lit(":"), F.lit(2)).try_cast("double")
    return F.when(ok, mins + secs / 60.0).cast("float")


def contains_code(text: str, code: str) -> Column:
    """Case-sensitive substring test that is false, not null, for a null text."""
    return F.coalesce(F.col(text).contains(code), F.lit(False))


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
