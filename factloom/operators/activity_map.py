"""Per-user maps of browser to active dates.

Events are first reduced to distinct ``(user, device, day)`` (a map-side partial
aggregate, so a busy user's many hits collapse before the shuffle), then joined
to the device listing. Maps are converted in place with ``transform_values``:
no unnesting and regrouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import event_day, yyyymmdd

DATE_MAP = "map<string,array<date>>"


def user_browser_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (user, browser): matched device-days and the distinct active dates ascending.

    ``num_events`` counts joined ``(user, device, day)`` rows, not hits; a device
    listed in two distinct rows counts twice. Unknown or null devices drop out;
    a null browser is a group of its own.
    """
    device_days = (
        events.where(F.col("user_id").isNotNull())
        .select("user_id", "device_id", event_day("event_time").alias("event_date"))
        .distinct()
    )
    listing = devices.distinct().select("device_id", "browser_type")
    joined = device_days.join(listing, "device_id", "inner")
    return joined.groupBy("user_id", "browser_type").agg(
        F.count(F.lit(1)).alias("num_events"),
        F.array_sort(F.collect_set("event_date")).alias("event_dates"),
    )


def device_browser_conflicts(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices listed with two or more distinct non-null browsers, and what they inflate.

    ``user_browser_activity`` joins each (user, device, day) to every distinct
    listing row of its device, so a device with ``num_listings`` rows counts
    each of its device-days that many times, under each listed browser. Per
    such device: its browsers (ascending), listings, distinct users and
    device-days, and ``extra_matches`` = device-days * (listings - 1).
    The listing side is aggregated to one row per device before the join, and
    the hit side is reduced to distinct triples, so no device's rows meet in
    one task unreduced.
    """
    listing = devices.distinct().groupBy("device_id").agg(
        F.array_sort(F.collect_set("browser_type")).alias("browser_types"),
        F.count(F.lit(1)).alias("num_listings"),
    )
    conflicting = listing.where(F.size("browser_types") >= 2)
    device_days = (
        events.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
        .select("user_id", "device_id", event_day("event_time").alias("event_date"))
        .distinct()
        .join(conflicting.select("device_id"), "device_id", "left_semi")
    )
    usage = device_days.groupBy("device_id").agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count(F.lit(1)).alias("num_device_days"),
    )
    return conflicting.join(usage, "device_id", "left").select(
        "device_id",
        "browser_types",
        "num_listings",
        F.coalesce("num_users", F.lit(0)).alias("num_users"),
        F.coalesce("num_device_days", F.lit(0)).alias("num_device_days"),
        (F.coalesce("num_device_days", F.lit(0)) * (F.col("num_listings") - 1)).alias("extra_matches"),
    )


def user_activity_map(browser_activity: DataFrame) -> DataFrame:
    """One row per user: ``activity`` maps each non-null browser to its ascending dates.

    Null browsers cannot be map keys and are left out; a user whose only
    matches have a null browser has no row.
    """
    entries = F.array_sort(F.collect_list(F.struct("browser_type", "event_dates")))
    return (
        browser_activity.where(F.col("browser_type").isNotNull())
        .groupBy("user_id")
        .agg(F.map_from_entries(entries).alias("activity"))
    )


def explode_activity_map(maps: DataFrame) -> DataFrame:
    """Back to one row per (user, browser) with its date list."""
    return maps.select("user_id", F.explode("activity").alias("browser_type", "date_list"))


def parse_activity_json(maps: DataFrame, column: str = "activity") -> DataFrame:
    """Parse a JSON text ``{"browser": ["YYYY-MM-DD", ...]}`` column into a map.

    A text that isn't an object of date arrays is an error; null stays null.
    """
    text = F.col(column)
    raw = F.from_json(text, "map<string,array<string>>", {"mode": "FAILFAST"})
    as_dates = F.transform_values(raw, lambda _, days: F.transform(
        days, lambda day: F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))
    ))
    sound = F.forall(F.map_values(as_dates), lambda days: days.isNotNull() & F.forall(days, lambda d: d.isNotNull()))
    wrong = F.raise_error(F.concat(F.lit("not an object of date arrays: "), text)).cast(DATE_MAP)
    return maps.withColumn(column, F.when(text.isNull() | F.coalesce(sound, F.lit(False)), as_dates).otherwise(wrong))


def explode_activity_json(maps: DataFrame) -> DataFrame:
    """One row per user and browser of maps stored as JSON text, with the dates
    ascending, as dates and as ``YYYYMMDD`` integers. A null text gives no row."""
    rows = explode_activity_map(parse_activity_json(maps)).withColumn("date_list", F.array_sort("date_list"))
    return rows.withColumn("datelist_int", F.transform("date_list", yyyymmdd))


def datelist_int(maps: DataFrame) -> DataFrame:
    """Rewrite every date in each map as a ``YYYYMMDD`` integer, order kept."""
    as_ints = F.transform_values("activity", lambda _, dates: F.transform(dates, yyyymmdd))
    return maps.select("user_id", as_ints.alias("activity"))


def merge_activity_maps(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two users' maps browser by browser, dates distinct and ascending.

    Set union is idempotent, so applying a batch twice changes nothing.
    """
    empty = F.array().cast("array<date>")
    merged = F.map_zip_with(
        F.coalesce("_old", F.create_map().cast(DATE_MAP)),
        F.coalesce("_new", F.create_map().cast(DATE_MAP)),
        lambda _, a, b: F.array_sort(F.array_union(F.coalesce(a, empty), F.coalesce(b, empty))),
    )
    return (
        old.select("user_id", F.col("activity").alias("_old"))
        .join(new.select("user_id", F.col("activity").alias("_new")), "user_id", "full")
        .select("user_id", merged.alias("activity"))
    )
