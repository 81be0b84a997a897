"""Calendar fields of epoch seconds, read as UTC and independent of the session zone.

All fields come from integer arithmetic on the epoch value and a DATE, never
from a zone-aware TIMESTAMP, so the machine or session time zone cannot shift
an hour or a weekday. Every expression is a built-in and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (the order used for sorting weekdays).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds) -> Column:
    """The UTC calendar date of epoch seconds (floor division, so negatives work)."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds) -> Column:
    return F.year(utc_date(epoch_seconds))


def utc_hour(epoch_seconds) -> Column:
    return F.floor(F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def weekday_order(epoch_seconds) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(utc_date(epoch_seconds)) + F.lit(1)).cast("int")


def weekday_name(epoch_seconds) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, weekday_order(epoch_seconds))


def weekday_name_order(name) -> Column:
    """Monday = 1 ... Sunday = 7 for an English weekday name."""
    return (F.array_position(F.array(*[F.lit(n) for n in WEEKDAYS]), _col(name))).cast("int")


def epoch_seconds_of_ntz(ts_name: str) -> Column:
    """Whole epoch seconds (rounded down) of a TIMESTAMP_NTZ column holding UTC wall-clock time."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts_name}`)")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def add_time_features(df, ts_col: str = "timestamp"):
    """Add rating_year, hour and weekday of epoch seconds in ``ts_col``."""
    return (
        df.withColumn("rating_year", utc_year(ts_col))
        .withColumn("hour", utc_hour(ts_col))
        .withColumn("weekday", weekday_name(ts_col))
    )
