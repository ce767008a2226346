"""Calendar features of epoch-seconds poll times.

Readings carry their poll time as fractional epoch seconds.  All calendar
parts are derived by integer arithmetic on the whole seconds in the chosen
zone (UTC by default), so results never depend on the session time zone and
stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(seconds="timestamp") -> Column:
    """Epoch seconds as a TIMESTAMP instant, rounded to the nearest microsecond."""
    x = _col(seconds)
    return F.timestamp_micros(F.round(x * F.lit(1_000_000.0)).try_cast("long"))


def whole_seconds(seconds="timestamp") -> Column:
    """Epoch seconds with the fraction dropped (rounded down)."""
    return F.floor(_col(seconds)).cast("long")


def local_seconds(seconds="timestamp", tz: str = "UTC") -> Column:
    """Whole epoch seconds shifted to the wall clock of ``tz``."""
    s = whole_seconds(seconds)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return s
    instant = F.timestamp_seconds(s)
    offset = (F.unix_micros(F.from_utc_timestamp(instant, tz)) - F.unix_micros(instant)) / 1_000_000
    return s + offset.cast("long")


def _day_number(local: Column) -> Column:
    return F.floor(local / F.lit(SECONDS_PER_DAY)).cast("int")


def _second_of_day(local: Column) -> Column:
    return F.pmod(local, F.lit(SECONDS_PER_DAY)).cast("int")


def calendar_date(seconds="timestamp", tz: str = "UTC") -> Column:
    """Calendar date of the poll time in ``tz``."""
    return F.date_from_unix_date(_day_number(local_seconds(seconds, tz)))


def hour_of_day(seconds="timestamp", tz: str = "UTC") -> Column:
    """Hour 0-23 of the poll time in ``tz``."""
    return (_second_of_day(local_seconds(seconds, tz)) / 3600).cast("int")


def minute_of_hour(seconds="timestamp", tz: str = "UTC") -> Column:
    """Minute 0-59 of the poll time in ``tz``."""
    return (F.pmod(_second_of_day(local_seconds(seconds, tz)), F.lit(3600)) / 60).cast("int")


def day_of_week(seconds="timestamp", tz: str = "UTC") -> Column:
    """Weekday from 1 (Sunday) to 7 (Saturday); 1 January 1970 was a Thursday."""
    return (F.pmod(_day_number(local_seconds(seconds, tz)) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def weekend_flag(dow: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (a null weekday included)."""
    return F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int")


def event_time_string(seconds="timestamp", tz: str = "UTC") -> Column:
    """Poll time as 'yyyy-MM-dd HH:mm:ss', fraction dropped."""
    local = local_seconds(seconds, tz)
    sod = _second_of_day(local)
    return F.when(local.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(_day_number(local)).cast("string"),
        (sod / 3600).cast("int"), F.pmod(sod, F.lit(3600)).__truediv__(60).cast("int"),
        F.pmod(sod, F.lit(60))))


def date_parts(df, seconds="timestamp", tz: str = "UTC"):
    """Append ``year``, ``month`` and ``day`` of the poll time."""
    d = calendar_date(seconds, tz)
    return (df.withColumn("year", F.year(d))
              .withColumn("month", F.month(d))
              .withColumn("day", F.dayofmonth(d)))


def calendar_features(df, seconds="timestamp", tz: str = "UTC"):
    """Append ``hour``, ``day_of_week`` and ``is_weekend`` of the poll time."""
    return (df.withColumn("hour", hour_of_day(seconds, tz))
              .withColumn("day_of_week", day_of_week(seconds, tz))
              .withColumn("is_weekend", weekend_flag(F.col("day_of_week"))))


def cyclic_hour(df, seconds="timestamp", tz: str = "UTC"):
    """Append ``hour_sin`` and ``hour_cos``: time of day on the unit circle.

    ``h = hour + minute / 60`` (seconds ignored); the angle is ``2 pi h / 24``.
    """
    h = hour_of_day(seconds, tz) + minute_of_hour(seconds, tz) / F.lit(60.0)
    angle = F.lit(2.0 * math.pi) * h / F.lit(24.0)
    return df.withColumn("hour_sin", F.sin(angle)).withColumn("hour_cos", F.cos(angle))
