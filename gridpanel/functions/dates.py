"""Column expressions for dates and times.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: clock times are
taken from epoch microseconds and offsets are added to calendar dates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpanel.functions.numeric import col_of

# A run of exactly eight digits with no digit on either side (YYYYMMDD).
DATE_RUN_PATTERN = r"(?<![0-9])([0-9]{8})(?![0-9])"
# ISO start time ending in Z, optionally with one to six fraction digits.
ISO_START_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"
# CF-style time units: '<days|hours> since <date>[ <time>]'.
TIME_UNITS_PATTERN = r"^\s*(days|hours|minutes|seconds)\s+since\s+([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?))?"

_SECONDS_PER_UNIT = {"days": 86400.0, "hours": 3600.0, "minutes": 60.0, "seconds": 1.0}
MICROS_PER_DAY = 86_400_000_000


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def date_from_filename(path: Column | str) -> Column:
    """Observation date from a file name, or NULL.

    The first eight-digit run with no neighbouring digit is read as YYYYMMDD
    and kept only if it is a real calendar date; no later run is tried, and a
    longer digit run never yields a date.
    """
    digits = F.regexp_extract(base_name(path), DATE_RUN_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def year_from_name(path: Column | str) -> Column:
    """The first four consecutive digits of the base name as a year, or NULL."""
    digits = F.regexp_extract(base_name(path), r"([0-9]{4})", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def date_from_frame(path: Column | str, frame: Column | str) -> Column:
    """1 January of the name's year plus ``frame`` days (frame 0 is 1 January)."""
    year = year_from_name(path)
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), col_of(frame).cast("int"))


def decode_time_offsets(offset: Column | str, units: Column | str) -> Column:
    """Calendar date of ``offset`` counted in CF ``units`` (standard calendar).

    The offset keeps its fraction and the sum is truncated to the day, so
    ``0.375 days since 1900-01-01 00:00:00`` is 1900-01-01.  Unknown units give
    NULL.
    """
    units = col_of(units)
    unit = F.lower(F.regexp_extract(units, TIME_UNITS_PATTERN, 1))
    base_date = F.try_to_date(F.nullif(F.regexp_extract(units, TIME_UNITS_PATTERN, 2), F.lit("")),
                              "y-M-d")
    clock = F.regexp_extract(units, TIME_UNITS_PATTERN, 3)
    parts = F.split(clock, ":")
    clock_seconds = F.when(
        clock == F.lit(""), F.lit(0.0)
    ).otherwise(
        parts.getItem(0).cast("double") * 3600.0
        + F.coalesce(F.get(parts, 1).cast("double"), F.lit(0.0)) * 60.0
        + F.coalesce(F.get(parts, 2).cast("double"), F.lit(0.0))
    )
    per_unit = F.when(unit == "days", F.lit(_SECONDS_PER_UNIT["days"]))
    for name in ("hours", "minutes", "seconds"):
        per_unit = per_unit.when(unit == name, F.lit(_SECONDS_PER_UNIT[name]))
    seconds = clock_seconds + col_of(offset) * per_unit
    days = F.floor(seconds / F.lit(86400.0)).cast("int")
    return F.date_add(base_date, days)


def granule_start_time(text: Column | str) -> Column:
    """UTC timestamp of an ISO start time ending in 'Z', else NULL."""
    text = col_of(text)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return F.when(text.rlike(ISO_START_PATTERN), parsed)


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since UTC midnight of a timestamp."""
    return F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_DAY))


def clock_micros(clock: str) -> int:
    """'HH:MM:SS[.ffffff]' as microseconds since midnight (driver-side constant)."""
    hh, mm, ss = clock.split(":")
    return int(round((int(hh) * 3600 + int(mm) * 60 + float(ss)) * 1_000_000))


def location_key(lat: Column | str, lon: Column | str) -> Column:
    """'<lat>_<lon>' with exactly four decimals each, e.g. '20.1000_85.0500'."""
    fmt = "decimal(12,4)"
    return F.concat_ws("_", col_of(lat).cast(fmt).cast("string"),
                       col_of(lon).cast(fmt).cast("string"))


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """Year, month, day of year and the seasonal sine and cosine of a date."""
    date = col_of(date)
    doy = F.dayofyear(date)
    angle = F.lit(2.0 * math.pi) * doy / F.lit(365.25)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "doy": doy,
        "doy_sin": F.sin(angle),
        "doy_cos": F.cos(angle),
    }
