"""UTC calendar parts of timestamps and epoch milliseconds.

The expressions work from epoch microseconds, so they give UTC values
whatever the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
# Epoch milliseconds of the years 1 to 9999, which Spark's timestamps cover.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division of a long by a positive constant, exact for any long.

    ``floor(value / divisor)`` goes through a double and can round up just
    below a multiple once values are large; this stays in integers.
    """
    step = F.lit(int(divisor))
    # Spark's ``div`` truncates toward zero; on an exact multiple that is the floor.
    return F.call_function("div", value - F.pmod(value, step), step)


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null when null or outside the years 1 to 9999."""
    return F.when(millis.between(_FIRST_MILLIS, _LAST_MILLIS), F.timestamp_millis(millis))


def utc_hour_floor(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of the day, 0-23, as an integer."""
    hours = floor_div(F.unix_micros(ts), _MICROS_PER_HOUR)
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def utc_day_of_week(ts: Column) -> Column:
    """UTC weekday, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(ts))


def _utc_wall_clock(ts: Column) -> Column:
    # Shift the instant so that rendering it in the session zone shows UTC.
    return F.to_utc_timestamp(ts, F.current_timezone())


def served_time_text(ts: Column) -> Column:
    """Timestamp as served to clients: 'yyyy-MM-dd HH:mm:ss+00' in UTC."""
    return F.concat(F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC without a zone; the fraction is left out when zero.

    This is the form of a producer stamp such as '2026-03-14T00:00:12.472108'.
    """
    wall = _utc_wall_clock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(wall, "SSSSSS")
    return F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))
