"""Exact time conversions that never depend on the session time zone.

Instants (``timestamp``) and zone-less wall-clock times (``timestamp_ntz``)
are converted through whole epoch microseconds, so whole milliseconds and
calendar dates come out exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Epoch microseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999999.
MIN_MICROS = -62_135_596_800_000_000
MAX_MICROS = 253_402_300_799_999_999

# Epoch-millisecond text: optional sign, digits, an optional fraction kept
# to the microsecond, optional surrounding white space.  Group 1 is the
# number without the white space.
MILLIS_TEXT = r"^\s*([+-]?\d+(?:\.\d*)?)\s*$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exactly."""
    by = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, by), by)


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Instant ``millis`` milliseconds after the epoch (bigint input)."""
    micros = millis.cast("decimal(38,0)") * 1000
    ok = micros.between(MIN_MICROS, MAX_MICROS)
    return F.when(ok, F.timestamp_micros(micros.try_cast("bigint")))


def epoch_millis_text_to_timestamp(text: Column) -> Column:
    """Instant from epoch-millisecond text; bad or out-of-range gives NULL.

    The text may have surrounding white space, a sign and a decimal
    fraction, which is kept to the microsecond and cut toward zero beyond
    it.  ISO date text and any other non-numeric text give NULL.  One
    regular-expression match per value; the rest is plain string slicing.
    """
    core = F.regexp_extract(text, MILLIS_TEXT, 1)
    signed = core.startswith("-") | core.startswith("+")
    unsigned = F.when(signed, core.substr(F.lit(2), F.length(core))).otherwise(core)
    whole = F.substring_index(unsigned, ".", 1).try_cast("decimal(38,0)")
    frac = F.when(unsigned.contains("."), F.substring_index(unsigned, ".", -1)).otherwise(F.lit(""))
    frac_micros = F.rpad(F.substring(frac, 1, 3), 3, "0").try_cast("bigint")
    # Below 10^15 ms the microseconds fit a bigint; anything larger is past year 9999.
    whole_ms = F.when(whole < F.lit(10**15), whole.try_cast("bigint"))
    magnitude = whole_ms * 1000 + frac_micros
    micros = F.when(core.startswith("-"), -magnitude).otherwise(magnitude)
    return F.when((core != "") & micros.between(MIN_MICROS, MAX_MICROS), F.timestamp_micros(micros))


def ntz_to_epoch_micros(wallclock: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less time read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), wallclock)


def ntz_to_epoch_millis(wallclock: Column) -> Column:
    """Epoch milliseconds of a zone-less time read as UTC, rounded down."""
    return _floor_div(ntz_to_epoch_micros(wallclock), 1000)


def utc_wallclock_to_timestamp(wallclock: Column) -> Column:
    """The instant at which UTC clocks showed ``wallclock``."""
    return F.timestamp_micros(ntz_to_epoch_micros(wallclock))


def timestamp_to_utc_wallclock(instant: Column) -> Column:
    """What UTC clocks showed at ``instant``, as a zone-less time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def timestamp_to_utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    days = _floor_div(F.unix_micros(instant), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def date_key(day: Column) -> Column:
    """Integer key ``yyyymmdd`` of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def to_timestamp_utc(value: Column, data_type) -> Column:
    """Coerce ``value`` to an instant before comparing it with a mark.

    Timestamps pass unchanged, zone-less times and ISO-8601 text without an
    offset are read as UTC, and unreadable text gives NULL.
    """
    from pyspark.sql import types as T

    if isinstance(data_type, T.TimestampType):
        return value
    if isinstance(data_type, T.TimestampNTZType):
        return utc_wallclock_to_timestamp(value)
    if isinstance(data_type, T.StringType):
        text = F.trim(value)
        has_date = text.rlike(r"^[+-]?\d{4,}")
        has_zone = text.rlike(r":\d{2}(\.\d*)?\s*([zZ]|[+-]\d{2}(:?\d{2})?)$")
        instant = F.when(has_zone, F.regexp_replace(text, r"([+-]\d{2})$", "$1:00").try_cast("timestamp")).otherwise(
            utc_wallclock_to_timestamp(text.try_cast("timestamp_ntz")))
        return F.when(has_date, instant)
    if isinstance(data_type, T.DateType):
        return utc_wallclock_to_timestamp(value.cast("timestamp_ntz"))
    raise TypeError(f"cannot read {data_type.simpleString()} as a timestamp")
