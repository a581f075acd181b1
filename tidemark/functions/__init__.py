"""Column functions: byte decoding, strict number parsing, time conversion
and JSON encoding.  All are built from Spark's own expressions, so they run
inside whole-stage code generation and never depend on the session's time
zone or strict-cast (ANSI) setting."""

from tidemark.functions.text import (
    decode_utf8, parse_double, parse_integer, parse_by_type,
)
from tidemark.functions.time import (
    epoch_millis_text_to_timestamp, epoch_millis_to_timestamp,
    ntz_to_epoch_micros, ntz_to_epoch_millis, timestamp_to_utc_date,
    timestamp_to_utc_wallclock, utc_wallclock_to_timestamp, to_timestamp_utc,
    date_key,
)
from tidemark.functions.json import with_json_fields, json_object

__all__ = [
    "decode_utf8", "parse_double", "parse_integer", "parse_by_type",
    "epoch_millis_text_to_timestamp", "epoch_millis_to_timestamp",
    "ntz_to_epoch_micros", "ntz_to_epoch_millis", "timestamp_to_utc_date",
    "timestamp_to_utc_wallclock", "utc_wallclock_to_timestamp",
    "to_timestamp_utc", "date_key", "with_json_fields", "json_object",
]
