"""Byte decoding and strict parsing of numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer: optional sign, digits, an optional decimal fraction that is
# cut off, and optional surrounding white space.  Group 1 is the signed
# whole part.
INTEGER_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"

# A decimal or exponent number with optional surrounding white space.
# Group 1 is the number without the white space.
DOUBLE_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast(T.StringType()))


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse integer text strictly; anything else, or overflow, gives NULL.

    A decimal fraction is cut toward zero, so ``" 7 "`` gives 7 and ``1.5``
    gives 1, while ``abc``, ``1e3`` and the empty text give NULL.  One
    regular-expression match per value: an empty group means no match.
    """
    whole = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(whole != "", whole.try_cast(type_name))


def parse_double(text: Column) -> Column:
    """Parse decimal or exponent number text; anything else gives NULL."""
    core = F.regexp_extract(text, DOUBLE_TEXT, 1)
    return F.when(core != "", core.try_cast(T.DoubleType()))


def parse_by_type(text: Column, data_type: T.DataType) -> Column:
    """Parse message text into ``data_type`` without ever failing.

    Integral types follow :func:`parse_integer`, fractional ones
    :func:`parse_double`, timestamps are epoch milliseconds and text passes
    unchanged.
    """
    from tidemark.functions.time import epoch_millis_text_to_timestamp

    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return parse_double(text).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return parse_double(text).try_cast(data_type)
    if isinstance(data_type, T.TimestampType):
        return epoch_millis_text_to_timestamp(text)
    if isinstance(data_type, T.StringType):
        return text
    raise TypeError(f"no text parser for {data_type.simpleString()}")
