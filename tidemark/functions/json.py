"""JSON parsing and encoding of flat message records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# A code point that Unicode reserves for internal use; marks quoted numbers.
_MARK = "\ufdd0"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WHOLE = r"-?[0-9]++(?![.eE])"
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+(?:[,}\]]|\z))"
# All that precedes a number with a fraction or exponent, then that number.
_NEXT_FRACTION = rf'(?s)\G((?:{_STRING}|{_WHOLE}|[^"0-9-])*+)({_FRACTION})'


def _quoted_fractions(text: Column) -> Column:
    """JSON text with its fractional numbers as marked strings.

    The JSON reader turns such numbers into doubles, which changes their
    text; strings it leaves alone.  Malformed text stays malformed.
    """
    return F.regexp_replace(text, F.lit(_NEXT_FRACTION), F.lit(f'$1"{_MARK}$2"'))


def _unquoted_fractions(value: Column) -> Column:
    """A member's text with marked numbers as they were written, nested ones too."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}([^"]*)"?', "$1")).otherwise(value)


def with_json_fields(df: DataFrame, text: Column, schema: T.StructType,
                     keep: Sequence[str | Column] = ("*",), prefix: str = "") -> DataFrame:
    """Add one text column per field of the JSON object in ``text``.

    Members are matched by exact name; other members are ignored and
    missing ones are NULL.  A string member gives its decoded text and any
    other value its JSON text (numbers as written).  NULL, empty, malformed and non-object text
    give NULL in every field, and ``_corrupt_record`` holds the text when it
    is present but not a JSON object.

    The text is parsed once, in its own projection, and the fields are
    taken from that result in the next one.
    """
    # As the only element of an array, an object with anything after it is malformed.
    alone = F.from_json(F.concat(F.lit("["), _quoted_fractions(text), F.lit("]")), T.ArrayType(schema),
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = df.select(*keep, text.alias("_json_text"), alone.alias("_json_all"))
    parsed = parsed.withColumn("_json", F.when(F.size("_json_all") == 1, F.get("_json_all", F.lit(0)))).drop("_json_all")
    bad = F.col("_json").isNull()
    text_col = F.col("_json_text")
    corrupt = F.when(text_col.isNotNull() & (F.trim(text_col) != "") & bad, text_col)
    out = parsed.select("*", *[F.when(~bad, _unquoted_fractions(F.col(f"_json.{f.name}"))).alias(prefix + f.name)
                               for f in schema.fields],
                        corrupt.alias(prefix + CORRUPT_FIELD))
    return out.drop("_json", "_json_text")


def json_object(*columns: Column | str) -> Column:
    """JSON object text of the given columns, writing NULL as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_members(text: Column, inside: str | None = None) -> Column:
    """Members of the JSON object in ``text``, in order, as structs (key, value).

    Keys and values are texts as in :func:`with_json_fields`; a key that is
    repeated comes repeatedly.  With ``inside`` the members are those of the
    object that the member of that name holds.  NULL if there is no such
    object.
    """
    members = T.MapType(T.StringType(), T.StringType())
    schema = members if inside is None else T.StructType([T.StructField(inside, members)])
    alone = F.get(F.from_json(F.concat(F.lit("["), _quoted_fractions(text), F.lit("]")), T.ArrayType(schema),
                              {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}), F.lit(0))
    found = F.map_entries(alone if inside is None else alone[inside])
    return F.transform(found, lambda m: F.struct(m.key.alias("key"), _unquoted_fractions(m.value).alias("value")))
