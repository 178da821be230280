"""Decoding one JSON object per message into named fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_SPACE = " \t\n\r"  # the whitespace JSON allows around values
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}


def quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """``text`` with the numbers of ``fields`` put in quotes.

    Spark's JSON reader turns a number read as text into a double first, which
    changes ``50.00`` to ``50.0`` and rounds long amounts; quoted, it stays as written.
    """
    names = "|".join(fields)
    return F.regexp_replace(text, rf'(?<!\\)("(?:{names})"[ \t\r\n]*:[ \t\r\n]*)({_NUMBER})(?=[ \t\r\n,}}])', '$1"$2"')


def parse_object(text: Column, fields: Sequence[str], numbers: Sequence[str] = ()) -> Column:
    """One ``from_json`` of ``text``: ``fields`` as text, except ``numbers`` as doubles.

    The text is parsed as the first element of an array that ends in an empty
    object.  The array has exactly two elements only if the text is one
    complete value, so a second object or anything else after the first shows.
    """
    texts = [f for f in fields if f not in numbers]
    schema = T.ArrayType(T.StructType(
        [T.StructField(f, T.DoubleType() if f in numbers else T.StringType()) for f in fields]))
    return F.from_json(F.concat(F.lit("["), quote_numbers(text, texts), F.lit(",{}]")), schema, _PARSE_OPTIONS)


def object_ok(parsed: Column, text: Column) -> Column:
    """True when ``text`` held exactly one complete JSON object.

    False for null, empty or blank text, truncated JSON, arrays, scalars and
    anything after the object.
    """
    bare = F.ltrim(text, F.lit(_JSON_SPACE))
    return F.coalesce((F.size(parsed) == 2) & bare.startswith("{"), F.lit(False))


def json_object_fields(parsed: Column, text: Column, fields: Sequence[str]) -> tuple[Column, dict[str, Column]]:
    """``(parse_ok, {field: column})`` from an array made by :func:`parse_object`.

    Fields are case-sensitive, a missing field is null, a JSON number read as
    text stays as written, a nested value is its JSON, and a field read as a
    double is null unless the JSON holds a number there.  Every field is null
    when ``parse_ok`` is false.
    """
    ok = object_ok(parsed, text)
    return ok, {f: F.when(ok, F.get(parsed, F.lit(0))[f]) for f in fields}
