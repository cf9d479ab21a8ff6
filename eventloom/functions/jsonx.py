"""JSON decoding helpers built on Spark's native JSON reader.

Spark's ``from_json`` reads the first JSON value and silently ignores
anything after it.  Wrapping a text as ``{"v": <text>}`` makes the reader
check the whole text: trailing garbage, truncation or bare words then mark
the record as corrupt, while any complete JSON value parses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Trim JSON white space (not only spaces) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def wrapped(col: Column) -> Column:
    return F.concat(F.lit('{"v":'), col, F.lit("}"))


def parse_wrapped(col: Column, value_type: T.DataType) -> Column:
    """Parse the whole text as one JSON value of ``value_type``.

    Returns a struct ``(v, _corrupt)``: ``_corrupt`` is set when the text is
    not one complete JSON value (or does not fit the type).
    """
    schema = T.StructType([
        T.StructField("v", value_type),
        T.StructField(CORRUPT, T.StringType()),
    ])
    return F.from_json(wrapped(col), schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
                                              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_one_value(col: Column) -> Column:
    """Whether a text that :func:`parse_wrapped` accepts is one JSON value alone.

    The text's own braces can close the wrapper (``{...}} junk``) or add fields
    to it (``{...},"x":1``).  Neither passes as the only element of an array.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1, F.lit(False))


def json_object_text(col: Column) -> Column:
    """Compact JSON text of ``col`` when it holds one JSON object, else NULL.

    Accepts both a JSON object and the text of an object (a payload that was
    sent as a JSON string is first unwrapped by the envelope reader), and
    re-serialises it, so the two spellings give the same text.
    """
    parsed = parse_wrapped(col, T.StringType())
    text = parsed["v"]
    return F.when(parsed[CORRUPT].isNull() & text.startswith("{"), unescape_surrogates(text))


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


_SURROGATE_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _utf8_of_pair(pair: Column) -> Column:
    """The character an escaped UTF-16 surrogate pair stands for, as text."""
    hi = F.conv(F.substring(pair, 3, 4), 16, 10).cast("int")
    lo = F.conv(F.substring(pair, 9, 4), 16, 10).cast("int")
    cp = F.lit(0x10000) + F.shiftleft(hi - F.lit(0xD800), 10) + (lo - F.lit(0xDC00))

    def byte(expr: Column) -> Column:
        return F.lpad(F.hex(expr), 2, "0")

    utf8_hex = F.concat(
        byte(F.lit(0xF0).bitwiseOR(F.shiftright(cp, 18))),
        byte(F.lit(0x80).bitwiseOR(F.shiftright(cp, 12).bitwiseAND(F.lit(0x3F)))),
        byte(F.lit(0x80).bitwiseOR(F.shiftright(cp, 6).bitwiseAND(F.lit(0x3F)))),
        byte(F.lit(0x80).bitwiseOR(cp.bitwiseAND(F.lit(0x3F)))),
    )
    return F.decode(F.unhex(utf8_hex), "UTF-8")


def unescape_surrogates(col: Column) -> Column:
    """Write characters outside the Basic Multilingual Plane as themselves.

    Spark's JSON writer emits such characters (emoji, for example) as escaped
    surrogate pairs.  The text stays valid JSON either way; turning the pairs
    back into characters keeps stored payloads readable and byte-comparable
    with the producer's text.  Rows without a pair skip the work.
    """
    pairs = F.array_distinct(F.regexp_extract_all(col, F.lit(_SURROGATE_PAIR), 0))
    fixed = F.aggregate(pairs, col, lambda acc, p: F.replace(acc, p, _utf8_of_pair(p)))
    return F.when(col.contains("\\u"), fixed).otherwise(col)
