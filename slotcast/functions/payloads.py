"""Strict decoding of a slot's two free-form fields. Malformed input returns null, never raises."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slotcast.functions.json_text import TYPE_BY_FIRST_CHAR, parse, render
from slotcast.shipping import ship_package

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_SPACE = r"[ \t\r\n]*+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_STRING = rf"""(?:"(?:[^"\\\r\n]++|{_ESCAPE})*+"|'(?:[^'\\\r\n]++|{_ESCAPE})*+')"""
_STRING_LIST = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}{_SPACE}(?:,{_SPACE}|(?=\])))*+\]{_SPACE}\z"
)
_TRAILING_COMMA = rf",{_SPACE}\]{_SPACE}\z"

_LIST_PARSER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def decode_text(text: Column) -> Column:
    """Parse exactly one bracketed list of single- or double-quoted strings into an array.

    A regex validates the input because ``from_json`` accepts numbers, nulls and trailing content.
    """
    items = F.from_json(
        F.regexp_replace(text, _TRAILING_COMMA, "]"),
        "array<string>",
        _LIST_PARSER_OPTIONS,
    )
    return F.when(text.rlike(_STRING_LIST), items)


def decode_json(text: Column) -> Column:
    """Normalize exactly one JSON value to a single line, preserving string and number literals.

    Duplicate keys keep their last value. Input that Spark's parser accepts stays in the JVM.
    Rejected input may still be valid (deeply nested, very long or with duplicate keys), so it is
    reparsed in a Python UDF.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf(StringType())
    def reparse_json(texts: pa.Array) -> pa.Array:
        nodes = map(parse, texts.drop_null().to_pylist())
        lines = pa.array(
            ("" if node is None else render(node) for node in nodes), texts.type
        )
        return pc.replace_with_mask(texts, texts.is_valid(), lines)

    reparsed = reparse_json(
        F.when(parse_json_variant(text).isNull(), F.make_valid_utf8(text))
    )
    # Tabs, CRs and LFs are escaped inside JSON strings, so any raw ones are safe to strip.
    single_line = F.trim(F.regexp_replace(text, r"[\t\r\n]", ""))
    return F.when(reparsed.isNull(), single_line).when(reparsed != "", reparsed)


def parse_json_variant(text: Column) -> Column:
    """Parse exactly one JSON value as a variant. Null on duplicate keys or exceeded parser limits.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array with its own MD5 hash appended as a sentinel. The sentinel is the second
    element only if the input was exactly one value.
    """
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_type(text: Column) -> Column:
    """Return the top-level JSON type of a valid JSON string."""
    type_map = F.map_from_arrays(
        F.lit(list(TYPE_BY_FIRST_CHAR)), F.lit(list(TYPE_BY_FIRST_CHAR.values()))
    )
    return F.coalesce(type_map[F.regexp_substr(text, F.lit(r"\S"))], F.lit("number"))
