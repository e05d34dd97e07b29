"""Strict parsing of JSON held in text columns, as Column expressions.

Spark's JSON readers stop after the first complete value and ignore whatever follows it, so
``{"global":"A=b"} trailing`` would parse. A dashboard that reads such text with a strict parser
sees an invalid document instead. ``single_document`` restores strictness without leaving the JVM:

* The text is parsed wrapped as ``[text]`` into an array. Trailing text then sits inside the array
  and breaks it, unless it starts with ``]`` (closing the array early) or adds more elements
  (caught by requiring exactly one element).
* Trailing text that starts with ``]`` is caught by a second parse of ``{"v":text}``, where a
  ``]`` right after the value is a syntax error. That second parse only runs when the text
  contains a ``]`` at all.

The reader options match a strict parser: double quotes only, no raw control characters inside
strings; ``NaN`` and ``Infinity`` are accepted and a repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "true",
}

_CORRUPT = "_corrupt_record"


def _wrapped(text: Column, value_type: str) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{value_type}>", STRICT_OPTIONS)


def _closes_cleanly(text: Column) -> Column:
    """False only when text holds a ``]`` that ends the document early (see the module notes)."""
    closed = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        f"struct<{_CORRUPT}:string>",
        {**STRICT_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT},
    )
    return ~text.contains("]") | closed[_CORRUPT].isNull()


def with_single_document(df: DataFrame, text: str, value_type: str, out: str) -> DataFrame:
    """Add column ``out``: ``text`` parsed as exactly one JSON document of ``value_type``.

    The parse is its own projection and its result is referenced twice afterwards, so the
    optimizer keeps one parse per row instead of inlining it into every consumer.
    """
    arr, ok = f"__{out}_array", f"__{out}_closed"
    return (
        df.withColumn(arr, _wrapped(F.col(text), value_type))
        .withColumn(ok, _closes_cleanly(F.col(text)))
        .withColumn(out, F.when((F.size(F.col(arr)) == 1) & F.col(ok), F.get(F.col(arr), 0)))
        .drop(arr, ok)
    )


def single_document(text: Column, value_type: str) -> Column:
    """Parse ``text`` as exactly one JSON document of ``value_type`` (a Spark type string).

    Returns NULL for NULL, empty, malformed or truncated text and for text followed by anything
    but white space. A JSON ``null`` document also yields NULL.
    """
    wrapped = _wrapped(text, value_type)
    return F.when((F.size(wrapped) == 1) & _closes_cleanly(text), F.get(wrapped, 0))


def is_json_string(value: Column) -> Column:
    """True when a variant value holds a JSON string (not an object, array, number or null)."""
    return F.schema_of_variant(value) == F.lit("STRING")
