"""Review feedback: from the raw JSON text of an ad to an error label and a message.

The feedback column holds a JSON object such as ``{"global": "Policy=Not allowed."}``. Only a
string under the case-sensitive key ``global`` that contains ``=`` yields a label: the text is
split at the first ``=``, both sides are stripped of Unicode white space, and the label then loses
ASCII digits and the characters ``( ) [ ] { } .`` without being stripped again, so it may be empty
or keep inner or outer blanks. Any other input yields NULL for both parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.json_text import is_json_string, single_document, with_single_document

# The characters a Unicode-aware strip removes from both ends: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Characters deleted from a label: the ASCII digits and ( ) [ ] . { }
LABEL_NOISE = "0123456789()[].{}"


def feedback_text(feedback: Column) -> Column:
    """The string stored under ``global`` in a strictly valid feedback object, else NULL."""
    doc = single_document(feedback, "struct<global:variant>")
    value = doc["global"]
    return F.when(is_json_string(value), value.cast("string"))


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def clean_label(label: Column) -> Column:
    return F.translate(label, LABEL_NOISE, "")


def split_label(text: Column) -> tuple[Column, Column]:
    """Split at the first ``=`` into the cleaned label and the stripped message; NULLs without one."""
    parts = F.when(text.contains("="), F.split(text, "=", 2))
    return clean_label(strip_whitespace(F.get(parts, 0))), strip_whitespace(F.get(parts, 1))


def label_and_message(feedback: Column) -> tuple[Column, Column]:
    """Return the ``(Error, message)`` pair of Column expressions for a feedback column."""
    return split_label(feedback_text(feedback))


def parse_feedback(df: DataFrame, column: str, label: str = "Error", message: str = "message") -> DataFrame:
    """Add ``label`` and ``message`` columns parsed from ``column``; every row is kept.

    Each step is its own projection whose result the next step references more than once, so the
    optimizer keeps one JSON parse per row. The pair leaves through a one-element generator:
    predicates on it (such as "has a label") cannot be pushed below a generator, so a filter never
    inlines, and so repeats, the parse.
    """
    doc, value, text, parts = "__feedback_doc", "__feedback_value", "__feedback_text", "__feedback_parts"
    staged = (
        with_single_document(df, column, "struct<global:variant>", doc)
        .withColumn(value, F.col(doc)["global"])
        .withColumn(text, F.when(is_json_string(F.col(value)), F.col(value).cast("string")))
        .withColumn(parts, F.when(F.col(text).contains("="), F.split(F.col(text), "=", 2)))
    )
    pair = F.struct(
        clean_label(strip_whitespace(F.get(F.col(parts), 0))).alias(label),
        strip_whitespace(F.get(F.col(parts), 1)).alias(message),
    )
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(pair)))
