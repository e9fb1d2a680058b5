"""Expressions for CSV validation, parsing and type inference.

Spark's CSV reader silently accepts malformed input: an unclosed quote consumes the rest of the
file, and extra fields are dropped. Such files must be rejected entirely, so they are validated
against the CSV grammar. All regex quantifiers are possessive, which keeps matching linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysift.functions.basics import evaluate_once

# Field values parsed as null, in addition to the empty string.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_DOCUMENT = rf"\A{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n{_RECORD})*+\z"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}(?:\r?\n)*+(?!\z)({_RECORD})"
_NEXT_FIELD = rf"\G,({_FIELD})"

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def ends_inside_quotes(content: Column, starts_inside: bool = False) -> Column:
    """Return whether a chunk of complete CSV lines ends inside a quoted field."""
    return ~(F.concat(F.lit('"'), content) if starts_inside else content).rlike(
        _DOCUMENT
    )


def split_rows(content: Column) -> Column:
    """Split CSV content into records, each an array of raw fields for :func:`field_value`.

    A leading byte-order mark and empty lines are skipped.
    """
    return F.transform(
        F.regexp_extract_all(content, F.lit(_NEXT_RECORD)),
        lambda record: F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_NEXT_FIELD)
        ),
    )


def extract_header(rows: Column) -> Column:
    """Return the column names from the first row, or null if there are no rows."""
    return F.transform(F.get(rows, 0), _unquote_field)


def max_field_count(rows: Column) -> Column:
    """Return the maximum number of fields in any row."""
    return F.array_max(F.transform(rows, F.size))


def defect(has_unclosed_quote: Column, header: Column, n_fields: Column) -> Column:
    """Return the first matching error (``open_quote``, ``empty``, ``extra_fields``), or null."""
    return (
        F.when(has_unclosed_quote, "open_quote")
        .when(header.isNull(), "empty")
        .when(n_fields > F.size(header), "extra_fields")
    )


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if it is empty or a missing-value marker."""
    return evaluate_once(
        _unquote_field(field),
        lambda value: F.when(~value.isin("", *MISSING_MARKERS), value),
    )


def infer_column_type(value: Column) -> Column:
    """Infer the first of bigint, double, boolean and string that fits all non-null values.

    This is an aggregate expression. Empty and all-null columns default to double.
    """
    integer_value = F.when(value.rlike(_INTEGER), value.try_cast("bigint"))
    n_values = F.count(value)
    return (
        F.when(n_values == 0, "double")
        .when(F.count(integer_value) == n_values, "bigint")
        .when(F.bool_and(value.rlike(_DECIMAL)), "double")
        .when(F.bool_and(value.rlike(_BOOLEAN)), "boolean")
        .otherwise("string")
    )


def _unquote_field(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, quoted_pattern, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
