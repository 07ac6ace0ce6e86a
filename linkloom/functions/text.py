"""Format typed values as text and parse delimited text into arrays."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    MapType,
    StructType,
    VariantType,
)

from linkloom.functions.numbers import unmarked

NESTED_TYPES = (ArrayType, MapType, StructType)

# By default, Spark truncates timestamps to milliseconds when serializing them to text.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = {"ignoreNullFields": "false", **MICROSECOND_FORMATS}

_FULL_PRECISION_DOUBLE_FORMAT = "0." + "#" * 340


def format_plain_number(value: Column) -> Column:
    """Format a double without an exponent or trailing zeros, e.g. ``1999`` or ``12345678.5``."""
    is_finite = F.abs(value) < float("inf")
    return when(
        is_finite,
        call_function("format_number", value, lit(_FULL_PRECISION_DOUBLE_FORMAT)),
    ).otherwise(value.cast("string"))


def nested_to_json(value: Column) -> Column:
    """Serialize an array, map or struct to compact JSON, preserving null elements and fields."""
    return unmarked(to_json(value, JSON_OPTIONS))


def value_to_text(value: Column, data_type: DataType) -> Column:
    """Format a typed value to match the text representation of its source JSON cell."""
    if isinstance(data_type, NESTED_TYPES):
        return nested_to_json(value)
    if isinstance(data_type, DecimalType):
        return value.cast("variant").cast("string")
    if isinstance(data_type, FractionalType):
        return format_plain_number(value.cast("string").cast("double"))
    return (
        unmarked(value.cast("string"))
        if isinstance(data_type, VariantType)
        else value.cast("string")
    )


def to_single_line_json(json_text: Column) -> Column:
    """Replace line breaks with tabs. JSON allows both between tokens and forbids both inside strings."""
    return regexp_replace(json_text, r"[\r\n]", "\t")


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def split_quoted(text: Column, separator: str) -> Column:
    """Split on separators outside double quotes and unquote each value, preserving whitespace."""
    escaped_sep = re.escape(separator)
    first_char = re.escape(separator[0])
    pattern = rf'{escaped_sep}((?:"[^"]*+"?|[^"{first_char}]++|(?!{escaped_sep}){first_char})*+)'
    return transform(
        regexp_extract_all(concat(lit(separator), text), lit(pattern), 1), _unquote
    )


def _unquote(piece: Column) -> Column:
    unquoted = replace(piece.substr(lit(2), length(piece) - 2), lit('""'), lit('"'))
    return when(
        piece.startswith('"') & piece.endswith('"') & (piece != '"'), unquoted
    ).otherwise(piece)


def quote_if_needed(piece: Column) -> Column:
    """Quote values with commas, quotes or leading/trailing spaces so they round-trip through ``split_quoted``."""
    quoted = concat(lit('"'), replace(piece, lit('"'), lit('""')), lit('"'))
    return when(piece.rlike(r'[,"]|\A | \z'), quoted).otherwise(piece)


def has_balanced_quotes(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 0
