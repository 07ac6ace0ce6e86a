"""Parse, validate and cast JSON cells using Spark variants.

A record's cells are stored as one variant object in the ``cells`` column. Variants preserve the JSON type
and exact decimal value, so ``"1998"`` stays distinct from ``1998`` and nothing is implicitly coerced.
A cell is *blank* if it is missing or JSON null, and *mistyped* if it does not match its field's kind.
"""

from collections.abc import Iterable
from functools import cache, lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    forall,
    format_string,
    get_json_object,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    octet_length,
    parse_json,
    raise_error,
    schema_of_variant,
    str_to_map,
    substring,
    substring_index,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from linkloom.catalog import FieldKind
from linkloom.functions.control import let, pushdown_barrier
from linkloom.functions.names import EXPRESSION_CACHE_SIZE
from linkloom.functions.numbers import (
    WIDE_NUMBER_PREFIX,
    unmarked,
    preserve_number_precision,
)

SPARK_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.INTEGER: "bigint",
    FieldKind.NUMBER: "double",
    FieldKind.FLAG: "boolean",
    FieldKind.DATE: "date",
    FieldKind.INSTANT: "timestamp_ntz",
    FieldKind.TEXT_LIST: "array<string>",
    FieldKind.USER_LIST: "array<struct<email:string,id:string,name:string>>",
    FieldKind.FILE_LIST: "array<struct<filename:string,id:string,size:bigint,type:string,url:string>>",
    FieldKind.ANY_LIST: "array<string>",
    FieldKind.ANY: "string",
}

# Maps the first three letters of a variant type name to its JSON type.
_JSON_KINDS = {
    "ARR": "array",
    "BIG": "number",
    "BOO": "boolean",
    "DEC": "number",
    "DOU": "number",
    "OBJ": "object",
    "STR": "string",
}
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TEMPORAL_PATTERNS = {
    FieldKind.DATE: rf"\A{_DATE_PATTERN}\z",
    FieldKind.INSTANT: rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?Z\z",
}

# Spark's parser fails on a string of 20 million characters, and may fail on any input above this size.
_MAX_SAFE_PARSE_BYTES = 1 << 24


def _parse_json_strict(
    json_text: Column, open_bracket: str, close_bracket: str
) -> Column:
    """Parse exactly one JSON object or array; null for truncated input, trailing content or another type.

    Spark's parser ignores content after the first value. There is none if the first closing bracket
    ends the input. Otherwise the input is wrapped in an array with its hash as a sentinel, which must
    parse as the second element. A complete value that is too large to parse fails the job instead of
    being treated as malformed.
    """
    has_valid_start = json_text.startswith(open_bracket) | json_text.rlike(
        rf"\A\s*\{open_bracket}"
    )
    n_bytes = octet_length(json_text)
    sentinel = xxhash64(json_text).cast("string")
    closes_at_end = (
        octet_length(substring_index(json_text, close_bracket, 1)) + 1 == n_bytes
    )
    is_single_value = (
        get_json_object(
            concat(lit("["), json_text, lit(","), sentinel, lit("]")), "$[1]"
        )
        == sentinel
    )
    size_error = raise_error(
        format_string(
            "a JSON value of %d bytes is too large for Spark to parse", n_bytes
        )
    )
    parsed = try_parse_json(preserve_number_precision(json_text))
    return when(
        has_valid_start & (closes_at_end | is_single_value),
        coalesce(
            parsed,
            when((n_bytes > _MAX_SAFE_PARSE_BYTES) & is_single_value, size_error),
        ),
    )


def parse_cells(json_text: Column) -> Column:
    """Parse one complete JSON object into a variant; null for any other input."""
    return _parse_json_strict(json_text, "{", "}")


@cache
def parsed_column(name: str) -> Column:
    """Apply ``parse_cells`` to a column, evaluating it once per row. Memoized because the expression is large."""
    return pushdown_barrier(parse_cells(col(name)))


def parse_list(json_text: Column) -> Column:
    """Parse one complete JSON array into an array of variants; null for any other input."""
    return _parse_json_strict(json_text, "[", "]").cast("array<variant>")


def parse_cell(json_text: Column) -> Column:
    """Parse a cell serialized by ``cell_json``."""
    json_array = preserve_number_precision(concat(lit("["), json_text, lit("]")))
    return variant_get(parse_json(json_array), "$[0]", "variant")


def cell(name: str | Column) -> Column:
    """Look up a cell by exact field name. A constant name is much cheaper than a column."""
    return _get_cell_by_name(name) if isinstance(name, str) else all_cells()[name]


@lru_cache(EXPRESSION_CACHE_SIZE)
def _get_cell_by_name(name: str) -> Column:
    for quote in "\"'":
        if name and quote not in name:
            return try_variant_get("cells", f"$[{quote}{name}{quote}]", "variant")
    return all_cells()[name]


def all_cells() -> Column:
    """Return the cells as a map keyed by field name."""
    return col("cells").cast("map<string,variant>")


def all_cell_texts() -> Column:
    return transform_values(all_cells(), lambda _, value: cell_text(value))


def select_cells(names: Iterable[str]) -> Column:
    """Project ``cells`` to the given fields to reduce shuffle size."""
    map_args = [arg for name in sorted(set(names)) for arg in (lit(name), cell(name))]
    return to_variant_object(create_map(*map_args).cast("map<string,variant>")).alias(
        "cells"
    )


def non_blank_cells() -> Column:
    """Return a record's non-blank cells as a map ordered by field name."""
    return map_filter(all_cells(), lambda _, value: is_non_blank(value))


def is_non_blank(value: Column) -> Column:
    """Return true unless the cell is blank. ``""``, ``0``, ``false`` and ``[]`` are not blank."""
    return value.isNotNull() & ~is_variant_null(value)


def filled(value: Column) -> Column:
    """Return the cell unchanged, or SQL null if it is blank."""
    return when(~is_variant_null(value), value)


def cell_text(value: Column) -> Column:
    """Return strings unchanged, other values as compact JSON, and null for a blank cell."""
    return unmarked(value.try_cast("string"))


def cell_json(value: Column) -> Column:
    """Serialize a cell as compact JSON with sorted keys and plain numbers; null for a blank cell."""
    return compact_json(filled(value))


def compact_json(cells: Column) -> Column:
    """Serialize a cell, or an array or map of cells, as compact JSON."""
    return unmarked(to_json(cells))


def variant_type(value: Column) -> Column:
    """Return a cell's variant type name, reporting string-encoded wide numbers as ``DOUBLE``."""
    type_name = schema_of_variant(value)
    return when(
        (type_name == "STRING")
        & value.try_cast("string").startswith(WIDE_NUMBER_PREFIX),
        "DOUBLE",
    ).otherwise(type_name)


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``array``, ``boolean``, ``number``, ``object`` or ``string``; null for a blank cell."""
    kinds = str_to_map(
        lit(",".join(f"{prefix}:{kind}" for prefix, kind in _JSON_KINDS.items()))
    )
    return kinds[substring(variant_type(value), 1, 3)]


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def is_valid_date(text: Column) -> Column:
    """Check whether a string is a valid calendar date in ``yyyy-MM-dd`` format."""
    return (
        text.rlike(_TEMPORAL_PATTERNS[FieldKind.DATE])
        & text.try_cast("date").isNotNull()
    )


def _has_json_shape(value: Column, kind: FieldKind) -> Column:
    schema = schema_of_variant(value)
    text = value.try_cast("string")
    match kind:
        case FieldKind.TEXT:
            return (schema == "STRING") & ~text.startswith(WIDE_NUMBER_PREFIX)
        case FieldKind.INTEGER:
            return schema.rlike(r"\A(BIGINT|DECIMAL\(\d+,0\))") | text.rlike(
                rf"\A{WIDE_NUMBER_PREFIX}-?\d+\z"
            )
        case FieldKind.NUMBER:
            return schema.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)") | text.startswith(
                WIDE_NUMBER_PREFIX
            )
        case FieldKind.FLAG:
            return schema == "BOOLEAN"
        case FieldKind.DATE | FieldKind.INSTANT:
            return text.rlike(_TEMPORAL_PATTERNS[kind])
        case FieldKind.TEXT_LIST:
            return schema.isin("ARRAY<STRING>", "ARRAY<VOID>")
        case FieldKind.USER_LIST | FieldKind.FILE_LIST:
            return schema.rlike(r"\AARRAY<(OBJECT|VOID)")
        case FieldKind.ANY_LIST:
            return schema.startswith("ARRAY")
        case _:
            return schema != "VOID"


def typed_cell(value: Column, kind: FieldKind) -> Column:
    """Cast a cell to the Spark type for ``kind``; null if it is blank or mistyped."""
    typed = value.try_cast(SPARK_TYPES[kind])
    if kind is FieldKind.NUMBER:
        typed = coalesce(typed, cell_text(value).try_cast("double"))
    elif kind is FieldKind.ANY:
        typed = unmarked(typed)
    elif kind is FieldKind.ANY_LIST:
        typed = transform(typed, unmarked)
    if kind.is_list:
        is_valid_element = (
            (lambda text: ~text.startswith(WIDE_NUMBER_PREFIX))
            if kind is FieldKind.TEXT_LIST
            else isnotnull
        )
        typed = let(
            typed, lambda elements: when(forall(elements, is_valid_element), elements)
        )
    return when(_has_json_shape(value, kind), typed)


def matches_kind(value: Column, kind: FieldKind) -> Column:
    """Check whether a cell is non-blank and matches ``kind``. Never returns null."""
    if kind in _TEMPORAL_PATTERNS or kind is FieldKind.TEXT_LIST:
        return typed_cell(value, kind).isNotNull()
    matches_schema = _has_json_shape(value, kind).eqNullSafe(True)
    return (
        matches_schema & ~exists(coerce_array(value), is_variant_null)
        if kind.is_list
        else matches_schema
    )


def flat_cell(value: Column, kind: FieldKind) -> Column:
    """Like ``typed_cell``, but serialize lists as compact JSON, keeping all keys of nested objects."""
    if kind is FieldKind.TEXT_LIST:
        return to_json(typed_cell(value, kind))
    return (
        when(matches_kind(value, kind), cell_text(value))
        if kind.is_list
        else typed_cell(value, kind)
    )


def text_list(value: Column) -> Column:
    """Return a link, select or lookup cell as a string array; empty if it is blank or mistyped."""
    return coalesce(typed_cell(value, FieldKind.TEXT_LIST), array())


def coerce_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Other values yield an empty array and are never wrapped."""
    return coalesce(value.try_cast("array<variant>"), array())


def decimal_cell(value: Column, scale: int) -> Column:
    """Cast a number to a fixed-scale decimal, rounding its exact value half away from zero; null for other cells."""
    return when(
        _has_json_shape(value, FieldKind.NUMBER), value.try_cast(f"decimal(38,{scale})")
    )
