"""Infer column names and types from sparse records when no schema is available."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    btrim,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    length,
    lit,
    map_keys,
    posexplode_outer,
    split,
    when,
)

from linkloom.errors import TypeDriftError
from linkloom.functions.cells import all_cells, cell, cell_text, filled, variant_type
from linkloom.functions.names import disambiguate_names
from linkloom.functions.numbers import MAX_DECIMAL_DIGITS
from linkloom.runtime.metadata import MAX_COLUMNS


def _profile_members(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile the values of each field per group. An empty record (``{}``) has a null field name."""
    dtype, value = col("shape"), col("cell")
    is_decimal = (dtype == "BIGINT") | dtype.startswith("DECIMAL")
    is_integer = ((dtype == "BIGINT") | dtype.endswith(",0)")) & value.try_cast(
        "bigint"
    ).isNotNull()

    def all_match(condition):
        return bool_and(when(dtype != "VOID", condition))

    inferred_type = (
        when(all_match(is_integer), "bigint")
        .when(all_match(is_decimal | (dtype == "DOUBLE")), "double")
        .when(all_match(dtype == "BOOLEAN"), "boolean")
        .when(all_match(dtype.startswith("ARRAY")), "array")
        .when(all_match(dtype.startswith("OBJECT")), "struct")
        .otherwise("string")
    )
    return (
        records.select(
            *group_cols,
            posexplode_outer(all_cells()).alias("position", "field_name", "cell"),
        )
        .withColumn("shape", variant_type(value))
        .withColumn(
            "digits", when(is_decimal, split(btrim(cell_text(value), lit("-")), r"\."))
        )
        .groupBy(*group_cols, "field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            count_if(dtype != "VOID").alias("n_filled"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
            F.max(length(get("digits", 0))).alias("integer_digits"),
            F.max(coalesce(length(get("digits", 1)), lit(0))).alias("fraction_digits"),
            all_match(is_decimal).alias("all_decimal"),
            all_match(dtype == "STRING").alias("all_text"),
            all_match(dtype.isin("ARRAY<VOID>", "ARRAY<STRING>")).alias(
                "all_text_lists"
            ),
        )
    )


def infer_columns(records: DataFrame, group_col: str = "table_id") -> DataFrame:
    """Return one row per table and field, with the type inferred from its non-blank values.

    ``inferred_type`` is bigint, double, boolean, array or struct, falling back to string. Strings are
    never parsed as other types. ``n_rows`` counts the table's records and ``n_filled`` the populated cells.
    """
    # Each record is counted once, under its first field, so the sum is the table's row count.
    n_rows = F.sum("n_first").over(Window.partitionBy(group_col))
    profiles = _profile_members(records, [group_col])
    return profiles.select(
        group_col, "field_name", "inferred_type", n_rows.alias("n_rows"), "n_filled"
    ).where(isnotnull("field_name"))


def _infer_lossless_type(profile: Row, mixed_to_text: bool) -> str:
    """Return the narrowest Spark type that represents all of a field's values without loss."""
    if profile.inferred_type == "double":
        if (
            profile.all_decimal
            and profile.integer_digits + profile.fraction_digits <= MAX_DECIMAL_DIGITS
        ):
            return f"decimal({MAX_DECIMAL_DIGITS},{profile.fraction_digits})"
        logging.getLogger(__name__).warning(
            "%r becomes text, as no decimal holds all its numbers", profile.field_name
        )
        return "string"
    if profile.inferred_type in ("array", "struct"):
        return "array<string>" if profile.all_text_lists else "variant"
    if (
        profile.inferred_type == "string"
        and profile.all_text is False
        and not mixed_to_text
    ):
        raise TypeDriftError(
            f"{profile.field_name!r} holds several kinds of values; ask for text to keep them all"
        )
    return profile.inferred_type


def member_names(records: DataFrame) -> list[str]:
    """Return the sorted, distinct field names in one table's records."""
    return sorted(
        row[0]
        for row in MAX_COLUMNS.collect(
            records.select(explode(map_keys(all_cells()))).distinct()
        )
    )


def detect_columns(
    records: DataFrame, at_least: Sequence[str] = (), mixed_to_text: bool = True
) -> dict[str, Column]:
    """Scan all of one table's records and return a typed column per field, keyed by its exact name.

    Casts are lossless: fractional numbers become decimals and irregular nested values become variants.
    Numbers that fit no decimal type become strings, with a warning. Mixed types become strings if
    ``mixed_to_text`` is set and raise ``TypeDriftError`` otherwise. Fields in ``at_least`` are always included.
    """
    profiles = MAX_COLUMNS.collect(
        _profile_members(records, []).where(isnotnull("field_name"))
    )
    types = dict.fromkeys(at_least, "string")
    types.update(
        sorted(
            (profile.field_name, _infer_lossless_type(profile, mixed_to_text))
            for profile in profiles
        )
    )
    return {
        name: (
            cell_text(cell(name))
            if dtype == "string"
            else filled(cell(name)).cast(dtype)
        )
        for name, dtype in types.items()
    }


def infer_table(
    records: DataFrame,
    keep: Sequence[str] = (),
    at_least: Sequence[str] = (),
    mixed_to_text: bool = True,
) -> DataFrame:
    """Select the ``keep`` columns and those inferred by ``detect_columns``; missing values are null.

    Spark column names are case-insensitive, so when names differ only in case, all but one get a suffix.
    """
    columns = detect_columns(records, at_least, mixed_to_text)
    lower_names = disambiguate_names(
        [*keep, *columns], str.lower, {name: name.lower() for name in keep}
    )
    aliases = {
        name: name + lower_names[name].removeprefix(name.lower()) for name in columns
    }
    return records.select(
        *keep, *(value.alias(aliases[name]) for name, value in columns.items())
    )
