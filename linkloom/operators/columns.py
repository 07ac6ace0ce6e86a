"""Rename, convert and reshape DataFrame columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode

from linkloom.catalog import RECORD_ID
from linkloom.functions.names import (
    NameMapper,
    column,
    header_name,
    require_unique_names,
)
from linkloom.functions.text import NESTED_TYPES, nested_to_json, value_to_text


def rename_columns(df: DataFrame, name_mapper: NameMapper) -> DataFrame:
    """Apply ``name_mapper`` to every column name, raising an error that lists any name collisions."""
    require_unique_names(df.columns, name_mapper)
    return df.toDF(*map(name_mapper, df.columns))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    return rename_columns(df, header_name)


def add_missing_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each name missing from the DataFrame."""
    return df.select(
        "*",
        *(
            lit(None).cast("string").alias(name)
            for name in names
            if name not in df.columns
        )
    )


def nested_columns_to_json(df: DataFrame) -> DataFrame:
    """Serialize nested columns to compact JSON for destinations that require a flat schema."""
    nested_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    return (
        df.withColumns({name: nested_to_json(column(name)) for name in nested_columns})
        if nested_columns
        else df
    )


def melt(df: DataFrame, id_columns: Sequence[str] = (RECORD_ID,)) -> DataFrame:
    """Unpivot to one row per non-null cell, with the ``id_columns``, ``column_name`` and ``cell_text``.

    This long format allows tables with different schemas to be unioned or compared.
    """
    names = lit(df.columns)
    texts = array(
        *(value_to_text(column(field.name), field.dataType) for field in df.schema)
    )
    cells = df.select(
        *map(column, id_columns), posexplode(texts).alias("position", "cell_text")
    )
    return cells.where(isnotnull("cell_text")).select(
        *map(column, id_columns),
        names[col("position")].alias("column_name"),
        "cell_text"
    )
