"""Transform landed rows into records, snapshots, typed tables and individual cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, when

from linkloom.catalog import (
    FIELD_KEY,
    RECORD_ID,
    RECORD_KEY,
    Catalog,
    Field,
    FieldFilter,
    FieldKind,
    Table,
)
from linkloom.functions.cells import (
    all_cells,
    cell,
    cell_text,
    matches_kind,
    is_non_blank,
    parsed_column,
    typed_cell,
)
from linkloom.functions.dispatch import belongs_to_tables
from linkloom.functions.names import require_unique_names
from linkloom.functions.readers import CellReader, as_typed
from linkloom.operators.keys import dedup_keep_first
from linkloom.runtime.metadata import broadcast_if_small, create_local_df
from linkloom.runtime.session import get_name_normalizer


def with_cells(df: DataFrame, json_col: str = "fields_json") -> DataFrame:
    """Parse ``json_col`` into ``cells``, which is null unless the value is a single complete JSON object."""
    return df.withColumn("cells", parsed_column(json_col))


def filter_parseable_rows(df: DataFrame, json_col: str = "fields_json") -> DataFrame:
    """Add the parsed ``cells`` column and drop rows that fail to parse."""
    return with_cells(df, json_col).where(isnotnull("cells"))


def deduplicate_records(
    records: DataFrame, *columns: Column | str, key: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return a snapshot with ``columns`` from the first landed row per run, table and record.

    Columns are projected before the shuffle to minimize the data sent over the network.
    """
    return dedup_keep_first(
        records.select(*RECORD_KEY, "line_id", *columns), key, ["line_id"]
    )


def build_field_columns(
    fields: Sequence[Field], reader: CellReader = as_typed
) -> list[Column]:
    """Return one column per field, aliased to the field name."""
    return [reader(cell(field.name), field).alias(field.name) for field in fields]


def build_multi_run_columns(
    history: Sequence[Table], names: Sequence[str], reader: CellReader = as_typed
) -> list[Column]:
    """Like ``build_field_columns``, but for rows from multiple runs, using the latest schema's types.

    If a field had a different kind in a row's run, the cell must match that kind. It is converted
    to text if the field has since become a text field.
    """

    def convert_cell(field: Field) -> Column:
        raw = converted = cell(field.name)
        kind_by_table = {
            table: table.field(field.name).kind
            for table in history
            if field.name in table.field_names
        }
        for kind in set(kind_by_table.values()) - {field.kind}:
            coerced = (
                cell_text(raw).cast("variant") if field.kind is FieldKind.TEXT else raw
            )
            run_has_kind = belongs_to_tables(
                [table for table, run_kind in kind_by_table.items() if run_kind is kind]
            )
            converted = when(
                run_has_kind, when(matches_kind(raw, kind), coerced)
            ).otherwise(converted)
        return converted

    return [
        reader(convert_cell(field), field).alias(field.name)
        for field in history[-1].fields_named(names)
    ]


def flatten_records(
    records: DataFrame,
    table: Table,
    reader: CellReader = as_typed,
    key: str = RECORD_ID,
) -> DataFrame:
    """Flatten cells into one column per declared field, even if empty, followed by the record id as ``key``."""
    require_unique_names(
        [*table.field_names, key], get_name_normalizer(records.sparkSession)
    )
    return records.select(
        *build_field_columns(table.fields, reader), col(RECORD_ID).alias(key)
    )


def flatten_runs(records: DataFrame, history: Sequence[Table]) -> DataFrame:
    """Flatten a table's records from multiple runs, reading each record with its own run's schema.

    A field whose kind differs between runs is converted to text so that one column can hold all values.
    """
    runs_by_field: dict[str, dict[FieldKind, list[int]]] = {}
    for table in history:
        for field in table.fields:
            runs_by_field.setdefault(field.name, {}).setdefault(field.kind, []).append(
                table.run_no
            )
    require_unique_names(
        [RECORD_ID, "run_no", *runs_by_field], get_name_normalizer(records.sparkSession)
    )

    def build_column(name: str, runs_by_kind: dict[FieldKind, list[int]]) -> Column:
        def read_cell(kind: FieldKind) -> Column:
            if len(runs_by_kind) == 1:
                return typed_cell(cell(name), kind)
            return when(matches_kind(cell(name), kind), cell_text(cell(name)))

        return coalesce(
            *(
                when(col("run_no").isin(runs), read_cell(kind))
                for kind, runs in runs_by_kind.items()
            )
        )

    columns = [
        build_column(name, runs_by_kind).alias(name)
        for name, runs_by_kind in runs_by_field.items()
    ]
    return records.select(RECORD_ID, "run_no", *columns)


def explode_cells(records: DataFrame, *id_cols: str) -> DataFrame:
    """Return one row per non-blank cell, declared or not, with ``id_cols``, ``field_name`` and ``cell``."""
    return records.select(
        *id_cols, explode(all_cells()).alias("field_name", "cell")
    ).where(is_non_blank(col("cell")))


def build_declared_fields_df(
    spark: SparkSession, catalog: Catalog, field_filter: FieldFilter | None = None
) -> DataFrame:
    """Return one row of metadata per run, table and declared field."""
    return create_local_df(
        spark,
        (
            (
                table.run_no,
                table.id,
                field.name,
                field.id,
                position,
                field.type,
                field.kind.value,
                field.format_key,
            )
            for table in catalog.tables
            for position, field in enumerate(table.fields)
            if field_filter is None or field_filter(field)
        ),
        "run_no bigint, table_id string, field_name string, field_id string, field_position int, "
        "field_type string, kind string, format_key string",
    )


def explode_declared_cells(
    records: DataFrame, catalog: Catalog, field_filter: FieldFilter | None = None
) -> DataFrame:
    """Return one row per non-blank cell declared in its run's schema, joined to the field's metadata."""
    fields_df = build_declared_fields_df(records.sparkSession, catalog, field_filter)
    return explode_cells(records, *RECORD_KEY, "line_id").join(
        broadcast_if_small(fields_df), FIELD_KEY
    )
