"""Schema documents: one JSON object per base and run that lists its tables and their fields."""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    from_json,
    isnotnull,
    posexplode_outer,
    when,
    zeroifnull,
)

from linkloom.catalog import Catalog, Field, Table
from linkloom.runtime.metadata import MAX_DECLARED_FIELDS

_OPTIONS_DDL = (
    "struct<linkedTableId:string,inverseLinkFieldId:string,precision:int,symbol:string,"
    "choices:array<struct<name:string>>,recordLinkFieldId:string,fieldIdInLinkedTable:string,"
    "result:struct<type:string,options:struct<precision:int,symbol:string>>>"
)
_FIELD_DDL = f"struct<id:string,name:string,type:string,options:{_OPTIONS_DDL}>"
_DOCUMENT_DDL = (
    f"tables array<struct<id:string,name:string,fields:array<{_FIELD_DDL}>>>"
)
_PARTITION_COLUMNS = ["base_id", "run_no", "cell_format"]


def parse_schemas(schemas: DataFrame) -> DataFrame:
    """Parse schema documents from the ``schema_json`` string column."""
    return schemas.select(
        *_PARTITION_COLUMNS,
        from_json("schema_json", _DOCUMENT_DDL)["tables"].alias("tables"),
    )


def write_schema_files(schemas: DataFrame, folder: str) -> None:
    """Write one document per base and run, partitioned by ``base_id``, ``run_no`` and ``cell_format``."""
    schemas.select(*_PARTITION_COLUMNS, "schema_json").write.partitionBy(
        *_PARTITION_COLUMNS
    ).text(folder)


def read_schema_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read schema documents from JSON files. A malformed document fails the read."""
    schema = f"{_DOCUMENT_DDL}, base_id string, run_no bigint, cell_format string"
    return spark.read.json(folder, schema, multiLine=True, mode="FAILFAST")


def explode_schema_fields(documents: DataFrame) -> DataFrame:
    """Return one row per base, run, table and field, with the table and field positions and the field's options."""
    return _explode_fields(_explode_tables(documents), *_PARTITION_COLUMNS).where(
        isnotnull("field_position")
    )


def _explode_tables(documents: DataFrame) -> DataFrame:
    """Return one row per table. A document with no tables yields a null table, so its run is still recorded."""
    return documents.select(
        *_PARTITION_COLUMNS, posexplode_outer("tables").alias("table_position", "table")
    )


def _explode_fields(tables: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    fields = tables.select(
        "*", posexplode_outer("table.fields").alias("field_position", "field")
    )
    return fields.select(
        *passthrough_cols,
        "table_position",
        col("table.id").alias("table_id"),
        col("table.name").alias("table_name"),
        "field_position",
        col("field.id").alias("field_id"),
        col("field.name").alias("field_name"),
        col("field.type").alias("field_type"),
        col("field.options.linkedTableId").alias("linked_table_id"),
        col("field.options.precision").alias("number_precision"),
        col("field.options.result.type").alias("result_type"),
        col("field.options.result.options.precision").alias("result_precision"),
        coalesce("field.options.symbol", "field.options.result.options.symbol").alias(
            "symbol"
        ),
        col("field.options.choices.name").alias("choices"),
        col("field.options.inverseLinkFieldId").alias("inverse_field_id"),
        col("field.options.recordLinkFieldId").alias("lookup_link_id"),
        col("field.options.fieldIdInLinkedTable").alias("lookup_source_id"),
    )


def _row_to_field(row: Row) -> Field:
    return Field(
        name=row.field_name,
        type=row.field_type,
        id=row.field_id,
        precision=(
            row.result_precision
            if row.number_precision is None
            else row.number_precision
        ),
        symbol=row.symbol,
        choices=tuple(row.choices or ()),
        linked_table_id=row.linked_table_id,
        inverse_field_id=row.inverse_field_id,
        lookup_link_id=row.lookup_link_id,
        lookup_source_id=row.lookup_source_id,
        result_type=row.result_type,
    )


def load_catalog(documents: DataFrame) -> Catalog:
    """Build a ``Catalog`` on the driver. Table definitions shared across runs are collected and stored once."""
    distinct_tables_df = (
        _explode_tables(documents.coalesce(1))
        .groupBy("base_id", "cell_format", "table_position", "table")
        .agg(collect_list("run_no").alias("run_nos"))
    )
    first_field_run_nos = when(zeroifnull("field_position") == 0, col("run_nos")).alias(
        "run_nos"
    )
    fields_df = _explode_fields(
        distinct_tables_df,
        "base_id",
        "cell_format",
        array_min("run_nos").alias("since"),
        first_field_run_nos,
    )
    table_key = attrgetter("base_id", "since", "table_position")
    rows = sorted(
        MAX_DECLARED_FIELDS.collect(fields_df),
        key=lambda row: (table_key(row), row.field_position),
    )

    tables, fetches = {}, set()
    for _, (first, *rest) in groupby(rows, table_key):
        fields = (
            ()
            if first.field_position is None
            else tuple(map(_row_to_field, [first, *rest]))
        )
        for run_no in first.run_nos:
            fetches.add((run_no, first.base_id))
            if fields:
                table = Table(
                    first.base_id,
                    run_no,
                    first.table_id,
                    first.table_name,
                    fields,
                    first.cell_format,
                )
                tables[run_no, first.base_id, first.table_position] = table
    runs = sorted({run_no for run_no, _ in fetches})
    return Catalog(
        tuple(tables[key] for key in sorted(tables)),
        tuple(runs),
        tuple(sorted(fetches)),
    )
