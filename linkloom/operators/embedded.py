"""Build tables of attachments and users, which exist only as nested objects in other records' cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    max_by,
    posexplode,
    struct,
    when,
)

from linkloom.catalog import RECORD_ID, Catalog, Field, FieldKind
from linkloom.functions.cells import typed_cell
from linkloom.operators.records import explode_declared_cells


def holds_files(field: Field) -> bool:
    return field.kind is FieldKind.FILE_LIST


def holds_users(field: Field) -> bool:
    return field.kind is FieldKind.USER_LIST


def _explode_objects(
    snapshot: DataFrame, catalog: Catalog, kind: FieldKind
) -> DataFrame:
    cells = explode_declared_cells(snapshot, catalog, lambda field: field.kind is kind)
    elements = posexplode(typed_cell(col("cell"), kind)).alias("position", "object")
    return cells.select("*", elements).where(isnotnull("object.id"))


def _latest_object() -> Column:
    """Select the object from the latest run, breaking ties by first occurrence within that run."""
    sort_key = struct(
        "run_no", -col("line_id"), -col("field_position"), -col("position")
    )
    return max_by("object", sort_key)


def build_attachment_manifest(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per attachment with its latest metadata, referencing record count, and first and last run."""
    return (
        _explode_objects(snapshot, catalog, FieldKind.FILE_LIST)
        .groupBy(col("object.id").alias("attachment_id"))
        .agg(
            _latest_object()["filename"].alias("file_name"),
            _latest_object()["size"].alias("file_size"),
            _latest_object()["type"].alias("media_type"),
            _latest_object()["url"].alias("file_url"),
            count_distinct("table_id", RECORD_ID).alias("n_records"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
        )
    )


def build_collaborator_dimension(snapshot: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per user with the latest name and email, distinct name count, and record count in the last run."""
    current_record_id = when(col("run_no") == catalog.last_run, col(RECORD_ID))
    return (
        _explode_objects(snapshot, catalog, FieldKind.USER_LIST)
        .groupBy(col("object.id").alias("user_id"))
        .agg(
            _latest_object()["name"].alias("user_name"),
            _latest_object()["email"].alias("email"),
            count_distinct("object.name").alias("n_names"),
            count_distinct("table_id", current_record_id).alias("n_records"),
        )
    )
