"""Queries that merge the latest movies into previously loaded data using each merge strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.catalog import RECORD_ID, FieldKind
from linkloom.functions.cells import cell, cell_text, select_cells, typed_cell
from linkloom.operators import history, keys, merge
from linkloom.operators.columns import nested_columns_to_json, normalize_headers
from linkloom.operators.inference import infer_table
from linkloom.operators.records import build_field_columns
from linkloom.queries.shared import MOVIES_ARCHIVE, load_film_base
from linkloom.runtime.scratch import stored
from linkloom.sources.archives import deduplicate_archive_records
from linkloom.sources.folder import DataFolder


def _load_old_and_new_movies(folder: DataFolder) -> tuple[DataFrame, DataFrame]:
    """Return the first warehouse row per movie and the latest run's snapshot.

    Only the warehouse rows have a shelf column, and only the snapshot has box office.
    """
    warehouse_df = folder.table("warehouse_movies").select(
        "row_id", RECORD_ID, "title", "status", "budget", "approved", "genres", "shelf"
    )
    movies_landing = folder.json_landing().last_run().tables("Movies")
    field_names = ["Title", "Status", "Budget", "Approved", "Genres", "Box Office"]
    snapshot_df = movies_landing.snapshot(
        *build_field_columns(
            movies_landing.catalog.table("Movies").fields_named(field_names)
        )
    )
    existing_df = keys.dedup_keep_first(warehouse_df, [RECORD_ID], ["row_id"]).drop(
        "row_id"
    )
    return existing_df, normalize_headers(snapshot_df.select(RECORD_ID, *field_names))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the warehouse table, keeping each record's earliest loaded row intact and counting its copies."""
    movies_df = DataFolder(spark, data_dir).table("warehouse_movies")
    projected_df = movies_df.select(
        RECORD_ID, "row_id", "loaded_at", "title", "status", "budget", "notes"
    )
    return keys.dedup_keep_first(
        projected_df, [RECORD_ID], ["loaded_at", "row_id"], count_as="n_copies"
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all warehouse rows with all readable movie rows, matching columns by name."""
    folder = DataFolder(spark, data_dir)
    movies_landing = folder.json_landing().tables("Movies")
    fields = movies_landing.catalog.table("Movies").fields_named(
        ["Box Office", "Budget", "Status", "Title"]
    )
    existing_df = folder.table("warehouse_movies").select(
        lit("old").alias("origin"), RECORD_ID, "title", "status", "budget", "shelf"
    )
    incoming_df = movies_landing.records().select(
        lit("new").alias("origin"), RECORD_ID, *build_field_columns(fields)
    )
    return merge.union_by_name(existing_df, normalize_headers(incoming_df))


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new movies, leaving existing rows unchanged."""
    return nested_columns_to_json(
        merge.merge_insert_only(*_load_old_and_new_movies(DataFolder(spark, data_dir)))
    )


def patch_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing movies with non-null incoming values, without adding rows or columns."""
    return nested_columns_to_json(
        merge.patch_non_null(*_load_old_and_new_movies(DataFolder(spark, data_dir)))
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert movies and backfill new columns, without clearing cells or deleting rows."""
    return nested_columns_to_json(
        merge.merge_upsert(*_load_old_and_new_movies(DataFolder(spark, data_dir)))
    )


def merge_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source, propagating the cleared cells and deleted movies that an upsert ignores."""
    folder = DataFolder(spark, data_dir)
    unreadable_df = folder.json_landing().last_run().tables("Movies").unreadable()
    return nested_columns_to_json(
        merge.merge_mirror(*_load_old_and_new_movies(folder), unreadable_df)
    )


def merge_type_drift(
    spark: SparkSession, data_dir: str, drift_to_text: bool = True
) -> DataFrame:
    """Upsert into the archive after Reel Code drifts from number to text. Fails unless ``drift_to_text`` is set."""
    folder = DataFolder(spark, data_dir)
    release_year = typed_cell(cell("Release Year"), FieldKind.NUMBER).alias(
        "Release Year"
    )
    archive_df = stored(
        deduplicate_archive_records(
            folder.archive_lines(MOVIES_ARCHIVE),
            release_year,
            select_cells(["Reel Code"]),
        )
    )
    existing_df = infer_table(
        archive_df,
        keep=[RECORD_ID, "Release Year"],
        at_least=["Reel Code"],
        mixed_to_text=drift_to_text,
    )
    movies_landing = folder.json_landing().last_run().tables("Movies")
    incoming_df = movies_landing.snapshot(
        release_year, cell_text(cell("Reel Code")).alias("Reel Code")
    )
    merged_df = merge.merge_upsert(
        existing_df, incoming_df, drift_to_text=drift_to_text
    )
    return normalize_headers(merged_df.select(RECORD_ID, "Reel Code", "Release Year"))


def merge_by_field_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs, matching cells by field id so that a renamed field remains a single column."""
    film_base = load_film_base(spark, data_dir)
    return history.merge_by_field_id(film_base.snapshot(), film_base.catalog)
