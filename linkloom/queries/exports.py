"""Queries that run end-to-end export jobs and read back their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.catalog import RECORD_ID
from linkloom.functions.display import (
    DEFAULT_LOCALE,
    DEFAULT_TIME_ZONE,
    DisplayFormatter,
)
from linkloom.functions.names import warehouse_name
from linkloom.operators.columns import nested_columns_to_json, rename_columns
from linkloom.operators.keys import dedup_keep_first
from linkloom.operators.merge import MergeMode, merge_upsert, union_by_name
from linkloom.operators.records import flatten_records
from linkloom.plans import csv_export, settings, warehouse_export
from linkloom.plans.adoption import import_archives, import_csv_files
from linkloom.plans.migration import load_with_schema_evolution
from linkloom.plans.tables import reports_to_df
from linkloom.queries.shared import (
    MOVIES_ARCHIVE,
    read_cells_by_path,
    read_exported_cells,
    load_film_base,
    unpivot_tables,
    create_temp_destination,
    create_temp_warehouse,
)
from linkloom.runtime.parallel import map_parallel
from linkloom.sources.archives import deduplicate_archive_records
from linkloom.sources.folder import DataFolder
from linkloom.sources.landing import Landing

LOCALE_TIME_ZONE_PAIRS = (
    (DEFAULT_LOCALE, DEFAULT_TIME_ZONE),
    ("de-DE", "Europe/Berlin"),
)


def export_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the film base's latest run into its existing CSV exports, with links resolved to names."""
    folder = DataFolder(spark, data_dir)
    destination = create_temp_destination(spark)
    film_base = folder.json_landing()
    import_csv_files(folder.csv_files(), destination, film_base.catalog.base_ids)
    return read_cells_by_path(
        destination, csv_export.export_resolved(film_base.last_run(), destination)
    )


def export_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all runs of Movies in a single rewrite, equivalent to upserting each run in order."""
    reports = csv_export.export_resolved(
        load_film_base(spark, data_dir), create_temp_destination(spark), only=["Movies"]
    )
    movies_df = reports[-1].export.read()
    return movies_df.select(
        RECORD_ID,
        "title",
        "status",
        "reel_code",
        "tagline",
        "slogan",
        "studio",
        "actors",
    )


def export_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the display-text bases one run at a time, inserting only new records."""
    text_landing = DataFolder(spark, data_dir).text_landing()
    destination = create_temp_destination(spark)
    run_reports = [
        csv_export.export_strings(text_landing.runs(run_no), destination)
        for run_no in text_landing.catalog.runs
    ]
    return read_cells_by_path(
        destination, (report for reports in run_reports for report in reports)
    )


def export_rendered(
    spark: SparkSession,
    data_dir: str,
    locale: str = DEFAULT_LOCALE,
    time_zone: str = DEFAULT_TIME_ZONE,
) -> DataFrame:
    """Export the film base as plain display text, taking each record from the first run that contains it."""
    destination = create_temp_destination(spark)
    formatter = DisplayFormatter.of(spark, locale, time_zone)
    return read_cells_by_path(
        destination,
        csv_export.export_rendered(
            load_film_base(spark, data_dir), destination, formatter
        ),
    )


def export_strings_any_locale(
    spark: SparkSession,
    data_dir: str,
    locale_time_zones: Sequence[tuple[str, str]] = LOCALE_TIME_ZONE_PAIRS,
) -> DataFrame:
    """Export all runs of the film base once per ``(locale, time zone)``, in the record store's display format."""
    film_base = load_film_base(spark, data_dir)

    def export_for_locale(locale_time_zone: tuple[str, str]) -> DataFrame:
        locale, time_zone = locale_time_zone
        destination = create_temp_destination(spark)
        formatter = DisplayFormatter.of(spark, locale, time_zone, decorated=True)
        cells_df = read_cells_by_path(
            destination, csv_export.export_rendered(film_base, destination, formatter)
        )
        return cells_df.select(
            lit(locale).alias("locale"), lit(time_zone).alias("time_zone"), "*"
        )

    return union_by_name(*map_parallel(spark, export_for_locale, locale_time_zones))


def _export_text_bases(
    folder: DataFolder, text_landing: Landing, mode: MergeMode
) -> DataFrame:
    destination = create_temp_destination(folder.spark)
    import_csv_files(folder.csv_files(), destination, text_landing.catalog.base_ids)
    reports = csv_export.export_bases(
        text_landing, destination, ",".join(text_landing.catalog.base_ids), mode=mode
    )
    return read_exported_cells(
        folder.spark,
        reports,
        base_id=lambda report: report.table.base_id,
        table_name=lambda report: report.table.name,
    )


def export_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest run's new records into the existing CSV exports of every display-text base."""
    folder = DataFolder(spark, data_dir)
    return _export_text_bases(
        folder, folder.text_landing().last_run(), MergeMode.INSERT_ONLY
    )


def export_bases_upsert(
    spark: SparkSession, data_dir: str, merge_mode: MergeMode = MergeMode.UPSERT
) -> DataFrame:
    """Upsert all runs into the existing CSV exports of every display-text base."""
    folder = DataFolder(spark, data_dir)
    return _export_text_bases(folder, folder.text_landing(), merge_mode)


def export_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest run of all bases through the settings entry point and return one report row per table."""
    folder = DataFolder(spark, data_dir)
    raw_settings = {
        "base_ids": ",".join(folder.catalog.base_ids),
        "destination": create_temp_destination(spark).root,
    }
    reports = settings.export_from_settings(
        folder.landing(),
        settings.ExportSettings.parse(raw_settings),
        folder.csv_files(),
    )
    return reports_to_df(spark, reports).select(
        "base_id",
        "table_id",
        "table_name",
        "export_action",
        "rows_before",
        "rows_added",
        "rows_total",
    )


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the latest run's new records into the JSON archives and load each archive as a warehouse table."""
    folder = DataFolder(spark, data_dir)
    destination = create_temp_destination(spark)
    warehouse = create_temp_warehouse(spark)
    import_archives(folder.archive_lines(), destination)
    _, loads = warehouse_export.export_warehouse(
        folder.json_landing().last_run(), destination, warehouse
    )
    return unpivot_tables(
        spark,
        ["table_name"],
        [((load.table,), warehouse.read(load.table)) for load in loads],
    )


def warehouse_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run into the warehouse Movies table with schema evolution and return the table.

    The table is seeded by upserting the archive into the previously loaded rows; those rows have no
    ``run_no``. Across runs, Tagline is renamed to Slogan, Reel Code becomes text, and Status becomes required.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    movies_landing = folder.json_landing().tables("Movies")
    initial_table = movies_landing.catalog.tables[0]
    existing_df = dedup_keep_first(
        folder.table("warehouse_movies"), [RECORD_ID], ["row_id"]
    ).drop("row_id", "loaded_at")
    archive_df = flatten_records(
        deduplicate_archive_records(folder.archive_lines(MOVIES_ARCHIVE)), initial_table
    )
    warehouse.overwrite(
        "Movies", merge_upsert(existing_df, rename_columns(archive_df, warehouse_name))
    )
    load_with_schema_evolution(
        movies_landing, warehouse, "Movies", initial_table, required={"Status": "Idea"}
    )
    return nested_columns_to_json(warehouse.read("Movies"))
