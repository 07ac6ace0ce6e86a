"""Queries that write individual tables to file, sheet and warehouse sinks and read them back."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.catalog import RECORD_ID, FieldKind
from linkloom.functions.readers import as_text
from linkloom.functions.text import empty_as_null
from linkloom.operators.columns import (
    nested_columns_to_json,
    normalize_headers,
    add_missing_text_columns,
)
from linkloom.operators.merge import MergeMode
from linkloom.operators.records import build_field_columns, with_cells
from linkloom.plans import sync
from linkloom.plans.adoption import import_sheets
from linkloom.plans.drill import sync_with_injected_failures
from linkloom.plans.staging import split_by_run
from linkloom.plans.warehouse_export import read_json_with_inferred_schema
from linkloom.queries.shared import (
    MOVIES_ARCHIVE,
    load_film_base,
    create_temp_destination,
    create_temp_warehouse,
)
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources import archives
from linkloom.sources.destination import ARCHIVE, BY_BASE, format_layout_path
from linkloom.sources.exports import Export
from linkloom.sources.folder import DataFolder
from linkloom.sources.landing import Landing
from linkloom.sources.workbook import Workbook

_PERSON_FIELDS = {
    "person_name": "Name",
    "born": "Born",
    "country": "Country",
    "email": "Email",
}


def _split_people_by_run(
    film_base: Landing, scratch: ScratchDir
) -> dict[int, DataFrame]:
    fields = film_base.catalog.table("People").fields_named(_PERSON_FIELDS.values())
    snapshot_df = film_base.tables("People").snapshot(
        *build_field_columns(fields, as_text)
    )
    return split_by_run(
        snapshot_df.select("run_no", *_PERSON_FIELDS.values(), RECORD_ID), scratch
    )


def _publish_twice(export: Export, folder: DataFolder) -> DataFrame:
    """Publish the movies twice and read them back. The second write overwrites the first, simulating a rerun."""
    movies_df = folder.table("warehouse_movies").drop("loaded_at")
    for _ in range(2):
        export.publish(movies_df)
    return nested_columns_to_json(export.read())


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV export (with header) with the typed warehouse table and read it using the stored schema."""
    export = create_temp_destination(spark).csv(
        format_layout_path(BY_BASE, "warehouse", "movies", "Movies")
    )
    return _publish_twice(export, DataFolder(spark, data_dir))


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a nested JSON Lines export with the typed warehouse table and read it back."""
    export = create_temp_destination(spark).json_lines(
        format_layout_path(ARCHIVE, "warehouse", "movies", "Movies")
    )
    return _publish_twice(export, DataFolder(spark, data_dir))


def workbook_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each run's people to the People sheet, adding only new records and new columns."""
    folder = DataFolder(spark, data_dir)
    workbook = Workbook(create_temp_destination(spark))
    import_sheets(folder.sheets(), workbook, all_rows_of=["Movies JOIN"])
    with ScratchDir(spark) as scratch:
        for people_df in _split_people_by_run(folder.json_landing(), scratch).values():
            sync.sync_table(
                workbook.sheet("People"),
                people_df,
                MergeMode.INSERT_ONLY,
                known_unique=True,
            )
    sheet_df = add_missing_text_columns(
        workbook.read("People"), _PERSON_FIELDS.values()
    )
    return sheet_df.select(
        RECORD_ID,
        *(
            empty_as_null(col(name)).alias(alias)
            for alias, name in _PERSON_FIELDS.items()
        ),
    )


def sync_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each run's people to an insert-only export and an upsert export, returning one report row per sync."""
    with ScratchDir(spark) as scratch:
        snapshots_by_run = _split_people_by_run(
            load_film_base(spark, data_dir), scratch
        )

        def sync_all_runs(mode: MergeMode) -> list[tuple]:
            export = create_temp_destination(spark).json_lines(f"{mode}/People.json")
            return [
                (mode.value, run_no, *astuple(sync.sync_table(export, people_df, mode)))
                for run_no, people_df in snapshots_by_run.items()
            ]

        reports = map_parallel(spark, sync_all_runs, MergeMode)
    return create_local_df(
        spark,
        (row for report in reports for row in report),
        "merge_mode string, run_no bigint, sync_action string, "
        "rows_in bigint, rows_inserted bigint, rows_updated bigint, rows_total bigint",
    )


def export_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's screenings, injecting failures into the latest run's write and replace steps."""
    screenings_landing = load_film_base(spark, data_dir).tables("Screenings")
    field_names = ["Starts", "Town", "Tickets", "Sold Out"]
    snapshot_df = screenings_landing.snapshot(
        *build_field_columns(
            screenings_landing.catalog.table("Screenings").fields_named(field_names)
        )
    )
    screenings_df = normalize_headers(
        snapshot_df.select("run_no", RECORD_ID, *field_names)
    )
    export = create_temp_destination(spark).json_lines("Screenings.json")
    with ScratchDir(spark) as scratch:
        *earlier_run_dfs, latest_run_df = split_by_run(
            screenings_df, scratch
        ).values() or [screenings_df.drop("run_no")]
        for run_df in earlier_run_dfs:
            sync.sync_table(export, run_df, MergeMode.UPSERT, known_unique=True)
        sync_with_injected_failures(
            export, latest_run_df, MergeMode.UPSERT, known_unique=True
        )
    return export.read()


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's movies as JSON Lines, append them to one warehouse table and return a report row per load."""
    snapshot_df = (
        load_film_base(spark, data_dir).tables("Movies").snapshot("fields_json")
    )
    warehouse = create_temp_warehouse(spark)
    with ScratchDir(spark) as scratch:
        snapshots_by_run = split_by_run(snapshot_df, scratch)

        def stage_and_infer_schema(run_no: int) -> DataFrame:
            path = f"{scratch.path}/load-{run_no}"
            archives.write_lines(
                archives.serialize_records(with_cells(snapshots_by_run[run_no])), path
            )
            return read_json_with_inferred_schema(spark, [path])

        loads = [
            warehouse.append("Movies", run_df)
            for run_df in map_parallel(spark, stage_and_infer_schema, snapshots_by_run)
        ]
    return create_local_df(
        spark,
        (
            (run_no, *astuple(load))
            for run_no, load in zip(snapshots_by_run, loads, strict=True)
        ),
        "run_no bigint, table string, load_action string, "
        "rows_loaded bigint, rows_total bigint, columns_added int, columns_total int",
    ).drop("table")


def warehouse_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing warehouse table with the contents of the movie archive."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    field_kinds = {
        "Title": FieldKind.TEXT,
        "Status": FieldKind.TEXT,
        "Budget": FieldKind.NUMBER,
        "Genres": FieldKind.TEXT_LIST,
    }
    warehouse.append(
        "Movies",
        folder.table("warehouse_movies").select(
            RECORD_ID, "title", "status", "budget", "genres"
        ),
    )
    with ScratchDir(spark) as scratch:
        path = f"{scratch.path}/{MOVIES_ARCHIVE}"
        archives.write_lines(folder.archive_lines(MOVIES_ARCHIVE), path)
        warehouse.overwrite(
            "Movies",
            archives.parse_typed_lines(archives.read_lines(spark, path), field_kinds),
        )
    return nested_columns_to_json(warehouse.read("Movies"))
