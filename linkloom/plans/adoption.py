"""Import exports written by legacy scripts so that later runs can merge into them.

Each file's valid lines are deduplicated, keeping the first per record, and published as the initial
version at its path. Existing exports are skipped, so imports are idempotent. Malformed lines are quarantined.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnotnull,
    isnull,
    map_from_entries,
    max_by,
    struct,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import cell, filled
from linkloom.functions.names import column, path_segment
from linkloom.operators.inference import member_names
from linkloom.operators.keys import dedup_keep_first
from linkloom.runtime.metadata import MAX_FILES, create_local_df
from linkloom.runtime.parallel import run_parallel, map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import case_sensitive_names
from linkloom.sources.archives import parse_lines
from linkloom.sources.destination import (
    BY_BASE,
    BY_ID,
    BY_NAME_AND_ID,
    Destination,
    format_layout_path,
)
from linkloom.sources.exports import Export
from linkloom.sources.legacy import TabularFiles, LegacyFile, unpivot_cells
from linkloom.sources.workbook import WORKBOOK_FOLDER, Workbook


def _publish_if_absent(
    export: Export,
    build_df: Callable[[], DataFrame],
    unique_key: str | None = RECORD_ID,
) -> None:
    export.recover()
    if not export.exists():
        export.publish(build_df(), unique_key)


def get_escaped_path(file: LegacyFile) -> str:
    """Return the file's escaped path. Legacy scripts used raw table names in paths, including slashes."""
    for layout in (BY_BASE, BY_NAME_AND_ID):
        prefix, suffix = (
            part.format(base_id=file.base_id, table_id=file.table_id)
            for part in layout.split("{table_name}")
        )
        if file.path.startswith(prefix) and file.path[len(prefix) :].endswith(suffix):
            return format_layout_path(
                layout,
                file.base_id,
                file.table_id,
                file.path[len(prefix) : -len(suffix)],
            )
    return "/".join(map(path_segment, file.path.split("/")))


def import_csv_files(
    files: TabularFiles, destination: Destination, base_ids: Sequence[str]
) -> None:
    """Import the legacy CSV files of the given bases."""
    selected_files = [file for file in files.files.values() if file.base_id in base_ids]
    with ScratchDir(destination.spark) as scratch:
        files = files.stored(scratch, [file.path for file in selected_files])

        def import_file(file: LegacyFile) -> None:
            _publish_if_absent(
                destination.csv(get_escaped_path(file)), partial(files.table, file.path)
            )

        run_parallel(
            destination.spark,
            lambda: destination.set_aside(
                "csv_lines", files.unsound(list(files.files)).drop("cells")
            ),
            *(partial(import_file, file) for file in selected_files),
        )


def import_sheets(
    sheets: TabularFiles,
    workbook: Workbook,
    all_rows_of: Sequence[str] = (),
    row_id_col: str | None = None,
    leave_out: Sequence[str] = (),
) -> None:
    """Import every sheet whose title is not in ``leave_out``. Sheets in ``all_rows_of`` are not deduplicated."""
    titles = {
        path: title
        for path in sheets.files
        if (title := sheet_title(path)) not in leave_out
    }
    with ScratchDir(workbook.destination.spark) as scratch:
        sheets = sheets.stored(scratch, list(titles))

        def import_sheet(path: str, title: str) -> None:
            if title in all_rows_of:
                _publish_if_absent(
                    workbook.sheet(title),
                    lambda: sheets.all_rows(path, row_id_col),
                    unique_key=None,
                )
            else:
                _publish_if_absent(workbook.sheet(title), lambda: sheets.table(path))

        run_parallel(
            workbook.destination.spark,
            lambda: workbook.destination.set_aside(
                "sheet_rows", sheets.unsound(list(titles))
            ),
            *(partial(import_sheet, path, title) for path, title in titles.items()),
        )


def sheet_title(path: str) -> str:
    return path.removeprefix(f"{WORKBOOK_FOLDER}/")


def flatten_archive_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten archived records into one column per JSON field, followed by the record id. Values are unchanged."""
    return records.select(
        *(filled(cell(name)).alias(name) for name in names if name != RECORD_ID),
        RECORD_ID,
    )


def import_archives(lines_df: DataFrame, destination: Destination) -> None:
    """Import every archive in ``lines_df``, preserving all JSON fields and their values.

    A single pass parses all lines, keeps the first per record plus all malformed lines, and partitions by file.
    """
    corrupt_record = when(isnull(RECORD_ID), struct("line_id", "line_text")).alias(
        "damage"
    )
    parsed_df = parse_lines(lines_df).select(
        "file_path", RECORD_ID, "line_id", "cells", corrupt_record
    )
    with ScratchDir(destination.spark) as scratch, case_sensitive_names(
        destination.spark
    ):
        staged_df = scratch.store(
            dedup_keep_first(
                parsed_df, ["file_path", RECORD_ID, "damage"], ["line_id"]
            ),
            ["file_path"],
        )
        valid_df = staged_df.where(isnull("damage"))
        malformed_df = staged_df.where(isnotnull("damage")).select(
            "damage.line_id", "file_path", "damage.line_text"
        )

        def import_archive(path: str) -> None:
            folder, _, name = path.partition("/")
            archive_df = valid_df.where(col("file_path") == path)
            export = destination.json_lines(f"{folder}/{path_segment(name)}")
            _publish_if_absent(
                export,
                lambda: flatten_archive_records(archive_df, member_names(archive_df)),
            )

        run_parallel(
            destination.spark,
            lambda: destination.set_aside("archive_lines", malformed_df),
            *(
                partial(import_archive, row.file_path)
                for row in MAX_FILES.collect(valid_df.select("file_path").distinct())
            ),
        )


def merge_renamed_exports(files: TabularFiles, destination: Destination) -> DataFrame:
    """Merge the files left by table renames into one CSV export per table id.

    Each cell takes its latest non-empty value, by file write time. Returns these cells with their
    originating file as ``source_path``. The source files are not modified.
    """
    sorted_files = sorted(
        files.files.values(),
        key=lambda file: (file.table_id, file.written_at, file.path),
    )
    file_order_df = create_local_df(
        destination.spark,
        ((file.path, file.table_id, index) for index, file in enumerate(sorted_files)),
        "file_path string, table_id string, age int",
    )
    deduped_df = dedup_keep_first(files.sound(), ["file_path", RECORD_ID], ["line_id"])
    latest_cells_df = (
        unpivot_cells(deduped_df.join(broadcast(file_order_df), "file_path"))
        .where(isnotnull("cell_text"))
        .groupBy("table_id", RECORD_ID, "column_name")
        .agg(
            max_by("cell_text", "age").alias("cell_text"),
            max_by("file_path", "age").alias("source_path"),
        )
    )
    cells_df = ScratchDir(destination.spark).store(latest_cells_df, ["table_id"])

    def publish(versions: list[LegacyFile]) -> None:
        table_id = versions[0].table_id
        headers = dict.fromkeys(
            header for file in reversed(versions) for header in file.headers
        )
        cell_map = map_from_entries(
            collect_list(struct("column_name", "cell_text"))
        ).alias("texts")
        records = (
            cells_df.where(col("table_id") == table_id).groupBy(RECORD_ID).agg(cell_map)
        )
        export = destination.csv(
            format_layout_path(BY_ID, versions[0].base_id, table_id, table_name="")
        )
        export.publish(
            records.select(
                *(column("texts")[header].alias(header) for header in headers)
            ),
            RECORD_ID,
        )

    map_parallel(
        destination.spark,
        publish,
        [list(group) for _, group in groupby(sorted_files, lambda file: file.table_id)],
    )
    return cells_df.select(*latest_cells_df.columns)
