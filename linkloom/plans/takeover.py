"""Convert the plain CSV and JSON files at a destination into exports, in place.

The first valid line of each record is kept. Malformed and duplicate lines are quarantined with their
raw text, and the original file moves to the export's history once its replacement is complete.
"""

from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import cell, cell_text, filled
from linkloom.operators.inference import member_names
from linkloom.operators.merge import union_by_name
from linkloom.runtime.files import Storage
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import case_sensitive_names
from linkloom.sources.archives import parse_lines
from linkloom.sources.destination import QUARANTINE, Destination
from linkloom.sources.exports import Export
from linkloom.sources.formats import CSV, JSON_LINES
from linkloom.sources.plain import read_numbered_lines, parse_csv_lines

FORMATS_BY_SUFFIX = {
    "csv": CSV,
    "json": JSON_LINES,
    "jsonl": JSON_LINES,
    "ndjson": JSON_LINES,
}
LINE_REPORT_SCHEMA = "path string, file string, line_no bigint, record_id string, line_status string, line_text string"


def find_exports(destination: Destination) -> list[Export]:
    """Find all CSV and JSON files or directories at a destination by extension, excluding the quarantine."""
    storage = Storage(destination.spark, destination.root)

    def walk(prefix: str) -> Iterator[Export]:
        for name in storage.names(f"{destination.root}/{prefix}", "[!._]*"):
            if "." in name and (
                file_format := FORMATS_BY_SUFFIX.get(name.rpartition(".")[2])
            ):
                yield destination.export(prefix + name, file_format)
            elif prefix + name != QUARANTINE:
                yield from walk(f"{prefix}{name}/")

    return list(walk(""))


def import_plain_files(
    destination: Destination,
    exports: Iterable[Export],
    scratch: ScratchDir,
    key: str = RECORD_ID,
) -> DataFrame:
    """Import the ``exports`` that are plain files, with one scan per format regardless of the file count.

    Returns their lines with a ``line_status`` of kept, repeated or unsound, backed by tables in ``scratch``.
    Other exports are skipped, so the import is idempotent.
    """
    by_format = {CSV.name: [], JSON_LINES.name: []}
    for export in exports:
        export.recover()
        if export.file_format.name in by_format and export.is_plain():
            by_format[export.file_format.name].append(export)
    reports = map_parallel(
        destination.spark,
        partial(_import_exports, destination, scratch, key),
        filter(None, by_format.values()),
    )
    return union_by_name(
        create_local_df(destination.spark, [], LINE_REPORT_SCHEMA), *reports
    )


def _import_exports(
    destination: Destination, scratch: ScratchDir, key: str, exports: list[Export]
) -> DataFrame:
    is_csv = exports[0].file_format.is_flat
    paths = [export.path for export in exports]
    lines_df = read_numbered_lines(paths, scratch, is_csv)
    parsed_df, headers = (
        parse_csv_lines(scratch.store(lines_df), key)
        if is_csv
        else (parse_lines(lines_df, key), {})
    )
    parsed_df = scratch.store(parsed_df)

    # Join on the unique line position to avoid skew from heavily duplicated records.
    position_columns = ["file", "line_no"]
    first_lines_df = parsed_df.groupBy("source", RECORD_ID).agg(
        F.min(struct(*position_columns)).alias("first")
    )
    status = (
        when(isnull(RECORD_ID), "unsound")
        .when(isnull("first"), "repeated")
        .otherwise("kept")
    )
    joined_df = parsed_df.join(
        first_lines_df.select("first.*", "first"), position_columns, "left"
    )
    classified_df = scratch.store(
        joined_df.withColumn("line_status", status).drop("first"), ["source"]
    )
    path_column = lit(paths)[col("source")].alias("path")
    report_df = classified_df.select(
        path_column, *position_columns, RECORD_ID, "line_status", "line_text"
    )
    destination.set_aside("plain_lines", report_df.where("line_status != 'kept'"))

    def publish_export(source_index: int) -> None:
        valid_df = classified_df.where(
            (col("source") == source_index) & (col("line_status") == "kept")
        )
        names = headers.get(source_index, []) if is_csv else member_names(valid_df)
        columns = [
            (cell_text if is_csv or name == key else filled)(cell(name)).alias(name)
            for name in names or [key]
        ]
        exports[source_index].publish(valid_df.select(*columns), key)

    with nullcontext() if is_csv else case_sensitive_names(destination.spark):
        map_parallel(destination.spark, publish_export, range(len(exports)))
    return report_df
