"""Read and write newline-delimited JSON archives, where each line is a flat object of a record's cells and id.

A line is *valid* if it is one complete JSON object whose id is a non-empty string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    to_json,
)

from linkloom.catalog import RECORD_ID, FieldKind
from linkloom.functions.cells import all_cell_texts, cell, flat_cell, typed_cell
from linkloom.functions.text import empty_as_null, to_single_line_json
from linkloom.operators.keys import dedup_keep_first
from linkloom.operators.records import with_cells


def serialize_records(records: DataFrame) -> DataFrame:
    """Serialize each record's id and the text of its non-blank cells to JSON in ``line_text``."""
    cell_texts = map_filter(
        all_cell_texts(), lambda name, text: text.isNotNull() & (name != RECORD_ID)
    )
    record_map = map_concat(cell_texts, create_map(lit(RECORD_ID), RECORD_ID))
    return records.select(to_json(record_map).alias("line_text"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to text files, including malformed lines."""
    lines.select(to_single_line_json(col("line_text"))).write.text(folder)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.text(paths).toDF("line_text")


def parse_lines(lines: DataFrame, id_field: str = RECORD_ID) -> DataFrame:
    """Add the parsed ``cells`` and ``record_id`` columns. ``record_id`` is null for invalid lines."""
    return with_cells(lines, "line_text").withColumn(
        RECORD_ID, empty_as_null(typed_cell(cell(id_field), FieldKind.TEXT))
    )


def filter_valid_lines(lines: DataFrame, id_field: str = RECORD_ID) -> DataFrame:
    """Return the valid lines with their parsed ``cells`` and ``record_id``."""
    return parse_lines(lines, id_field).where(isnotnull(RECORD_ID))


def filter_malformed_lines(lines: DataFrame, id_field: str = RECORD_ID) -> DataFrame:
    return parse_lines(lines, id_field).where(isnull(RECORD_ID)).select(*lines.columns)


def parse_typed_lines(
    lines: DataFrame, kinds: Mapping[str, FieldKind], lists_as_json: bool = False
) -> DataFrame:
    """Parse valid lines into typed columns. A type mismatch sets only the affected value to null."""
    parse = flat_cell if lists_as_json else typed_cell
    return filter_valid_lines(lines).select(
        RECORD_ID,
        *(parse(cell(name), kind).alias(name) for name, kind in kinds.items())
    )


def deduplicate_archive_records(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep the first valid line per ``file_path`` and record id, selecting ``columns`` (default: ``cells``)."""
    keys = ["file_path", RECORD_ID]
    projected_df = filter_valid_lines(lines).select(
        *keys, "line_id", *(columns or ["cells"])
    )
    return dedup_keep_first(projected_df, keys, ["line_id"]).drop("line_id")
