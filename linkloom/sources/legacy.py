"""Parse legacy exports produced by earlier scripts and ingested line by line.

A line or row is *valid* if it parses independently and has a record id. Values are not cast.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.errors import NotFoundError
from linkloom.functions.control import pushdown_barrier
from linkloom.functions.text import empty_as_null, has_balanced_quotes, split_quoted
from linkloom.operators.keys import dedup_keep_first
from linkloom.runtime.metadata import MAX_FILES, create_local_df
from linkloom.runtime.scratch import ScratchDir


@dataclass(frozen=True)
class LegacyFile:
    """Metadata for one legacy export: a ``csv`` file, a ``sheet`` or an ``ndjson`` archive."""

    path: str
    kind: str
    base_id: str
    table_id: str
    written_at: datetime
    headers: list[str]


def load_file_inventory(export_files: DataFrame) -> list[LegacyFile]:
    """Collect the legacy file inventory, sorted by path. Its size is checked, so it is safe to broadcast."""
    inventory_df = export_files.select(
        "file_path", "file_kind", "base_id", "table_id", "written_at", "headers"
    )
    return [LegacyFile(*row) for row in sorted(MAX_FILES.collect(inventory_df))]


def map_files_to_tables(spark: SparkSession, files: list[LegacyFile]) -> DataFrame:
    """Build a lookup table from file path to source table id."""
    return create_local_df(
        spark,
        ((file.path, file.table_id) for file in files),
        "file_path string, table_id string",
    )


class TabularFiles:
    """CSV or sheet rows ``(line_id, file_path, cells)`` whose cells map to headers by position."""

    def __init__(self, df: DataFrame, files: list[LegacyFile]):
        self.files = {file.path: file for file in files}
        headers_df = create_local_df(
            df.sparkSession,
            ((file.path, file.headers) for file in files),
            "file_path string, headers array<string>",
        )
        key_position = (array_position("headers", RECORD_ID) - 1).cast("int")
        key = when(
            size("cells") == size("headers"), empty_as_null(get("cells", key_position))
        )
        self._rows = df.join(broadcast(headers_df), "file_path", "left").withColumn(
            RECORD_ID, key
        )

    @classmethod
    def of_csv_lines(cls, lines: DataFrame, files: list[LegacyFile]) -> TabularFiles:
        """Parse each CSV line independently, so an unclosed quote cannot corrupt the next line."""
        text = col("line_text")
        cells = when(has_balanced_quotes(text), split_quoted(text, ","))
        return cls(
            lines.withColumn("cells", pushdown_barrier(cells)),
            [file for file in files if file.kind == "csv"],
        )

    @classmethod
    def of_sheet_rows(cls, df: DataFrame, files: list[LegacyFile]) -> TabularFiles:
        return cls(
            df.withColumnRenamed("row_id", "line_id"),
            [file for file in files if file.kind == "sheet"],
        )

    def stored(self, scratch: ScratchDir, paths: list[str]) -> TabularFiles:
        """Parse the given files in one scan and materialize them in scratch, partitioned by path for per-file reads."""
        subset = copy(self)
        subset.files = {path: self.files[path] for path in paths}
        subset._rows = scratch.store(
            self._rows.where(col("file_path").isin(paths)), ["file_path"]
        )
        return subset

    def headers(self, path: str) -> list[str]:
        if path not in self.files:
            raise NotFoundError(f"no earlier export {path!r} among {list(self.files)}")
        return self.files[path].headers

    def sound(self, *paths: str) -> DataFrame:
        """Return the valid rows of the given files (default: all), with ``record_id``, ``cells`` and ``headers``."""
        df = self._rows.where(col("file_path").isin(*paths)) if paths else self._rows
        return df.where(isnotnull(RECORD_ID)).select(
            "line_id", "file_path", RECORD_ID, "cells", "headers"
        )

    def unsound(self, paths: list[str]) -> DataFrame:
        """Return the invalid rows of the given files, as they were ingested."""
        return self._rows.where(col("file_path").isin(paths) & isnull(RECORD_ID)).drop(
            RECORD_ID, "headers"
        )

    def cells(self, *paths: str) -> DataFrame:
        """Unpivot valid rows into ``column_name`` and ``cell_text``. Empty strings become null."""
        return unpivot_cells(self.sound(*paths))

    def column(self, path: str, header: str) -> Column:
        """Return the column for one of a file's headers; null if the cell is empty or the header is missing."""
        headers = self.headers(path)
        return (
            empty_as_null(col("cells")[headers.index(header)])
            if header in headers
            else lit(None).cast("string")
        )

    def all_rows(self, path: str, line_id_alias: str | None = None) -> DataFrame:
        """Return a file's valid rows with its headers as columns, optionally preceded by the line id."""
        line_id_cols = [col("line_id").alias(line_id_alias)] if line_id_alias else []
        return self.sound(path).select(*line_id_cols, *self._columns(path))

    def table(self, path: str) -> DataFrame:
        """Return a file's first valid row per record id, with its headers as columns."""
        valid_df = self.sound(path).select("line_id", RECORD_ID, "cells")
        return dedup_keep_first(valid_df, [RECORD_ID], ["line_id"]).select(
            *self._columns(path)
        )

    def _columns(self, path: str) -> list[Column]:
        return [
            self.column(path, header).alias(header) for header in self.headers(path)
        ]


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot the ``headers`` and ``cells`` arrays into one ``(column_name, cell_text)`` row per cell."""
    id_cols = [name for name in df.columns if name not in ("headers", "cells")]
    pairs = inline(arrays_zip("headers", "cells")).alias("column_name", "cell_text")
    return df.select(*id_cols, pairs).withColumn(
        "cell_text", empty_as_null(col("cell_text"))
    )
