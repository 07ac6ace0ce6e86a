"""Output destinations (a root folder or bucket prefix) and the path layouts of their tables."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from linkloom.catalog import Table
from linkloom.errors import SettingsError
from linkloom.functions.names import path_segment
from linkloom.sources.exports import Export
from linkloom.sources.formats import CSV, JSON_LINES, PARQUET, FileFormat
from linkloom.sources.versions import VersionedTable

# Path templates for exports. The first uses a folder per table name; the second is stable across table renames.
BY_NAME_AND_ID = "Tables/{table_name}/{table_id}.csv"
BY_ID = "Tables/{table_id}.csv"
BY_BASE = "Bases/{base_id}/Tables/{table_name}.csv"
ARCHIVE = "JSON/{table_slug}.json"

QUARANTINE = "Quarantine"


def format_layout_path(
    layout: str, base_id: str, table_id: str, table_name: str
) -> str:
    """Render a path template. ``table_slug`` is the table name with spaces replaced by underscores."""
    placeholders = {
        "base_id": base_id,
        "table_id": table_id,
        "table_name": table_name,
        "table_slug": table_name.replace(" ", "_"),
    }
    try:
        return layout.format(
            **{name: path_segment(value) for name, value in placeholders.items()}
        )
    except (KeyError, IndexError, ValueError) as error:
        raise SettingsError(
            f"the layout {layout!r} may only use {sorted(placeholders)}"
        ) from error


def require_valid_layout(layout: str) -> None:
    first_path, second_path = (
        format_layout_path(layout, "base", name, name) for name in ("one", "other")
    )
    if first_path == second_path or ".." in first_path.split("/"):
        raise SettingsError(
            f"the layout {layout!r} must give each table a path of its own within the destination"
        )


def get_table_path(layout: str, table: Table) -> str:
    return format_layout_path(layout, table.base_id, table.id, table.name)


class Destination:
    """An output root at any URI that Spark can write to: a folder, ``s3a://...``, ``abfss://...``, ``gs://...``.

    Use the same ``run_id`` for every attempt of a run, so that retries clean up its partial writes.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        if not root or not root.strip():
            raise SettingsError("a destination is required")
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self._quarantine_lock = Lock()

    def export(self, path: str, file_format: FileFormat, *partition_by: str) -> Export:
        return Export(
            self.spark, self._within(path), file_format, partition_by, self.run_id
        )

    def versioned(
        self, path: str, file_format: FileFormat = PARQUET, *partition_by: str
    ) -> VersionedTable:
        return VersionedTable(self.spark, self._within(path), file_format, partition_by)

    def csv(self, path: str) -> Export:
        return self.export(path, CSV)

    def json_lines(self, path: str, *partition_by: str) -> Export:
        return self.export(path, JSON_LINES, *partition_by)

    def parquet(self, path: str, *partition_by: str) -> Export:
        return self.export(path, PARQUET, *partition_by)

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Append malformed rows to the named quarantine table for inspection and repair."""
        with self._quarantine_lock:
            self.json_lines(f"{QUARANTINE}/{name}").append(df)

    def quarantined(self, name: str) -> DataFrame:
        """Read the named quarantine table, deduplicated because reruns may append the same rows."""
        return self.json_lines(f"{QUARANTINE}/{name}").read().distinct()

    def _within(self, path: str) -> str:
        if ".." in path.split("/"):
            raise SettingsError(f"the path {path!r} leads out of the destination")
        return f"{self.root}/{path}"
