"""Read landed runs, record changes and legacy exports from a folder of Parquet tables."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.catalog import Catalog
from linkloom.errors import NotFoundError
from linkloom.runtime.files import Storage
from linkloom.runtime.splits import suggest_partition_count
from linkloom.sources.landing import Landing
from linkloom.sources.legacy import TabularFiles, LegacyFile, load_file_inventory
from linkloom.sources.schemas import load_catalog, parse_schemas

_RECORDS = "line_id bigint, run_no bigint, table_id string, record_id string, fields_json string"
_LINES = "line_id bigint, file_path string, line_text string"

# Read schema for each ``<name>.parquet``, which may be a file or a folder.
SCHEMAS = {
    "base_schemas": "base_id string, run_no bigint, cell_format string, schema_json string",
    "json_records": _RECORDS,
    "text_records": _RECORDS,
    "record_changes": (
        "change_id bigint, table_id string, record_id string, changed_at timestamp_ntz, "
        "landed_at timestamp_ntz, fields_json string"
    ),
    "export_files": (
        "file_path string, file_kind string, base_id string, table_id string, "
        "written_at timestamp_ntz, headers array<string>"
    ),
    "csv_lines": _LINES,
    "sheet_rows": "row_id bigint, file_path string, cells array<string>",
    "archive_lines": _LINES,
}
RECORD_TABLES = {"json": "json_records", "string": "text_records"}
DEFAULT_BATCH_BYTES = 64 << 30


class DataFolder:
    """Exposes the tables under one path as job inputs: landings, streams and legacy exports."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._storage = Storage(spark, path)

    def table(self, name: str) -> DataFrame:
        path = f"{self.path}/{name}.parquet"
        if not self._storage.exists(path):
            raise NotFoundError(f"there is no table at {path}")
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(path)

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Stream a table's files as they arrive, in micro-batches of about ``batch_bytes``."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        path = f"{self.path}/{name}.parquet"
        if not self._storage.is_file(path):
            return reader.parquet(path)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return self._spread(
            reader.parquet(f"{self.path}/{{{name}.parquet}}"), self.table(name)
        )

    def _to_parse(self, name: str) -> DataFrame:
        """Read a table of raw text, repartitioning it if needed to parallelize parsing."""
        df = self.table(name)
        return self._spread(df, df)

    @staticmethod
    def _spread(df: DataFrame, scan_df: DataFrame) -> DataFrame:
        n_partitions = suggest_partition_count(scan_df)
        return df.repartition(n_partitions, df.columns[0]) if n_partitions else df

    @cached_property
    def catalog(self) -> Catalog:
        return load_catalog(parse_schemas(self.table("base_schemas")))

    def json_landing(self) -> Landing:
        """Return the landing for bases fetched as JSON cells."""
        return self._landing(["json"])

    def text_landing(self) -> Landing:
        """Return the landing for bases fetched as display text."""
        return self._landing(["string"])

    def landing(self) -> Landing:
        """Return the landing for all bases. Table ids are unique across bases."""
        return self._landing(
            sorted({table.cell_format for table in self.catalog.tables}) or ["json"]
        )

    def _landing(self, cell_formats: list[str]) -> Landing:
        df = reduce(
            DataFrame.unionByName,
            (self._to_parse(RECORD_TABLES[fmt]) for fmt in cell_formats),
        )
        return Landing(
            df, self.catalog.where(lambda table: table.cell_format in cell_formats)
        )

    @cached_property
    def legacy_files(self) -> list[LegacyFile]:
        return load_file_inventory(self.table("export_files"))

    def csv_files(self) -> TabularFiles:
        return TabularFiles.of_csv_lines(self._to_parse("csv_lines"), self.legacy_files)

    def sheets(self) -> TabularFiles:
        return TabularFiles.of_sheet_rows(self.table("sheet_rows"), self.legacy_files)

    def archive_lines(self, *paths: str) -> DataFrame:
        lines = self._to_parse("archive_lines")
        return lines.where(col("file_path").isin(*paths)) if paths else lines
