"""Read and write record envelopes ``{"id": ..., "fields": {...}}``, one per line, under ``run_no=.../table_id=...``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from linkloom.catalog import RECORD_ID, TABLE_KEY, Catalog, FieldKind, Table
from linkloom.functions.cells import cell, compact_json, is_object, typed_cell
from linkloom.functions.control import pushdown_barrier
from linkloom.functions.dispatch import belongs_to_tables
from linkloom.functions.text import to_single_line_json
from linkloom.operators.records import with_cells
from linkloom.runtime.files import Storage
from linkloom.sources.landing import Landing


def write_envelopes(df: DataFrame, folder: str) -> None:
    """Write landed rows as envelope files. The raw text is preserved, so malformed rows produce malformed lines."""
    line = concat(
        lit('{"id":'),
        to_json(col(RECORD_ID).cast("variant")),
        lit(',"fields":'),
        coalesce(to_single_line_json(col("fields_json")), lit("null")),
        lit("}"),
    )
    df.select(*TABLE_KEY, line).write.partitionBy(*TABLE_KEY).text(folder)


def read_envelopes(
    spark: SparkSession, folder: str, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Read envelopes as ``line_text``, ``record_id`` and ``cells``, optionally limited to the partitions of ``tables``.

    ``cells`` is null for malformed lines. File path order is treated as ingestion order, and
    ``line_id`` sorts accordingly.
    """
    if any(name.startswith("run_no=") for name in Storage(spark, folder).names(folder)):
        lines = spark.read.schema(
            "line_text string, run_no bigint, table_id string"
        ).text(folder)
    else:
        null_partition_cols = {
            "run_no": lit(None).cast("bigint"),
            "table_id": lit(None).cast("string"),
        }
        lines = (
            spark.read.schema("line_text string")
            .text(folder)
            .withColumns(null_partition_cols)
        )
    # Filters cannot be pushed down past monotonically_increasing_id, so prune partitions first.
    row_id = monotonically_increasing_id().alias("row")
    line_id = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    indexed_df = (
        lines if tables is None else lines.where(belongs_to_tables(tables))
    ).withColumn("line_id", line_id)
    record_id = typed_cell(cell("id"), FieldKind.TEXT)
    cells = when(record_id.isNotNull() & is_object(cell("fields")), cell("fields"))
    return with_cells(indexed_df, "line_text").select(
        "line_id",
        *TABLE_KEY,
        "line_text",
        record_id.alias(RECORD_ID),
        pushdown_barrier(cells).alias("cells")
    )


def create_landing_from_files(
    spark: SparkSession, folder: str, catalog: Catalog
) -> Landing:
    """Create a ``Landing`` from envelope files for use in any export job. Filter the catalog to scan less data."""
    # Encode malformed lines as JSON strings, so that they appear in the quarantine but never parse as cells.
    text = coalesce(
        compact_json(col("cells")), to_json(col("line_text").cast("variant"))
    ).alias("fields_json")
    lines = read_envelopes(spark, folder, catalog.tables)
    return Landing(lines.select("line_id", *TABLE_KEY, RECORD_ID, text), catalog)
