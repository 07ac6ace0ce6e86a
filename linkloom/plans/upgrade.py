"""Recover structure and types from CSV exports that were written without a schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from linkloom.catalog import RECORD_ID, Catalog
from linkloom.functions.literals import list_literal_to_json
from linkloom.functions.names import header_name
from linkloom.operators.profiles import propose_text_types
from linkloom.runtime.metadata import create_local_df
from linkloom.sources.legacy import TabularFiles

_COLUMN_KEY = ["file_path", "column_name"]
_COLUMN_KEY_DDL = "file_path string, column_name string"


def convert_list_literals_to_json(files: TabularFiles, catalog: Catalog) -> DataFrame:
    """Convert each non-empty cell of a declared list column to ``list_json``, or null if it is not a list."""
    cells_df = files.cells().where(isnotnull("cell_text"))
    list_columns = {
        (file.path, header_name(field.name))
        for file in files.files.values()
        for table in catalog.history(file.table_id)
        for field in table.lists
    }
    literals_df = cells_df.join(
        broadcast(
            create_local_df(
                cells_df.sparkSession, sorted(list_columns), _COLUMN_KEY_DDL
            )
        ),
        _COLUMN_KEY,
    )
    list_json = list_literal_to_json(col("cell_text")).alias("list_json")
    return literals_df.select(
        "line_id", "file_path", RECORD_ID, "column_name", list_json
    )


def infer_column_types(files: TabularFiles) -> DataFrame:
    """Infer a type for every column of every file, including columns with no values."""
    cells_df = files.cells()
    headers = (
        (file.path, header) for file in files.files.values() for header in file.headers
    )
    placeholders_df = create_local_df(cells_df.sparkSession, headers, _COLUMN_KEY_DDL)
    return propose_text_types(
        cells_df.unionByName(placeholders_df, allowMissingColumns=True), _COLUMN_KEY
    )
