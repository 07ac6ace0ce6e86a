"""Helpers shared by the query modules."""

from collections.abc import Callable, Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.functions.names import column
from linkloom.operators.columns import melt
from linkloom.operators.merge import union_by_name
from linkloom.plans.tables import TableReport, get_written_reports
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.destination import Destination
from linkloom.sources.folder import DataFolder
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import Warehouse

MOVIES_SHEET = "Workbook/Movies"
MOVIES_BRIDGE_SHEET = "Workbook/Movies JOIN"
MOVIES_ARCHIVE = "JSON/Movies.json"


def load_film_base(spark: SparkSession, data_dir: str) -> Landing:
    """Load the film base, the only base ingested as JSON cells."""
    return DataFolder(spark, data_dir).json_landing()


def create_temp_destination(spark: SparkSession) -> Destination:
    """Create an empty destination in the shared scratch directory that lasts until the application exits."""
    return Destination(spark, ScratchDir(spark).path)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse namespace whose files last until the application exits."""
    return Warehouse(spark, f"linkloom_{uuid4().hex}", ScratchDir(spark).path)


def select_and_rename(df: DataFrame, *column_names: str, **aliases: str) -> DataFrame:
    """Select ``column_names``, followed by columns aliased as ``new_name="Old Name"``."""
    return df.select(
        *map(column, column_names),
        *(column(old_name).alias(new_name) for new_name, old_name in aliases.items()),
    )


def unpivot_tables(
    spark: SparkSession, labels: list[str], tables: Iterable[tuple[tuple, DataFrame]]
) -> DataFrame:
    """Unpivot the tables to one row per non-null cell, tagged with each table's values for the ``labels`` columns."""
    ddl = ", ".join(
        f"{name} string" for name in [*labels, "record_id", "column_name", "cell_text"]
    )
    unpivoted_dfs = [
        melt(df).select(
            *(
                lit(value).alias(label)
                for label, value in zip(labels, label_values, strict=True)
            ),
            "*",
        )
        for label_values, df in tables
    ]
    return union_by_name(create_local_df(spark, [], ddl), *unpivoted_dfs)


def read_exported_cells(
    spark: SparkSession,
    reports: Iterable[TableReport],
    **label_getters: Callable[[TableReport], str],
) -> DataFrame:
    """Read back every export that a job wrote, as one row per non-empty cell."""
    tables = [
        (
            tuple(get_label(report) for get_label in label_getters.values()),
            report.export.read(),
        )
        for report in get_written_reports(reports)
    ]
    return unpivot_tables(spark, list(label_getters), tables)


def read_cells_by_path(
    destination: Destination, reports: Iterable[TableReport]
) -> DataFrame:
    def get_relative_path(report: TableReport) -> str:
        return unquote(report.export.path.removeprefix(f"{destination.root}/"))

    return read_exported_cells(destination.spark, reports, file_path=get_relative_path)
