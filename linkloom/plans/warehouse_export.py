"""Archive tables as newline-delimited JSON, and load such files into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.catalog import RECORD_ID
from linkloom.functions.names import require_unique_names, warehouse_name
from linkloom.operators.inference import detect_columns
from linkloom.operators.merge import MergeMode
from linkloom.plans.staging import UNCHANGED, StagedRuns
from linkloom.plans.tables import TableReport, TableSync, get_written_reports
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import case_sensitive_names
from linkloom.sources.archives import read_lines, filter_valid_lines
from linkloom.sources.destination import ARCHIVE, Destination, get_table_path
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import LoadResult, Warehouse


def read_json_with_inferred_schema(
    spark: SparkSession,
    paths: list[str],
    key: str = RECORD_ID,
    expected_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the valid lines of JSON files into a DataFrame, inferring the schema from all of them.

    The ``expected_columns`` are included even if no line contains them, as in an empty archive.
    """
    df = filter_valid_lines(read_lines(spark, paths), key)
    return df.select(
        *(
            value.alias(name)
            for name, value in detect_columns(df, [key, *expected_columns]).items()
        )
    )


def export_warehouse(
    landing: Landing,
    destination: Destination,
    warehouse: Warehouse,
    mode: MergeMode = MergeMode.INSERT_ONLY,
    key: str = RECORD_ID,
) -> tuple[list[TableReport], list[LoadResult]]:
    """Merge each table into ``JSON/{table name}.json``, then load that archive into a warehouse table.

    Raw values are preserved, including nested values and links, and are matched by exact field name. The archive
    holds the full dataset, so the table is overwritten rather than appended to, and rerunning the job adds no rows.
    """
    require_unique_names(
        {table.name for table in landing.catalog.tables}, warehouse_name
    )
    sync = TableSync(
        lambda table: destination.json_lines(get_table_path(ARCHIVE, table)),
        lambda df, _: df,
        mode,
        key,
    )
    with ScratchDir(landing.spark) as scratch, case_sensitive_names(landing.spark):
        reports = sync.run(
            StagedRuns(landing.declared(), scratch, UNCHANGED),
            landing.catalog.tables,
            destination,
        )

    def load_archive(report: TableReport) -> LoadResult:
        df = read_json_with_inferred_schema(
            landing.spark, [report.export.path], key, report.table.field_names
        )
        return warehouse.overwrite(report.table.name, df)

    return reports, map_parallel(
        landing.spark, load_archive, get_written_reports(reports)
    )
