"""Publish a base as a star schema: facts with resolved links, a bridge table per fact, and scalar dimensions."""

from collections.abc import Sequence

from linkloom.catalog import RECORD_ID, Table
from linkloom.functions.names import require_unique_names, warehouse_name
from linkloom.operators.merge import MergeMode
from linkloom.operators.star import (
    bridge_name,
    build_bridge_table,
    build_dimension_table,
)
from linkloom.plans.staging import RESOLVED_TEXT, RESOLVED_TYPED, StagedRuns
from linkloom.plans.tables import TableReport, TableSync, get_written_reports
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import LoadResult, Warehouse
from linkloom.sources.workbook import Workbook


def _get_sheet_titles(landing: Landing, fact_tables: Sequence[str]) -> list[str]:
    return [
        *{table.name for table in landing.catalog.tables},
        *map(bridge_name, set(fact_tables)),
    ]


def export_star(
    landing: Landing,
    workbook: Workbook,
    fact_tables: Sequence[str],
    mode: MergeMode = MergeMode.INSERT_ONLY,
    key: str = RECORD_ID,
    bridge_lookups: bool = True,
) -> list[TableReport]:
    """Merge each table, as text, into the sheet of the same name, and rebuild each fact's bridge table.

    A bridge table has multiple rows per key and cannot be merged, so it is derived from the merged fact table.
    Lookup fields multiply its rows with values the links already imply; disable ``bridge_lookups`` to keep
    them in the fact table only.
    """
    require_unique_names(_get_sheet_titles(landing, fact_tables), str)
    facts = landing.tables(*fact_tables).catalog.tables
    sync = TableSync(
        export_of=lambda table: workbook.sheet(table.name),
        shape=lambda df, table: (
            df if table in facts else build_dimension_table(df, table)
        ),
        mode=mode,
        key=key,
    )
    with ScratchDir(landing.spark) as scratch:
        staged = StagedRuns(landing.declared(), scratch, RESOLVED_TEXT, facts)
        reports = sync.run(staged, landing.catalog.tables, workbook.destination)

    def rebuild_bridge(fact_report: TableReport) -> None:
        table = (
            fact_report.table if bridge_lookups else fact_report.table.without_lookups()
        )
        workbook.sheet(bridge_name(table.name)).publish(
            build_bridge_table(fact_report.export.read(), table, [key])
        )

    map_parallel(
        landing.spark,
        rebuild_bridge,
        [report for report in get_written_reports(reports) if report.table in facts],
    )
    return reports


def export_star_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    fact_tables: Sequence[str],
    key: str = RECORD_ID,
) -> list[tuple[str, LoadResult]]:
    """Create or replace typed tables from the last run, and return each table's role and load result."""
    landing = landing.last_run().declared()
    require_unique_names(_get_sheet_titles(landing, fact_tables), warehouse_name)
    facts = landing.tables(*fact_tables).catalog.tables
    with ScratchDir(landing.spark) as scratch:
        staged = StagedRuns(landing, scratch, RESOLVED_TYPED, facts)

        def load_table(table: Table) -> list[tuple[str, LoadResult]]:
            df = staged.table(table, key)
            if table not in facts:
                return [
                    (
                        "dimension",
                        warehouse.overwrite(
                            table.name, build_dimension_table(df, table)
                        ),
                    )
                ]
            fact_result = warehouse.overwrite(table.name, df)
            bridge_df = build_bridge_table(
                warehouse.read(table.name).toDF(*df.columns), table, [key]
            )
            return [
                ("fact", fact_result),
                ("bridge", warehouse.overwrite(bridge_name(table.name), bridge_df)),
            ]

        return [
            result
            for results in map_parallel(
                landing.spark, load_table, landing.catalog.tables
            )
            for result in results
        ]
