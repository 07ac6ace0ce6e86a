"""Shared logic for multi-table exports: sync each table, skip rejected tables, and report the results."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkloom.catalog import Table
from linkloom.errors import NameCollisionError
from linkloom.operators.merge import MergeMode, combine_snapshots
from linkloom.plans.staging import StagedRuns
from linkloom.plans.sync import SyncResult, sync_table
from linkloom.plans.takeover import import_plain_files
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.parallel import run_parallel, map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.destination import Destination
from linkloom.sources.exports import Export


@dataclass(frozen=True)
class TableReport:
    """The outcome for one table: its sync ``result``, or the reason it was rejected in ``refusal``.

    ``lags`` is true if the table's base missed the last run.
    """

    table: Table
    export: Export
    result: SyncResult | None = None
    refusal: str | None = None
    lags: bool = False

    def __str__(self) -> str:
        if (result := self.result) is None:
            return f"{self.table.name}: refused, as {self.refusal}"
        counts = f"{result.rows_inserted} rows added, {result.rows_updated} updated, {result.rows_total} in all"
        note = (
            f"; from run {self.table.run_no}, as {self.table.base_id} missed the last run"
            if self.lags
            else ""
        )
        return (
            f"{self.table.name}: {result.action} at {self.export.path}; {counts}{note}"
        )


class _ExportPlan(NamedTuple):
    """An export's rejected runs and, if any runs were accepted, their latest table definition and combined rows."""

    export: Export
    refused: list[TableReport]
    table: Table | None = None
    rows: DataFrame | None = None


@dataclass(frozen=True)
class TableSync:
    """The target, transformation and merge mode that a job uses to export each table.

    ``shape`` receives a table's staged rows and its definition. It may raise ``NameCollisionError``
    to reject the table.
    """

    export_of: Callable[[Table], Export]
    shape: Callable[[DataFrame, Table], DataFrame]
    mode: MergeMode
    key: str

    def run(
        self, staged: StagedRuns, tables: Iterable[Table], destination: Destination
    ) -> list[TableReport]:
        """Sync ``tables``, given in ascending run order, to their exports and quarantine malformed rows.

        Exports are written in parallel. Multiple runs for one export are combined into a single write.
        A plain file at an export's path is imported first, and its duplicate and malformed lines are quarantined.
        """
        exports, tables_by_path = {}, defaultdict(list)
        for table in tables:
            export = self.export_of(table)
            exports[export.path] = export
            tables_by_path[export.path].append(table)
        plans = map_parallel(
            staged.spark,
            lambda path: self._plan(staged, tables_by_path[path], exports[path]),
            exports,
        )
        if plain_exports := [
            plan.export for plan in plans if plan.table and plan.export.is_plain()
        ]:
            with ScratchDir(staged.spark) as scratch:
                import_plain_files(destination, plain_exports, scratch, self.key)

        def execute_plan(plan: _ExportPlan) -> list[TableReport]:
            if plan.table is None:
                return plan.refused
            result = sync_table(
                plan.export, plan.rows, self.mode, self.key, known_unique=True
            )
            return [
                *plan.refused,
                TableReport(
                    plan.table,
                    plan.export,
                    result,
                    lags=plan.table.base_id in lagging_bases,
                ),
            ]

        lagging_bases = staged.catalog.lagging_bases
        cell_formats = sorted({table.cell_format for table in staged.catalog.tables})
        _, *reports_per_export = run_parallel(
            staged.spark,
            lambda: destination.set_aside(
                "_".join([*cell_formats, "records"]), staged.unreadable()
            ),
            *(partial(execute_plan, plan) for plan in plans),
        )
        reports = [report for reports in reports_per_export for report in reports]
        for report in reports:
            level = logging.WARNING if report.refusal or report.lags else logging.INFO
            logging.getLogger(__name__).log(level, "%s", report)
        return reports

    def _plan(
        self, staged: StagedRuns, tables: list[Table], export: Export
    ) -> _ExportPlan:
        accepted, snapshots, rejected = [], [], []
        for table in tables:
            names_in_run = [
                other.name for other in tables if other.run_no == table.run_no
            ]
            try:
                if len(names_in_run) > 1:
                    raise NameCollisionError({export.path: names_in_run})
                # In insert-only mode the previous run's records are already included, so avoid reading them again.
                previous = accepted[-1:] if self.mode == MergeMode.INSERT_ONLY else []
                snapshots.append(
                    self.shape(staged.table(table, self.key, unless_in=previous), table)
                )
                accepted.append(table)
            except NameCollisionError as exc:
                rejected.append(TableReport(table, export, refusal=str(exc)))
        if not accepted:
            return _ExportPlan(export, rejected)
        return _ExportPlan(
            export,
            rejected,
            accepted[-1],
            combine_snapshots(snapshots, self.mode, self.key),
        )


def get_written_reports(reports: Iterable[TableReport]) -> list[TableReport]:
    """Return the last successful report for each export."""
    return [
        *{report.export.path: report for report in reports if report.result}.values()
    ]


def reports_to_df(spark: SparkSession, reports: Sequence[TableReport]) -> DataFrame:
    """Convert reports to a DataFrame. Row counts are null for rejected tables."""

    def to_row(report: TableReport) -> tuple:
        table, result = report.table, report.result
        outcome = ("refused", None, None, None, None)
        if result:
            outcome = (
                result.action,
                result.rows_before,
                result.rows_inserted,
                result.rows_updated,
                result.rows_total,
            )
        return (
            table.base_id,
            table.run_no,
            table.id,
            table.name,
            report.export.path,
            *outcome,
            report.refusal,
        )

    return create_local_df(
        spark,
        map(to_row, reports),
        "base_id string, run_no bigint, table_id string, table_name string, path string, export_action string, "
        "rows_before bigint, rows_added bigint, rows_updated bigint, rows_total bigint, refusal string",
    )
