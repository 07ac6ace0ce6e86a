"""Raw landed records and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from linkloom.catalog import RECORD_KEY, Catalog, FieldFilter, Table
from linkloom.errors import NotFoundError, SettingsError
from linkloom.functions.cells import select_cells
from linkloom.functions.dispatch import belongs_to_tables
from linkloom.operators.records import (
    deduplicate_records,
    filter_parseable_rows,
    with_cells,
)


@dataclass(frozen=True)
class Landing:
    """Raw rows ``(line_id, run_no, table_id, record_id, fields_json)`` and their catalog.

    ``line_id`` gives the ingestion order of a record's rows. The filter methods use top-level columns,
    so their predicates are pushed down to the scan and excluded rows are never parsed.
    They also drop constant columns from the deduplication ``key``: the snapshot of one table in one
    run is partitioned by record id alone, so a merge on that id needs no additional shuffle.
    """

    rows: DataFrame
    catalog: Catalog
    key: tuple[str, ...] = tuple(RECORD_KEY)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def runs(self, *run_nos: int) -> Landing:
        return self._narrowed("run_no", run_nos, lambda table: table.run_no in run_nos)

    def last_run(self) -> Landing:
        return self.runs(self.catalog.last_run)

    def newest_runs(self) -> Landing:
        """Filter to the latest run of each base, so that bases missing from the last overall run are still included."""
        latest_catalog = self.catalog.newest()
        return Landing(
            self.rows.where(belongs_to_tables(latest_catalog.tables)),
            latest_catalog,
            self.key,
        )

    def declared(self, predicate: Callable[[Table], bool] = lambda _: True) -> Landing:
        """Filter to tables with at least one declaration that matches ``predicate``."""
        table_ids = self.catalog.where(predicate).table_ids
        return self._narrowed(
            "table_id", table_ids, lambda table: table.id in table_ids
        )

    def tables(self, *names: str) -> Landing:
        table_ids = {self.catalog.table(name).id for name in names}
        return self.declared(lambda table: table.id in table_ids)

    def bases(self, base_ids: Sequence[str]) -> Landing:
        if not base_ids:
            raise SettingsError("at least one base id is required")
        if unknown_ids := sorted(set(base_ids) - set(self.catalog.base_ids)):
            raise NotFoundError(f"no schema has landed for the bases {unknown_ids}")
        return self.declared(lambda table: table.base_id in base_ids)

    def records(self) -> DataFrame:
        """Return the parseable rows with their ``cells``, including duplicates."""
        return filter_parseable_rows(self.rows)

    def unreadable(self) -> DataFrame:
        return with_cells(self.rows).where(isnull("cells")).drop("cells")

    def snapshot(self, *columns: Column | str) -> DataFrame:
        """Return the first parseable row per run and record, selecting ``columns`` (default: ``cells``)."""
        return deduplicate_records(
            self.records(), *(columns or ["cells"]), key=self.key
        )

    def snapshot_of(self, field_filter: FieldFilter) -> DataFrame:
        """Return a snapshot of tables with fields matching ``field_filter``, keeping only those fields in ``cells``."""
        cells = select_cells(
            field.name for _, field in self.catalog.fields(field_filter)
        )
        return self.declared(
            lambda table: any(map(field_filter, table.fields))
        ).snapshot(cells)

    def _narrowed(
        self, col_name: str, values: Sequence, predicate: Callable[[Table], bool]
    ) -> Landing:
        key = tuple(
            key_col for key_col in self.key if key_col != col_name or len(values) > 1
        )
        return Landing(
            self.rows.where(col(col_name).isin(*values)),
            self.catalog.where(predicate),
            key,
        )
