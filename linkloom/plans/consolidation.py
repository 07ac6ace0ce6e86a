"""Consolidate tables from multiple bases into one warehouse table per table name."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkloom.catalog import Table
from linkloom.errors import NameCollisionError
from linkloom.functions.names import disambiguate_names, warehouse_name
from linkloom.operators.columns import normalize_headers
from linkloom.operators.merge import union_by_name
from linkloom.plans.staging import TEXT, StagedRuns
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import LoadResult, Warehouse

# Normalized headers have no uppercase letters or spaces, so they cannot collide with these lineage columns.
SOURCE_BASE = "Source Base"
SOURCE_RUN = "Source Run"


@dataclass(frozen=True)
class ConsolidationResult:
    """Load results by table name, the run used for each lagging base, unfetched bases, and rejected tables."""

    loads: dict[str, LoadResult]
    lagging: dict[str, int]
    unfetched: list[str]
    refused: dict[Table, str]

    def problems(self) -> list[str]:
        return [
            *(
                f"{base_id}: lags behind, taken from run {run_no}"
                for base_id, run_no in self.lagging.items()
            ),
            *(f"{base_id}: has never been fetched" for base_id in self.unfetched),
            *(
                f"{table.base_id}/{table.name}: refused, as {reason}"
                for table, reason in self.refused.items()
            ),
        ]


def consolidate_bases(
    landing: Landing, warehouse: Warehouse, base_ids: Sequence[str]
) -> ConsolidationResult:
    """Create or replace one warehouse table per table name from each base's latest run, with cells as text.

    Columns match by normalized header and are null for bases that lack them. Each row includes its source
    base and run to distinguish record ids shared across bases. Reported problems do not block other tables.
    """
    latest_runs = landing.declared(
        lambda table: table.base_id in base_ids
    ).newest_runs()
    dfs_by_name: dict[str, list[DataFrame]] = {}
    rejected = {}
    with ScratchDir(landing.spark) as scratch:
        staged = StagedRuns(latest_runs, scratch, TEXT)
        for table in latest_runs.catalog.tables:
            try:
                df = normalize_headers(staged.table(table))
            except NameCollisionError as exc:
                rejected[table] = str(exc)
                continue
            lineage_cols = {
                SOURCE_BASE: lit(table.base_id),
                SOURCE_RUN: lit(table.run_no).cast("bigint"),
            }
            dfs_by_name.setdefault(table.name, []).append(df.withColumns(lineage_cols))
        target_names = disambiguate_names(list(dfs_by_name), warehouse_name)

        def load_table(name: str) -> LoadResult:
            return warehouse.overwrite(
                target_names[name], union_by_name(*dfs_by_name[name])
            )

        load_results = map_parallel(landing.spark, load_table, dfs_by_name)

    lagging = {
        base_id: run_no
        for base_id, run_no in landing.catalog.lagging_bases.items()
        if base_id in base_ids
    }
    unfetched = sorted(set(base_ids) - landing.catalog.newest_runs.keys())
    result = ConsolidationResult(
        dict(zip(dfs_by_name, load_results, strict=True)), lagging, unfetched, rejected
    )
    for problem in result.problems():
        logging.getLogger(__name__).warning("%s", problem)
    return result
