"""Propagate record deletions from the source to published exports and warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from linkloom.catalog import RECORD_ID, TABLE_KEY
from linkloom.functions.names import column
from linkloom.operators.skew import lookup_join
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.parallel import map_parallel
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.session import case_sensitive_names
from linkloom.sources.exports import Export
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PurgeTarget:
    """A dataset derived from one source table, with any number of rows per record."""

    base_id: str
    table_id: str
    read: Callable[[], DataFrame]
    replace: Callable[[DataFrame], object]


def make_export_purge_target(
    base_id: str, table_id: str, export: Export
) -> PurgeTarget:
    """Create a purge target for a CSV export, archive, sheet or bridge table."""

    def read() -> DataFrame:
        export.recover()
        return export.read()

    def overwrite(df: DataFrame) -> None:
        version = export.current()
        export.publish(df, version and version.unique_key)

    return PurgeTarget(base_id, table_id, read, overwrite)


def make_warehouse_purge_target(
    base_id: str, table_id: str, warehouse: Warehouse, name: str
) -> PurgeTarget:
    def overwrite(df: DataFrame) -> None:
        warehouse.rewrite(name, df, warehouse.layout(name))

    return PurgeTarget(base_id, table_id, lambda: warehouse.read(name), overwrite)


def purge_deleted_records(
    landing: Landing, targets: Sequence[PurgeTarget], key: str = RECORD_ID
) -> list[int]:
    """Delete records missing from their base's latest run, and return the deleted row count per target.

    A malformed row does not count as a deletion, so its record is retained. A table with no rows in that
    run is skipped, as its fetch may have failed. The landing keys are read once for all targets, and
    a target is only rewritten if it has rows to delete.
    """
    latest_runs = landing.catalog.newest_runs
    table_keys = {
        (latest_runs[target.base_id], target.table_id)
        for target in targets
        if target.base_id in latest_runs
    }
    tables_df = create_local_df(
        landing.spark, table_keys, "run_no bigint, table_id string"
    )
    latest_df = landing.rows.where(col("run_no").isin(*latest_runs.values())).join(
        broadcast(tables_df), TABLE_KEY
    )
    with ScratchDir(landing.spark) as scratch, case_sensitive_names(landing.spark):
        active_keys_df = scratch.store(
            latest_df.select("table_id", col(RECORD_ID).alias("__key")).distinct(),
            ["table_id"],
        )

        def purge(target: PurgeTarget) -> int:
            keys_df = active_keys_df.where(col("table_id") == target.table_id).select(
                "__key"
            )
            if keys_df.isEmpty():
                return 0
            df = target.read()
            keyed_df = df.withColumn("__key", column(key).cast("string"))
            n_deleted = (
                keyed_df.groupBy("__key")
                .count()
                .join(keys_df, "__key", "anti")
                .agg(F.sum("count"))
                .first()[0]
            )
            if n_deleted:
                hashed_df = keyed_df.withColumn(
                    "__row", xxhash64(struct("*").cast("string"))
                )
                retained_df = lookup_join(
                    hashed_df, keys_df, ["__key"], ["__row"], "semi"
                )
                target.replace(retained_df.select(*map(column, df.columns)))
            return n_deleted or 0

        return map_parallel(landing.spark, purge, targets)
