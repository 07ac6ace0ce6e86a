"""Test crash recovery by injecting failures into a sync's write and replace phases, retrying after each.

Like a killed process, a failed attempt performs no cleanup. Recovery depends on the storage's file creation
and rename semantics, so run this once on each new destination type before using it for real exports.
"""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from linkloom.operators.merge import MergeMode
from linkloom.plans.sync import SyncResult, sync_table
from linkloom.runtime.files import OwnFolder
from linkloom.sources.exports import Export


class _InjectedFailure(Exception):
    pass


class _FailDuringWrite(Export):
    """Fails after writing only the first partition, leaving the partial output behind."""

    def _fill(self, folder: OwnFolder, df: DataFrame) -> None:
        super()._fill(folder, df.where(spark_partition_id() == 0))
        raise _InjectedFailure


class _FailDuringReplace(Export):
    """Fails after the first rename, with either the old version moved out or some new files moved in."""

    def _move(self, source: str, target: str) -> None:
        super()._move(source, target)
        raise _InjectedFailure


def sync_with_injected_failures(
    export: Export, df: DataFrame, mode: MergeMode, **options
) -> SyncResult:
    """Run ``sync_table`` with injected failures and retries, producing the same rows as a normal sync.

    Attempts share only the storage and the run id.
    """
    for export_cls in (_FailDuringWrite, _FailDuringReplace):
        failing_export = export_cls(
            export.spark,
            export.path,
            export.file_format,
            export.partition_by,
            export.run_id,
        )
        with suppress(_InjectedFailure):
            sync_table(failing_export, df, mode, **options)
    return sync_table(export, df, mode, **options)
