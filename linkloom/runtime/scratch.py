"""Materialize intermediate tables on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.errors import SettingsError
from linkloom.runtime.files import OwnFolder, Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. Only local mode falls back to the temp directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class ScratchDir:
    """A private temporary directory for intermediate tables.

    As a context manager, it is deleted on exit. Otherwise it is kept until the enclosing
    ``scratch_scope`` or the application exits, so that lazily evaluated results remain readable.
    """

    def __init__(self, spark: SparkSession):
        parent = get_shared_folder(spark)
        self._storage = Storage(spark, parent)
        self._folder = self._storage.new_folder(parent, "linkloom")
        self._folder.remove_at_exit()
        self._tables: dict[DataFrame, OwnFolder] = {}
        self.spark, self.path = spark, self._folder.path
        if (scope := _active_scope.get()) is not None:
            scope.push(self)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate lineage, get accurate size statistics and allow column pruning."""
        folder = self._storage.new_folder(self.path, "table")
        df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        stored_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
        self._tables[stored_df] = folder
        return stored_df

    def store_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` with ``store`` and compute aggregate metrics in the same pass."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return stored_df, observation.get

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``store``. Other DataFrames are ignored."""
        for df in dfs:
            if df in self._tables:
                self._tables.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created in the block on exit. Consume dependent results inside the block."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to avoid recomputing it in a plan that reads it several times."""
    return ScratchDir(df.sparkSession).store(df)
