"""Shared support for streaming jobs: exactly-once table writes, query startup and checkpoint recovery.

No job uses a watermark. Instead, every merge is commutative and associative, so late data is never
dropped and results do not depend on batch boundaries or arrival order.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkloom.errors import PublishError
from linkloom.operators.merge import convert_columns
from linkloom.runtime.metadata import create_local_df
from linkloom.runtime.session import session_settings
from linkloom.runtime.splits import find_compaction_start
from linkloom.sources.destination import Destination
from linkloom.sources.versions import Version, VersionedTable

BEFORE_FIRST_BATCH = -1

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class IncrementalTable:
    """A table that applies each micro-batch exactly once.

    Batches are appended, so write cost does not grow with the table, and folders undergo size-tiered compaction.
    ``combine`` merges rows across batches during compaction and on read. By default, rows are only unioned.
    """

    def __init__(
        self,
        table: VersionedTable,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.stored = table
        self._combine = combine

    def exists(self) -> bool:
        return self.stored.current() is not None

    def absorb(
        self, batch_id: int, build_batch: Callable[[], DataFrame | None]
    ) -> bool:
        """Append the rows from ``build_batch``, if any, and return whether the batch was new.

        The rows must already be combined within the batch.
        """
        version = self.stored.current()
        if version and version.properties["batch_id"] > batch_id > BEFORE_FIRST_BATCH:
            raise PublishError(
                f"{self.stored.path} is ahead of the stream; restore its checkpoint or start afresh"
            )
        if version and version.properties["batch_id"] >= batch_id:
            return False
        self.stored.remove_own_superseded()
        if (batch_df := build_batch()) is not None:
            version = self.stored.commit(
                batch_df,
                version,
                kept=version.folders if version else (),
                batch_id=batch_id,
            )
            if (
                start := find_compaction_start([*version.folders.values()])
            ) is not None:
                self._merge_from(version, start)
        return True

    def absorb_stateful(self, batch_id: int, batch_df: DataFrame) -> None:
        """Like ``absorb``, but write a replayed batch to the noop sink so the state store is still updated."""
        if not self.absorb(batch_id, lambda: batch_df):
            batch_df.write.format("noop").mode("append").save()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering to the distinct keys in ``keys_df`` before combining rows."""
        version = self.stored.current()
        df = self.stored.read(version)
        df = df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")
        return self._combine(df) if len(version.folders) > 1 else df

    def compact(self) -> None:
        """Compact the table into a single folder whose files can be read without ``combine``."""
        if len((version := self.stored.current()).folders) > 1:
            self._merge_from(version, 0)

    def retype(self, schema: StructType) -> None:
        """Cast stored columns to the types in ``schema``, rewriting the table only if a type differs."""
        if version := self.stored.current():
            df = self.read()
            converted_df = convert_columns(
                df, {field.name: field.dataType for field in schema}
            )
            if converted_df.dtypes != df.dtypes:
                self.stored.commit(converted_df, version, **version.properties)

    def _merge_from(self, version: Version, start: int) -> None:
        tier = replace(version, folders=dict([*version.folders.items()][start:]))
        merged_df = self._combine(self.stored.read(tier))
        self.stored.commit(
            merged_df, version, kept=[*version.folders][:start], **version.properties
        )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in a dedicated destination.

    Restarting a job with the same destination resumes it from the checkpoint.
    """

    def __init__(self, destination: Destination):
        self.destination = destination

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the tables. The batch may be a replay."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, with an optional trigger such as ``processingTime="5 minutes"``.

        State is stored off-heap in RocksDB unless the session configures another state store provider.
        """
        spark = stream_df.sparkSession
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.apply)
        writer = writer.option(
            "checkpointLocation", f"{self.destination.root}/_checkpoint"
        )
        with session_settings(
            spark,
            {
                STATE_STORE_SETTING: spark.conf.get(
                    STATE_STORE_SETTING, ROCKSDB_PROVIDER
                )
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop. The tables are created even if there is no input."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not any(progress.numInputRows for progress in query.recentProgress):
            self.apply(
                self.prepare(
                    create_local_df(
                        self.destination.spark, [], stream_df.schema.toDDL()
                    )
                ),
                BEFORE_FIRST_BATCH,
            )
