"""Streaming jobs that compute edit activity metrics: change counts, late arrivals and sessions.

To avoid double counting, edits are deduplicated by change id using Spark's on-disk state store.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, lit

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import parse_cells
from linkloom.sources.destination import Destination
from linkloom.streaming.job import IncrementalTable, StreamJob

_RECORD_KEY = ["table_id", RECORD_ID]
_COUNT_COLUMNS = ["n_changes", "n_late", "n_unreadable"]


def _tumbling_window_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing a ``timestamp_ntz``, regardless of session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + lit(duration) * floor(
        (timestamp - epoch).cast("decimal(20,6)") / int(duration.total_seconds())
    )


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RECORD_KEY, "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


class ChangeCounts(StreamJob):
    """Count edits per table and UTC hour. Counts are stored per record, which keeps ``n_records`` exact."""

    def __init__(
        self, destination: Destination, late_threshold: timedelta = timedelta(hours=1)
    ):
        super().__init__(destination)
        self._late_after = late_threshold
        self._hours = IncrementalTable(
            destination.versioned("Hours"), _sum_hourly_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "change_id",
            *_RECORD_KEY,
            _tumbling_window_start(col("changed_at"), timedelta(hours=1)).alias(
                "hour_start"
            ),
            lit(1).alias("n_changes"),
            (col("landed_at") > col("changed_at") + lit(self._late_after))
            .cast("int")
            .alias("n_late"),
            parse_cells(col("fields_json")).isNull().cast("int").alias("n_unreadable"),
        ).dropDuplicates(["change_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.absorb_stateful(batch_id, _sum_hourly_counts(batch_df))

    def read(self) -> DataFrame:
        return (
            self._hours.read()
            .groupBy("table_id", "hour_start")
            .agg(
                count("*").alias("n_records"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            )
            .select(
                "table_id",
                "hour_start",
                "n_changes",
                "n_records",
                "n_late",
                "n_unreadable",
            )
        )


def _aggregate_time_spans(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*_RECORD_KEY, *keys).agg(
        F.min("first_change").alias("first_change"),
        F.max("last_change").alias("last_change"),
        F.sum("n_changes").alias("n_changes"),
    )


class EditSessions(StreamJob):
    """Sessionize each record's edits, starting a new session after inactivity longer than ``gap``.

    Edits are pre-aggregated into tumbling windows of length ``gap``. Edits in one window always share a session,
    so the result is exact, and the rows stored per record are bounded by the time range, not the edit count.
    """

    def __init__(
        self, destination: Destination, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(destination)
        self._gap = gap
        self._slots = IncrementalTable(
            destination.versioned("Slots"),
            lambda rows: _aggregate_time_spans(rows, "slot"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("change_id", *_RECORD_KEY, "changed_at").dropDuplicates(
            ["change_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_at = col("changed_at")
        span_cols = {
            "slot": _tumbling_window_start(changed_at, self._gap),
            "first_change": changed_at,
            "last_change": changed_at,
            "n_changes": lit(1),
        }
        self._slots.absorb_stateful(
            batch_id, _aggregate_time_spans(batch_df.withColumns(span_cols), "slot")
        )

    def read(self) -> DataFrame:
        record_window = Window.partitionBy(*_RECORD_KEY).orderBy("slot")
        is_new_session = col("first_change") > lag("last_change").over(
            record_window
        ) + lit(self._gap)
        flagged_df = self._slots.read().withColumn("after_pause", is_new_session)
        return _aggregate_time_spans(
            flagged_df.withColumn("burst", count_if("after_pause").over(record_window)),
            "burst",
        ).drop("burst")
