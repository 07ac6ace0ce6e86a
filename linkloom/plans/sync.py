"""Create or incrementally update a single table's export."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit

from linkloom.catalog import RECORD_ID
from linkloom.functions.names import column
from linkloom.operators.keys import require_unique_keys
from linkloom.operators.merge import (
    OUTCOME_COLUMN,
    MergeMode,
    MergeOutcome,
    merge_with_outcome,
    compute_insert_only_outcomes,
)
from linkloom.sources.exports import Export

# Compact an export once it has accumulated files from this many writes.
MAX_WRITES = 32
_RESULT_OUTCOMES = tuple(
    outcome for outcome in MergeOutcome if outcome is not MergeOutcome.IGNORED
)


@dataclass(frozen=True)
class SyncResult:
    """Sync metrics. ``action`` is created or merged; ``rows_updated`` counts existing rows with a changed value."""

    action: str
    rows_in: int
    rows_inserted: int
    rows_updated: int
    rows_total: int

    @property
    def rows_before(self) -> int:
        return self.rows_total - self.rows_inserted


def sync_table(
    export: Export,
    df: DataFrame,
    mode: MergeMode,
    key: str = RECORD_ID,
    drift_to_text: bool = False,
    known_unique: bool = False,
) -> SyncResult:
    """Create the export if it does not exist; otherwise merge ``df`` into it and publish the result.

    Keys are validated on both sides before any write, except where they are known to be unique:
    in a version published by a previous sync, and in ``df`` if ``known_unique`` is set.
    An insert-only merge with no schema changes appends only the new rows.
    """
    export.recover()
    if not known_unique:
        require_unique_keys(df, key, "the incoming rows")
    if not export.exists():
        return _write_with_metrics(
            "created",
            export.publish,
            df.withColumn(OUTCOME_COLUMN, lit(MergeOutcome.INSERTED)),
            key,
        )

    version = export.current()
    existing_df = export.read(df.schema)
    if version is None or version.unique_key != key:
        require_unique_keys(existing_df, key, export.path)
    can_append = (
        version
        and version.n_writes < MAX_WRITES
        and set(df.dtypes) <= set(existing_df.dtypes)
    )
    if MergeMode(mode) is MergeMode.INSERT_ONLY and can_append:
        return _write_with_metrics(
            "merged",
            export.append,
            compute_insert_only_outcomes(existing_df, df, key),
            key,
            [MergeOutcome.INSERTED],
        )
    if export.file_format.is_flat:
        existing_df = _fill_nulls_with_empty(existing_df, key)
    return _write_with_metrics(
        "merged",
        export.publish,
        merge_with_outcome(existing_df, df, mode, key, drift_to_text),
        key,
    )


def _fill_nulls_with_empty(df: DataFrame, key: str) -> DataFrame:
    """Replace nulls with empty strings in non-key string columns.

    Flat files store both as an empty cell, so an incoming empty string must not count as an update to one.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != key
    ]
    return df.withColumns(
        {name: coalesce(column(name), lit("")) for name in string_columns}
    )


def _write_with_metrics(
    action: str,
    write: Callable[..., None],
    df: DataFrame,
    key: str,
    outcomes_to_write: Sequence[MergeOutcome] = _RESULT_OUTCOMES,
) -> SyncResult:
    """Write the rows whose outcome is in ``outcomes_to_write``, and count all outcomes in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(
            count_if(col(OUTCOME_COLUMN) == outcome).alias(outcome)
            for outcome in MergeOutcome
        )
    )
    write(
        observed_df.where(col(OUTCOME_COLUMN).isin(*outcomes_to_write)).drop(
            OUTCOME_COLUMN
        ),
        unique_key=key,
    )
    counts = observation.get
    return SyncResult(
        action=action,
        rows_in=sum(counts.values()) - counts[MergeOutcome.KEPT],
        rows_inserted=counts[MergeOutcome.INSERTED],
        rows_updated=counts[MergeOutcome.UPDATED],
        rows_total=sum(counts[outcome] for outcome in _RESULT_OUTCOMES),
    )
