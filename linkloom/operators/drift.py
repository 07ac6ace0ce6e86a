"""Detect schema and data drift between exported data and the current source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_zip_with,
    min_by,
    size,
    struct,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.functions.cells import all_cell_texts, json_kind
from linkloom.functions.text import empty_as_null
from linkloom.operators.merge import union_by_name
from linkloom.operators.records import explode_cells

_CHANGE_TYPES = ("same", "changed", "filled", "cleared")


def _most_common_kinds(
    records: DataFrame, group_by: Sequence[str], side: str
) -> DataFrame:
    return (
        explode_cells(records, *group_by)
        .where(col("field_name") != RECORD_ID)
        .groupBy(*group_by, "field_name", json_kind(col("cell")).alias("kind"))
        .count()
        .groupBy(*group_by, "field_name")
        .agg(
            min_by("kind", struct(-col("count"), "kind")).alias(f"{side}_type"),
            F.sum("count").alias(f"{side}_non_null"),
        )
    )


def detect_schema_drift(
    old_df: DataFrame, new_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Classify each field in either side's ``cells`` as ``added``, ``dropped``, ``retyped`` or ``kept``.

    A field's type on each side is its most common JSON type, so a few mistyped cells do not count as drift.
    """
    status = (
        when(isnull("old_type"), "added")
        .when(isnull("new_type"), "dropped")
        .when(col("old_type") != col("new_type"), "retyped")
        .otherwise("kept")
    )
    count_columns = ["old_non_null", "new_non_null"]
    return (
        _most_common_kinds(old_df, group_by, "old")
        .join(
            _most_common_kinds(new_df, group_by, "new"),
            [*group_by, "field_name"],
            "full",
        )
        .select(
            *group_by,
            "field_name",
            status.alias("drift_status"),
            "old_type",
            "new_type",
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def preview_merge(
    old_df: DataFrame, new_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the unchanged, changed, filled and cleared cells per field, for records present on both sides.

    An upsert applies changed and filled cells, while insert-only applies none. Neither applies cleared cells.
    """
    join_keys = [*group_by, RECORD_ID]
    matched_df = old_df.select(*join_keys, all_cell_texts().alias("old")).join(
        new_df.select(*join_keys, all_cell_texts().alias("new")), join_keys
    )

    def classify_change(_, before, after):
        return (
            when(before == after, "same")
            .when(before != after, "changed")
            .when(after.isNotNull(), "filled")
            .when(before.isNotNull(), "cleared")
        )

    return (
        matched_df.select(
            *group_by,
            explode(map_zip_with("old", "new", classify_change)).alias(
                "field_name", "effect"
            ),
        )
        .where(isnotnull("effect") & (col("field_name") != RECORD_ID))
        .groupBy(*group_by, "field_name")
        .agg(
            *(
                count_if(col("effect") == change_type).alias(f"n_{change_type}")
                for change_type in _CHANGE_TYPES
            )
        )
    )


def find_deleted_records(
    exported_df: DataFrame, landed_df: DataFrame, last_run: int
) -> DataFrame:
    """Find exported records, keyed by ``(file_path, table_id, record_id)``, with no landed row in the last run.

    A malformed row does not count as a deletion, so the raw payload is never read or parsed.
    """
    record_keys = ["table_id", RECORD_ID]
    last_seen_df = landed_df.groupBy(*record_keys).agg(
        F.max("run_no").alias("last_seen_run"),
        bool_or(col("run_no") == last_run).alias("is_current"),
    )
    return (
        exported_df.groupBy("file_path", *record_keys)
        .agg(count("*").alias("n_lines"))
        .join(last_seen_df, record_keys, "left")
        .where(~col("is_current").eqNullSafe(True))
        .select("file_path", RECORD_ID, "last_seen_run", "n_lines")
    )


def reconcile_copies(
    copies: Mapping[str, DataFrame], value_column: str, key: str = RECORD_ID
) -> DataFrame:
    """Return the keys that are missing from a copy of the table or have conflicting non-empty ``value_column`` text.

    Keys must be unique within each copy. The result has an ``in_<name>`` flag per copy, and ``n_values``.
    """
    unioned_df = union_by_name(
        *(
            df.select(key, value_column, lit(name).alias("copy"))
            for name, df in copies.items()
        )
    )
    presence_flags = [
        bool_or(col("copy") == name).alias(f"in_{name}") for name in copies
    ]
    n_values = size(collect_set(empty_as_null(col(value_column))))
    return (
        unioned_df.groupBy(key)
        .agg(*presence_flags, n_values.alias("n_values"), count("*").alias("n_copies"))
        .where((col("n_copies") < len(copies)) | (col("n_values") > 1))
        .drop("n_copies")
    )
