"""Merge a new snapshot into an existing export. Columns match by name and schema evolution is additive.

All merges expect a unique, non-null key on each side, so their joins cannot be skewed.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from linkloom.catalog import RECORD_ID
from linkloom.errors import TypeDriftError
from linkloom.functions.aggregates import last_non_null
from linkloom.functions.names import collisions, column, quoted
from linkloom.functions.text import value_to_text
from linkloom.operators.keys import dedup_keep_first
from linkloom.runtime.session import get_name_normalizer

OUTCOME_COLUMN = "__outcome"


class MergeMode(StrEnum):
    """How to handle records that already exist in the export. Neither mode deletes data."""

    INSERT_ONLY = "insert_only"
    UPSERT = "upsert"


class MergeOutcome(StrEnum):
    """Per-row outcome of a merge. ``IGNORED`` marks an incoming row that is excluded from the result."""

    KEPT = "kept"
    INSERTED = "inserted"
    UPDATED = "updated"
    UNCHANGED = "unchanged"
    IGNORED = "ignored"


def find_common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the type that both types can be widened to, or None if they are incompatible."""
    if left.simpleString() == right.simpleString() or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        element_type = find_common_type(left.elementType, right.elementType)
        return None if element_type is None else ArrayType(element_type)
    if not (isinstance(left, NumericType) and isinstance(right, NumericType)):
        return None
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if all(isinstance(dtype, (IntegralType, DecimalType)) for dtype in (left, right)):
        return DecimalType(
            38, max(getattr(dtype, "scale", 0) for dtype in (left, right))
        )
    return DoubleType()


def convert_columns(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    """Cast columns to ``target_types``. Values converted to strings are formatted like their source cells."""
    casts = {}
    for field in df.schema:
        target = target_types.get(field.name, field.dataType)
        if target.simpleString() == field.dataType.simpleString():
            continue
        value = column(field.name)
        casts[field.name] = (
            value_to_text(value, field.dataType)
            if target == StringType()
            else value.cast(target)
        )
    return df.withColumns(casts) if casts else df


def _align_column_case(dfs: Sequence[DataFrame]) -> Sequence[DataFrame]:
    names = {name for df in dfs for name in df.columns}
    if not collisions(names, str.lower):
        return dfs
    normalize = get_name_normalizer(dfs[0].sparkSession)
    canonical_names = {}
    return [
        df.toDF(
            *(canonical_names.setdefault(normalize(name), name) for name in df.columns)
        )
        for df in dfs
    ]


def align_types(
    dfs: Sequence[DataFrame], drift_to_text: bool = False
) -> list[DataFrame]:
    """Cast shared columns to a common type and, in case-insensitive sessions, use their first-seen casing.

    Numeric types are widened. Any other type drift raises unless ``drift_to_text`` is set, because
    Spark's implicit coercion would silently turn the string ``007`` into the number 7.
    """
    dfs = _align_column_case(dfs)
    target_types: dict[str, DataType] = {}
    for field in (field for df in dfs for field in df.schema):
        prev_type = target_types.get(field.name, field.dataType)
        common_type = find_common_type(prev_type, field.dataType)
        if common_type is None and not drift_to_text:
            raise TypeDriftError(
                f"column {field.name!r} changes from {prev_type.simpleString()} to {field.dataType.simpleString()}; "
                "set drift_to_text to keep both as text"
            )
        target_types[field.name] = StringType() if common_type is None else common_type
    return [convert_columns(df, target_types) for df in dfs]


def union_by_name(*dfs: DataFrame, drift_to_text: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, True), align_types(dfs, drift_to_text)
    )


def _old(name: str) -> Column:
    return col(f"_old.{quoted(name)}")


def _new(name: str) -> Column:
    return col(f"_new.{quoted(name)}")


def _join_old_and_new(old: DataFrame, new: DataFrame, key: str, how: str) -> DataFrame:
    return old.alias("_old").join(new.alias("_new"), _old(key) == _new(key), how)


def _build_upsert_columns(old: DataFrame, new: DataFrame) -> dict[str, Column]:
    merged = {
        name: coalesce(_new(name), _old(name)) if name in new.columns else _old(name)
        for name in old.columns
    }
    return merged | {name: _new(name) for name in new.columns if name not in merged}


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def merge_insert_only(
    old: DataFrame, new: DataFrame, key: str = RECORD_ID, drift_to_text: bool = False
) -> DataFrame:
    """Insert rows with new keys. Existing rows are unchanged and have nulls in any added columns."""
    old, new = align_types([old, new], drift_to_text)
    return old.unionByName(
        new.join(old.select(column(key)), key, "anti"), allowMissingColumns=True
    )


def patch_non_null(
    old: DataFrame, new: DataFrame, key: str = RECORD_ID, drift_to_text: bool = False
) -> DataFrame:
    """Update existing rows with non-null values from ``new``, without adding rows or columns."""
    old, new = align_types([old, new], drift_to_text)
    columns = _build_upsert_columns(old, new)
    return _join_old_and_new(old, new, key, "left").select(
        *(columns[name].alias(name) for name in old.columns)
    )


def merge_upsert(
    old: DataFrame, new: DataFrame, key: str = RECORD_ID, drift_to_text: bool = False
) -> DataFrame:
    """Upsert in a single join, adding new rows and columns. Nulls never overwrite existing values."""
    old, new = align_types([old, new], drift_to_text)
    return _join_old_and_new(old, new, key, "full").select(
        *_alias_columns(_build_upsert_columns(old, new))
    )


def merge_mirror(
    old: DataFrame,
    new: DataFrame,
    malformed_df: DataFrame,
    key: str = RECORD_ID,
    deleted_col: str = "is_deleted",
) -> DataFrame:
    """Mirror the source: nulls overwrite existing values and records missing from ``new`` are soft-deleted.

    Records whose keys are in ``malformed_df`` landed in malformed rows. They keep their values and
    are not marked as deleted.
    """
    old, new = align_types([old.drop(deleted_col), new])
    in_new = _new(key).isNotNull()
    shared_cols = {
        name: when(in_new, _new(name)).otherwise(_old(name))
        for name in old.columns
        if name in new.columns
    }
    columns = (
        _build_upsert_columns(old, new)
        | shared_cols
        | {deleted_col: ~in_new & _old("__damaged").isNull()}
    )
    malformed_keys = (
        malformed_df.select(column(key)).distinct().withColumn("__damaged", lit(True))
    )
    return _join_old_and_new(
        old.join(malformed_keys, key, "left"), new, key, "full"
    ).select(*_alias_columns(columns))


def merge_with_outcome(
    old: DataFrame,
    new: DataFrame,
    mode: MergeMode,
    key: str = RECORD_ID,
    drift_to_text: bool = False,
) -> DataFrame:
    """Merge and tag each row with its ``MergeOutcome``, so outcomes can be counted during the write."""
    old, new = align_types([old, new], drift_to_text)
    if MergeMode(mode) is MergeMode.INSERT_ONLY:
        outcome = when(_old(key).isNull(), MergeOutcome.INSERTED).otherwise(
            MergeOutcome.IGNORED
        )
        incoming_df = _join_old_and_new(
            old.select(column(key)), new, key, "right"
        ).select("_new.*", outcome.alias(OUTCOME_COLUMN))
        return old.withColumn(OUTCOME_COLUMN, lit(MergeOutcome.KEPT)).unionByName(
            incoming_df, allowMissingColumns=True
        )

    update_flags = [
        _is_cell_updated(field)
        for field in new.schema
        if field.name != key and field.name in old.columns
    ]
    new_col_flags = [
        _new(name).isNotNull() for name in new.columns if name not in old.columns
    ]
    outcome = (
        when(_old(key).isNull(), MergeOutcome.INSERTED)
        .when(_new(key).isNull(), MergeOutcome.KEPT)
        .when(
            array_contains(array(lit(False), *update_flags, *new_col_flags), True),
            MergeOutcome.UPDATED,
        )
        .otherwise(MergeOutcome.UNCHANGED)
    )
    return _join_old_and_new(old, new, key, "full").select(
        *_alias_columns(_build_upsert_columns(old, new) | {OUTCOME_COLUMN: outcome})
    )


def compute_insert_only_outcomes(
    old: DataFrame, new: DataFrame, key: str = RECORD_ID
) -> DataFrame:
    """Compute insert-only outcomes, reading only the keys of ``old``. Values are valid only for inserted rows."""
    outcome = (
        when(_old(key).isNull(), MergeOutcome.INSERTED)
        .when(_new(key).isNull(), MergeOutcome.KEPT)
        .otherwise(MergeOutcome.UNCHANGED)
    )
    columns = {
        f.name: _new(f.name) if f.name in new.columns else lit(None).cast(f.dataType)
        for f in old.schema
    }
    return _join_old_and_new(old.select(column(key)), new, key, "full").select(
        *_alias_columns(columns | {OUTCOME_COLUMN: outcome})
    )


def _is_cell_updated(field: StructField) -> Column:
    """Check whether the new value is non-null and differs from the old value."""
    old_value = _old(field.name)
    new_value = _new(field.name)
    if any(
        incomparable_type in field.dataType.simpleString()
        for incomparable_type in ("variant", "map<")
    ):
        old_value = to_json(old_value)
        new_value = to_json(new_value)
    return new_value.isNotNull() & ~new_value.eqNullSafe(old_value)


def combine_snapshots(
    snapshots: Sequence[DataFrame], mode: MergeMode, key: str = RECORD_ID
) -> DataFrame:
    """Combine snapshots in a single shuffle. Merging the result is equivalent to merging them in order."""
    if len(snapshots) == 1:
        return snapshots[0]
    union_df = union_by_name(
        *(df.withColumn("__turn", lit(index)) for index, df in enumerate(snapshots))
    )
    if MergeMode(mode) is MergeMode.INSERT_ONLY:
        return dedup_keep_first(union_df, [key], ["__turn"]).drop("__turn")
    names = [name for name in union_df.columns if name != "__turn"]
    latest_values = [
        last_non_null(column(name), col("__turn")).alias(name)
        for name in names
        if name != key
    ]
    return (
        union_df.groupBy(column(key))
        .agg(F.max("__turn"), *latest_values)
        .select(*map(column, names))
    )
