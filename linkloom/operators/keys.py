"""Deduplicate rows by key and validate key uniqueness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, min_by, struct

from linkloom.errors import InvalidMergeKeyError
from linkloom.functions.names import column

_EXAMPLES_IN_MESSAGE = 5


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, including its nulls; ``count_as`` adds the row count per key.

    Uses an aggregate instead of a window so that heavily duplicated keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(
        struct(*map(column, value_cols)), struct(*map(column, order_by))
    ).alias("__first")
    counts = {count_as: count("*").alias(count_as)} if count_as else {}
    output_cols = [
        column(name) if name in keys else col("__first")[name].alias(name)
        for name in df.columns
    ]
    return (
        df.groupBy(*map(column, keys))
        .agg(first_row, *counts.values())
        .select(*output_cols, *counts)
    )


def require_unique_keys(df: DataFrame, key: str, description: str) -> None:
    """Raise ``InvalidMergeKeyError``, with examples, if any key is null or duplicated."""
    if key not in df.columns:
        raise InvalidMergeKeyError(
            f"there is no key column {key!r} in {description}, only {df.columns}"
        )
    counts = df.groupBy(column(key).alias("key")).count()
    if invalid := counts.where((col("count") > 1) | isnull("key")).take(
        _EXAMPLES_IN_MESSAGE
    ):
        raise InvalidMergeKeyError(
            f"{key} is null or repeated in {description}, for example {[row.key for row in invalid]}"
        )
