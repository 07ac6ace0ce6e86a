"""Explode array columns into rows, and collect rows back into arrays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
)

from linkloom.functions.aggregates import ordered_list
from linkloom.functions.names import column
from linkloom.runtime.splits import get_shuffle_partitions

ROWS_PER_SLICE = 20_000
ORDER_VALUES_PER_CHUNK = 1 << 16


def explode_field(
    df: DataFrame, col_name: str, position_col: str = "position"
) -> DataFrame:
    """Return one row per array element, with its position. A null or empty array yields one row with both null."""
    other_cols = [column(name) for name in df.columns if name != col_name]
    return df.select(
        *other_cols, posexplode_outer(column(col_name)).alias(position_col, col_name)
    )


def at_least_one(elements: Column) -> Column:
    """Return an array's factor in a Cartesian product: its length, or 1 if it is null or empty."""
    return greatest(size(elements), lit(1)).cast("bigint")


def cartesian_product_size(arrays: Sequence[Column]) -> Column:
    """Return the number of rows that ``explode_product`` generates for one input row."""
    return math.prod(map(at_least_one, arrays), start=lit(1).cast("bigint"))


def explode_product(
    df: DataFrame, array_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Explode each row into the Cartesian product of its arrays; a null or empty array contributes a null.

    A single record with a few long arrays can cause severe skew, so its combinations are indexed and
    distributed across tasks in slices. Each index is then decoded as a mixed-radix number with one
    digit per array. Only the input arrays are shuffled, never the product.
    """
    if not array_cols:
        return df
    strides = {
        f"__stride_{index}": cartesian_product_size([*map(column, array_cols[:index])])
        for index in range(len(array_cols))
    }
    last_index = col("__size") - 1
    slices = (
        df.withColumns(
            {"__size": cartesian_product_size([*map(column, array_cols)]), **strides}
        )
        .withColumn(
            "__start", explode(sequence(lit(0), last_index, lit(ROWS_PER_SLICE)))
        )
        .repartition(get_shuffle_partitions(df), *map(column, keys), "__start")
    )
    indices = sequence(
        "__start", least(col("__start") + (ROWS_PER_SLICE - 1), last_index)
    )
    elements = {
        name: get(
            column(name),
            (expr(f"__number div {stride}") % at_least_one(column(name))).cast("int"),
        )
        for name, stride in zip(array_cols, strides, strict=True)
    }
    return (
        slices.withColumn("__number", explode(indices))
        .withColumns(elements)
        .select(*map(column, df.columns))
    )


def collect_ordered(
    df: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collect ``value_cols`` into arrays per key, sorted by the integer column ``order_by``, and add ``n_rows``.

    Nulls and duplicates are preserved. Large groups are sorted in parallel chunks, so the task that
    builds the output row only concatenates them.
    """
    keys = [*map(column, keys)]
    chunks = df.groupBy(
        *keys, floor(column(order_by) / ORDER_VALUES_PER_CHUNK).alias("__chunk")
    ).agg(
        ordered_list(struct(*map(column, value_cols)), column(order_by)).alias("__rows")
    )
    merged = chunks.groupBy(*keys).agg(
        flatten(ordered_list("__rows", "__chunk")).alias("__rows")
    )
    arrays = [col("__rows")[name].alias(name) for name in value_cols]
    return merged.select(*keys, size("__rows").cast("bigint").alias("n_rows"), *arrays)
