"""Deterministic aggregates that do not depend on partitioning or physical row order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    lit,
    max_by,
    named_struct,
    sort_array,
    when,
)


def ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group's values in ascending ``order_by`` order, keeping nulls and duplicates.

    Rows where ``order_by`` is null are skipped, so the placeholder row for an empty list yields ``[]``.
    """
    entry = named_struct(lit("order"), order_by, lit("value"), value)
    return sort_array(collect_list(when(isnotnull(order_by), entry)))["value"]


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the greatest ``order_by``."""
    return max_by(value, when(value.isNotNull(), order_by))
