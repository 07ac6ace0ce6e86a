"""Schema-based expression dispatch for rows from multiple tables or cells from multiple fields."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from linkloom.catalog import Field, FieldKind, Table
from linkloom.functions.cells import matches_kind
from linkloom.functions.control import switch
from linkloom.functions.readers import CellReader

Shape = TypeVar("Shape", bound=Hashable)

# Determines an expression's data type when there are no tables or fields.
_PLACEHOLDER_TABLE = Table("", 0, "", "", (Field("", ""),))


def belongs_to_tables(tables: Sequence[Table]) -> Column:
    """Check whether a row's ``run_no`` and ``table_id`` match any of the given tables."""
    runs_by_id = defaultdict(list)
    ids_by_runs = defaultdict(list)
    for table in tables:
        runs_by_id[table.id].append(table.run_no)
    for table_id, runs in runs_by_id.items():
        ids_by_runs[tuple(runs)].append(table_id)
    conditions = (
        col("table_id").isin(ids) & col("run_no").isin(*runs)
        for runs, ids in ids_by_runs.items()
    )
    return reduce(or_, conditions, lit(False))


def dispatch_by_table(
    tables: Sequence[Table],
    key_func: Callable[[Table], Shape],
    build_expr: Callable[[Shape], Column],
) -> Column:
    """Build a CASE expression that dispatches on each record's table schema; null if no table matches.

    Tables with the same ``key_func`` result share a branch, so ``build_expr`` must depend only on that key.
    """
    tables_by_key: dict[Shape, list[Table]] = {}
    for table in tables:
        tables_by_key.setdefault(key_func(table), []).append(table)
    case_expr = when(lit(False), build_expr(key_func(_PLACEHOLDER_TABLE)))
    for key, table_group in tables_by_key.items():
        case_expr = case_expr.when(belongs_to_tables(table_group), build_expr(key))
    return case_expr


def read_by_format(
    value: Column, fields: Sequence[Field], reader: CellReader
) -> Column:
    """Read a column containing cells from multiple fields, dispatching on the ``format_key`` column."""
    fields_by_format = {
        field.format_key: field for field in fields or _PLACEHOLDER_TABLE.fields
    }
    return switch(
        col("format_key"),
        {key: reader(value, field) for key, field in fields_by_format.items()},
    )


def matches_kind_column(value: Column, kind: Column) -> Column:
    """Check whether a cell matches the field kind given per row by the ``kind`` column."""
    return switch(
        kind, {candidate: matches_kind(value, candidate) for candidate in FieldKind}
    )
