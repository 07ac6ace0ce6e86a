"""Cell readers for declared fields. Operators accept a reader to control a column's output representation."""

from collections.abc import Callable

from pyspark.sql import Column

from linkloom.catalog import Field, FieldKind
from linkloom.functions.cells import cell_json, cell_text, filled, flat_cell, typed_cell

CellReader = Callable[[Column, Field], Column]


def as_typed(value: Column, field: Field) -> Column:
    """Read a cell as its declared type, returning null on a type mismatch."""
    return typed_cell(value, field.kind)


def as_flat(value: Column, field: Field) -> Column:
    """Read a cell as its declared type, serializing lists to compact JSON."""
    return flat_cell(value, field.kind)


def as_text(value: Column, _: Field) -> Column:
    """Read a cell as text, regardless of its type."""
    return cell_text(value)


def as_ids(value: Column, field: Field) -> Column:
    """Read a list as a string array, using ids for user and file lists. Read any other cell as text."""
    if field.kind in (FieldKind.USER_LIST, FieldKind.FILE_LIST):
        return as_typed(value, field)["id"]
    return as_typed(value, field) if field.is_list else cell_text(value)


def as_json(value: Column, _: Field) -> Column:
    """Read a cell as compact JSON, so that numeric names in a list remain numbers."""
    return cell_json(value)


def as_variant(value: Column, _: Field) -> Column:
    """Read a cell as a variant, without type conversion."""
    return filled(value)
