"""Migrate a warehouse table's schema and data when fields are renamed, retyped or made required."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, Observation
from pyspark.sql.functions import array, coalesce, col, count_if, from_json, lit, when
from pyspark.sql.types import ArrayType, AtomicType, DataType, StringType, StructType

from linkloom.catalog import Field, Table
from linkloom.errors import SettingsError
from linkloom.functions.cells import SPARK_TYPES
from linkloom.functions.names import (
    column,
    disambiguate_names,
    require_unique_names,
    warehouse_name,
)
from linkloom.functions.text import value_to_text
from linkloom.operators.records import flatten_records
from linkloom.sources.landing import Landing
from linkloom.sources.warehouse import TableLayout, Warehouse

SUPERSEDED_SUFFIX = "_until_run_{run_no}"


@dataclass(frozen=True)
class MigrationStep:
    """A column change (added, renamed, retyped, set_aside or required) and the number of cells affected."""

    column_name: str
    action: str
    detail: str
    n_cells: int = 0


def _get_spark_type(field: Field) -> DataType:
    return DataType.fromDDL(SPARK_TYPES[field.kind])


def _try_lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value, or return null if its string form would change. A scalar may become a single-element array."""
    if isinstance(target_type, ArrayType) and not isinstance(source_type, ArrayType):
        element = _try_lossless_cast(value, source_type, target_type.elementType)
        return when(element.isNotNull(), array(element))
    text = value_to_text(value, source_type)
    if target_type == StringType():
        return text
    candidate = (
        text.try_cast(target_type)
        if isinstance(target_type, AtomicType)
        else from_json(text, target_type)
    )
    return when(value_to_text(candidate, target_type) == text, candidate)


class _PlannedColumn(NamedTuple):
    value: Column
    data_type: DataType


class _RewritePlan:
    """The column expressions for a table rewrite, and the migration steps that produced them."""

    def __init__(self, schema: StructType, run_no: int):
        self.columns = {
            field.name: _PlannedColumn(column(field.name), field.dataType)
            for field in schema
        }
        self.steps: list[MigrationStep] = []
        self.touches: list[Column] = []
        self._suffix = SUPERSEDED_SUFFIX.format(run_no=run_no)

    def rename(
        self, new_names: Mapping[str, str], reserved: set[str]
    ) -> dict[str, str]:
        """Rename columns simultaneously, so names can be swapped, and return the old-to-new mapping.

        A column with a ``reserved`` name gets the superseded suffix unless it is in ``new_names``.
        """
        superseded = {
            name: name + self._suffix
            for name in self.columns
            if name in reserved and name not in new_names
        }
        renames = {
            old: new
            for old, new in (superseded | dict(new_names)).items()
            if old in self.columns and old != new
        }
        require_unique_names(self.columns, lambda name: renames.get(name, name))
        for old, new in renames.items():
            action = "set_aside" if old in superseded else "renamed"
            self._record(
                new, action, f"from {old}", self.columns[old].value.isNotNull()
            )
        self.columns = {
            renames.get(name, name): planned for name, planned in self.columns.items()
        }
        return renames

    def give_type(self, name: str, target_type: DataType) -> None:
        """Add or cast a column. Values that cannot be cast losslessly move to a column with the superseded suffix."""
        if name not in self.columns:
            self.columns[name] = _PlannedColumn(
                lit(None).cast(target_type), target_type
            )
            self._record(name, "added", target_type.simpleString(), lit(False))
            return
        value, source_type = self.columns[name]
        if source_type.simpleString() == target_type.simpleString():
            return
        converted = _try_lossless_cast(value, source_type, target_type)
        self.columns[name] = _PlannedColumn(converted, target_type)
        self._record(
            name,
            "retyped",
            f"{source_type.simpleString()} to {target_type.simpleString()}",
            converted.isNotNull(),
        )
        if target_type != StringType():
            unconverted = when(converted.isNull(), value)
            self.columns[name + self._suffix] = _PlannedColumn(unconverted, source_type)
            self._record(
                name + self._suffix,
                "set_aside",
                f"from {name}",
                unconverted.isNotNull(),
            )

    def require(self, name: str, default: object) -> None:
        if name not in self.columns or default is None:
            raise SettingsError(
                f"the required column {name!r} must exist and have a default"
            )
        value, data_type = self.columns[name]
        self.columns[name] = _PlannedColumn(
            coalesce(value, lit(default).cast(data_type)), data_type
        )
        self._record(name, "required", f"default {default}", value.isNull())

    def _record(self, name: str, action: str, detail: str, is_affected: Column) -> None:
        self.steps.append(MigrationStep(name, action, detail))
        self.touches.append(is_affected)


def migrate_table(
    warehouse: Warehouse,
    name: str,
    old_table: Table,
    new_table: Table,
    required: Mapping[str, object] | None = None,
) -> list[MigrationStep]:
    """Migrate a warehouse table from the schema of ``old_table`` to that of ``new_table``.

    Fields are matched by id. No data is lost: dropped fields keep their columns, and conflicting columns
    and uncastable values move to ``<column>_until_run_<n>``. ``required`` maps field names to the defaults
    that fill their nulls, both now and in later loads. All steps are applied in a single rewrite.

    The run number and field-to-column mapping are stored with the table and override ``old_table`` from then
    on, so migrating to a run the table has already reached does not rename or retype any columns.
    """
    df = warehouse.read(name)
    layout = warehouse.layout(name)
    if layout.run_no is None:
        columns = disambiguate_names(
            old_table.field_names, warehouse_name, layout.columns
        )
        layout = _build_layout(old_table, layout.columns | columns, layout.defaults)
    plan = _RewritePlan(df.schema, layout.run_no)
    if layout.run_no <= new_table.run_no:
        layout = _plan_field_changes(plan, layout, new_table)
    for field_name, default in (required or {}).items():
        column_name = layout.columns.get(field_name, warehouse_name(field_name))
        if column_name not in layout.defaults:
            plan.require(column_name, default)
        layout = replace(layout, defaults=layout.defaults | {column_name: default})
    if not plan.steps:
        warehouse.set_layout(name, layout)
        return []

    observation = Observation()
    observed_df = df.observe(
        observation, array(*map(count_if, plan.touches)).alias("counts")
    )
    migrated_df = observed_df.select(
        *(planned.value.alias(alias) for alias, planned in plan.columns.items())
    )
    warehouse.rewrite(name, migrated_df, layout)
    return [
        replace(step, n_cells=count)
        for step, count in zip(plan.steps, observation.get["counts"], strict=True)
    ]


def _build_layout(
    table: Table, columns: dict[str, str], defaults: dict[str, object]
) -> TableLayout:
    field_ids = {field.id or field.name: columns[field.name] for field in table.fields}
    return TableLayout(columns, defaults, table.run_no, field_ids)


def _plan_field_changes(
    plan: _RewritePlan, layout: TableLayout, new_table: Table
) -> TableLayout:
    """Plan the renames and type changes from ``layout`` to ``new_table``, and return the new layout."""
    columns = disambiguate_names(new_table.field_names, warehouse_name)
    new_ids = _build_layout(new_table, columns, {}).field_ids
    retained = {
        old: new_ids[field_id]
        for field_id, old in layout.field_ids.items()
        if field_id in new_ids
    }
    dropped = set(layout.field_ids.values()) - set(retained)
    target_names = {new for old, new in retained.items() if old in plan.columns}
    renames = plan.rename(retained, target_names | (dropped & set(columns.values())))
    for field in new_table.fields:
        plan.give_type(columns[field.name], _get_spark_type(field))
    existing_columns = {
        field_name: renames.get(old, old) for field_name, old in layout.columns.items()
    }
    defaults = {
        renames.get(old, old): default
        for old, default in layout.defaults.items()
        if old not in dropped
    }
    return _build_layout(new_table, existing_columns | columns, defaults)


def load_with_schema_evolution(
    landing: Landing,
    warehouse: Warehouse,
    name: str,
    initial_table: Table,
    required: Mapping[str, object] | None = None,
) -> list[MigrationStep]:
    """Append every run of a table with its ``run_no``, migrating the existing rows first where needed.

    ``initial_table`` is the table definition of the existing rows before the first migration. The ``required``
    fields are enforced from the last run onward. Runs that are already loaded are skipped, so retries are safe.
    """
    history = landing.catalog.history(initial_table.id)
    steps = []
    table_landing = landing.declared(lambda table: table.id == initial_table.id)
    current_run_no = warehouse.layout(name).run_no
    for table in (
        table
        for table in history
        if current_run_no is None or table.run_no >= current_run_no
    ):
        steps += migrate_table(
            warehouse,
            name,
            initial_table,
            table,
            required if table is history[-1] else None,
        )
        existing_df = warehouse.read(name)
        if (
            "run_no" not in existing_df.columns
            or existing_df.where(col("run_no") == table.run_no).isEmpty()
        ):
            run_df = flatten_records(table_landing.runs(table.run_no).snapshot(), table)
            warehouse.append(
                name, run_df.withColumn("run_no", lit(table.run_no).cast("bigint"))
            )
    return steps
