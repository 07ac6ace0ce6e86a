"""Schema metadata for each base: its tables and fields, versioned by run."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from enum import StrEnum

from linkloom.errors import NotFoundError

RECORD_ID = "record_id"
TABLE_KEY = ["run_no", "table_id"]
RECORD_KEY = [*TABLE_KEY, RECORD_ID]
FIELD_KEY = [*TABLE_KEY, "field_name"]


class FieldKind(StrEnum):
    """The logical type of a field's JSON values."""

    TEXT = "text"
    INTEGER = "integer"
    NUMBER = "number"
    FLAG = "flag"
    DATE = "date"
    INSTANT = "instant"
    TEXT_LIST = "text_list"
    USER_LIST = "user_list"
    FILE_LIST = "file_list"
    ANY_LIST = "any_list"
    ANY = "any"

    @property
    def is_list(self) -> bool:
        return self in (
            FieldKind.TEXT_LIST,
            FieldKind.USER_LIST,
            FieldKind.FILE_LIST,
            FieldKind.ANY_LIST,
        )

    @property
    def is_numeric(self) -> bool:
        return self in (FieldKind.INTEGER, FieldKind.NUMBER)


# Maps the record store's field type names to kinds. A type not listed here may hold any JSON value.
FIELD_KINDS = {
    "singleLineText": FieldKind.TEXT,
    "multilineText": FieldKind.TEXT,
    "richText": FieldKind.TEXT,
    "email": FieldKind.TEXT,
    "url": FieldKind.TEXT,
    "phoneNumber": FieldKind.TEXT,
    "singleSelect": FieldKind.TEXT,
    "autoNumber": FieldKind.INTEGER,
    "count": FieldKind.INTEGER,
    "rating": FieldKind.INTEGER,
    "number": FieldKind.NUMBER,
    "currency": FieldKind.NUMBER,
    "percent": FieldKind.NUMBER,
    "duration": FieldKind.NUMBER,
    "checkbox": FieldKind.FLAG,
    "date": FieldKind.DATE,
    "dateTime": FieldKind.INSTANT,
    "createdTime": FieldKind.INSTANT,
    "lastModifiedTime": FieldKind.INSTANT,
    "multipleRecordLinks": FieldKind.TEXT_LIST,
    "multipleSelects": FieldKind.TEXT_LIST,
    "multipleLookupValues": FieldKind.TEXT_LIST,
    "multipleCollaborators": FieldKind.USER_LIST,
    "multipleAttachments": FieldKind.FILE_LIST,
}
LINK_TYPE = "multipleRecordLinks"
COMPUTED_TYPES = ("formula", "rollup")
DEFAULT_DECIMALS = 2
_STRING_ENCODED_KINDS = (
    FieldKind.TEXT,
    FieldKind.DATE,
    FieldKind.INSTANT,
    FieldKind.TEXT_LIST,
)


@dataclass(frozen=True)
class Field:
    """A field definition. Cells are keyed by field name; the id is stable across renames."""

    name: str
    type: str
    id: str | None = None
    precision: int | None = None
    symbol: str | None = None
    choices: tuple[str, ...] = ()
    linked_table_id: str | None = None
    inverse_field_id: str | None = None
    lookup_link_id: str | None = None
    lookup_source_id: str | None = None
    result_type: str | None = None

    @property
    def value_type(self) -> str:
        """The type of the cell values. For a computed field, this is its result type."""
        return (
            self.result_type
            if self.type in COMPUTED_TYPES and self.result_type
            else self.type
        )

    @property
    def kind(self) -> FieldKind:
        if (
            self.is_lookup
            and self.result_type
            and FIELD_KINDS.get(self.result_type) not in _STRING_ENCODED_KINDS
        ):
            return FieldKind.ANY_LIST
        kind = FIELD_KINDS.get(self.value_type, FieldKind.ANY)
        # A percentage with zero precision is still fractional: 35% is stored as 0.35.
        is_integer = (
            kind is FieldKind.NUMBER
            and self.precision == 0
            and self.value_type != "percent"
        )
        return FieldKind.INTEGER if is_integer else kind

    @property
    def decimals(self) -> int:
        """The number of decimal places to display."""
        if self.kind is not FieldKind.NUMBER:
            return 0
        return DEFAULT_DECIMALS if self.precision is None else self.precision

    @property
    def element(self) -> Field | None:
        """A field describing the elements of a numeric, boolean, date or timestamp lookup; otherwise None."""
        kind = FIELD_KINDS.get(self.result_type, FieldKind.TEXT)
        is_formatted = (
            self.is_lookup and kind is not FieldKind.TEXT and not kind.is_list
        )
        return (
            Field(self.name, self.result_type, None, self.precision, self.symbol)
            if is_formatted
            else None
        )

    @property
    def format_key(self) -> str:
        """A key shared by fields whose cells are parsed and formatted the same way."""
        if self.element:
            return f"lookup:{self.element.format_key}"
        return (
            f"{self.value_type}:{self.decimals}:{self.symbol or ''}"
            if self.kind.is_numeric
            else self.kind.value
        )

    @property
    def is_list(self) -> bool:
        return self.kind.is_list

    @property
    def is_link(self) -> bool:
        return self.type == LINK_TYPE

    @property
    def is_lookup(self) -> bool:
        return self.type == "multipleLookupValues"

    @property
    def is_select(self) -> bool:
        return self.type in ("singleSelect", "multipleSelects")


FieldFilter = Callable[[Field], bool]


@dataclass(frozen=True)
class Table:
    """A table's schema in a single run."""

    base_id: str
    run_no: int
    id: str
    name: str
    fields: tuple[Field, ...]
    cell_format: str = "json"

    @property
    def primary(self) -> Field:
        """The first field, used as the record's display name. Its values may be blank or non-unique."""
        return self.fields[0]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.is_link]

    @property
    def lists(self) -> list[Field]:
        return [field for field in self.fields if field.is_list]

    def without_lookups(self) -> Table:
        return replace(
            self,
            fields=(
                self.primary,
                *(field for field in self.fields[1:] if not field.is_lookup),
            ),
        )

    def field(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise NotFoundError(
            f"table {self.name!r} declares no field {name!r} in run {self.run_no}"
        )

    def fields_named(self, names: Iterable[str]) -> list[Field]:
        return [self.field(name) for name in names]

    def field_by_id(self, field_id: str | None) -> Field | None:
        return next(
            (field for field in self.fields if field_id and field.id == field_id), None
        )


@dataclass(frozen=True)
class Catalog:
    """Table schemas in ascending run order, all run numbers, and the fetched ``(run, base)`` pairs."""

    tables: tuple[Table, ...]
    runs: tuple[int, ...]
    fetches: tuple[tuple[int, str], ...] = ()

    @property
    def last_run(self) -> int:
        if not self.runs:
            raise NotFoundError("no run has landed a schema yet")
        return self.runs[-1]

    @property
    def newest_runs(self) -> dict[str, int]:
        """The latest run that fetched each base."""
        fetches = sorted(
            {*self.fetches, *((table.run_no, table.base_id) for table in self.tables)}
        )
        return {base_id: run_no for run_no, base_id in fetches}

    @property
    def lagging_bases(self) -> dict[str, int]:
        """The bases missing from the latest run, each mapped to the last run that fetched it."""
        return {
            base_id: run_no
            for base_id, run_no in self.newest_runs.items()
            if run_no < self.last_run
        }

    def newest(self) -> Catalog:
        """Return the catalog filtered to each base's latest run."""
        latest_runs = self.newest_runs
        return self.where(lambda table: table.run_no == latest_runs[table.base_id])

    @property
    def base_ids(self) -> list[str]:
        return sorted({table.base_id for table in self.tables})

    @property
    def table_ids(self) -> list[str]:
        return sorted({table.id for table in self.tables})

    def where(self, predicate: Callable[[Table], bool]) -> Catalog:
        return replace(self, tables=tuple(filter(predicate, self.tables)))

    def narrowed(self, predicate: Callable[[Table, Field], bool]) -> Catalog:
        """Prune each table to its primary field and those matching ``predicate``, to avoid processing the rest."""

        def prune_fields(table: Table) -> Table:
            return replace(
                table,
                fields=(
                    table.primary,
                    *(field for field in table.fields[1:] if predicate(table, field)),
                ),
            )

        return replace(self, tables=tuple(map(prune_fields, self.tables)))

    def fields(
        self, predicate: FieldFilter | None = None
    ) -> Iterator[tuple[Table, Field]]:
        return (
            (table, field)
            for table in self.tables
            for field in filter(predicate, table.fields)
        )

    def table(self, name: str) -> Table:
        """Return the latest schema of the named table."""
        matches = [table for table in self.tables if table.name == name]
        if not matches:
            raise NotFoundError(
                f"no table {name!r} among {sorted({table.name for table in self.tables})}"
            )
        if len({table.base_id for table in matches}) > 1:
            raise NotFoundError(
                f"several bases have a table {name!r}; choose a base first"
            )
        return matches[-1]

    def history(self, table_id: str) -> list[Table]:
        """Return all schema versions of a table, oldest first."""
        return [table for table in self.tables if table.id == table_id]

    def target_of(self, table: Table, link: Field) -> Table | None:
        """Return the table referenced by a link field, if it exists in the same base and run."""
        target_key = (table.base_id, table.run_no, link.linked_table_id)
        return next(
            (
                other
                for other in self.tables
                if (other.base_id, other.run_no, other.id) == target_key
            ),
            None,
        )
