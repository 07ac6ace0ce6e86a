"""Stage landed runs for export in a fixed number of passes, regardless of the number of tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, struct, when

from linkloom.catalog import RECORD_ID, RECORD_KEY, TABLE_KEY, Field, FieldKind, Table
from linkloom.functions.cells import SPARK_TYPES
from linkloom.functions.dispatch import belongs_to_tables
from linkloom.functions.display import DisplayFormatter
from linkloom.functions.readers import (
    CellReader,
    as_json,
    as_text,
    as_typed,
    as_variant,
)
from linkloom.operators.keys import dedup_keep_first
from linkloom.operators.links import (
    build_json_array,
    get_linked_names,
    collect_resolved_links,
    with_links,
)
from linkloom.operators.records import flatten_records, with_cells
from linkloom.runtime.metadata import MAX_RUNS
from linkloom.runtime.scratch import ScratchDir
from linkloom.sources.landing import Landing


@dataclass(frozen=True)
class CellStyle:
    """Cell formatting rules for an export.

    ``read`` converts a regular cell. When links are resolved, ``read_name`` converts a linked record's
    primary cell to text, and ``join_names`` builds the link cell from those names and their field kind.
    """

    read: CellReader
    read_name: CellReader = as_text
    join_names: Callable[[Column, FieldKind], Column] | None = None

    @classmethod
    def rendered(cls, formatter: DisplayFormatter) -> CellStyle:
        return cls(
            formatter.show, formatter.show, lambda names, _: formatter.join(names)
        )


def _cast_linked_names(names: Column, kind: FieldKind) -> Column:
    return names if kind.is_list else names.try_cast(f"array<{SPARK_TYPES[kind]}>")


UNCHANGED = CellStyle(as_variant)
TEXT = CellStyle(as_text)
RESOLVED_TEXT = CellStyle(as_text, as_json, lambda names, _: build_json_array(names))
RESOLVED_TYPED = CellStyle(as_typed, as_text, _cast_linked_names)


def split_by_run(snapshot_df: DataFrame, scratch: ScratchDir) -> dict[int, DataFrame]:
    """Materialise a snapshot once and return a DataFrame for each non-empty run, in ascending run order."""
    df = scratch.store(snapshot_df, ["run_no"])
    run_nos = sorted(
        row.run_no for row in MAX_RUNS.collect(df.select("run_no").distinct())
    )
    return {
        run_no: df.where(col("run_no") == run_no).drop("run_no") for run_no in run_nos
    }


class StagedRuns:
    """Landing snapshots and resolved links in scratch storage, partitioned by run and table.

    Each table's export reads only its own partition instead of rescanning and reparsing the landing data.
    If the style defines ``join_names``, links are resolved for ``tables_to_resolve`` (all tables by default).
    """

    def __init__(
        self,
        landing: Landing,
        scratch: ScratchDir,
        style: CellStyle,
        tables_to_resolve: Sequence[Table] | None = None,
    ):
        self.spark = landing.spark
        self.catalog = landing.catalog
        self._style = style
        candidates = (
            self.catalog.tables if tables_to_resolve is None else tables_to_resolve
        )
        self._resolved_tables = [
            table for table in candidates if table.links and style.join_names
        ]

        df, link_columns = with_cells(landing.rows), []
        if self._resolved_tables:
            link_catalog = self.catalog.narrowed(
                lambda table, _: table in self._resolved_tables
            )
            df = with_links(df, link_catalog, style.read_name)
            link_columns = ["name", "links"]
        staged_df = df.select(
            *RECORD_KEY,
            "line_id",
            # Wrap the variant in an array so Parquet stores it as is instead of shredding it into columns.
            array("cells").alias("cells"),
            when(isnull("cells"), struct("line_id", "fields_json")).alias("damage"),
            *link_columns,
        )
        # Including "damage" in the deduplication key retains every malformed row without displacing a valid one.
        self._rows = scratch.store(
            dedup_keep_first(staged_df, [*RECORD_KEY, "damage"], ["line_id"]), TABLE_KEY
        )
        self._snapshot = self._rows.where(isnull("damage"))
        if self._resolved_tables:
            source_df = self._snapshot.where(belongs_to_tables(self._resolved_tables))
            self._resolved = scratch.store(
                collect_resolved_links(source_df, self._snapshot), TABLE_KEY
            )

    def table(
        self, table: Table, key: str = RECORD_ID, unless_in: Sequence[Table] = ()
    ) -> DataFrame:
        """Return a declared table's snapshot in this style, with a column named after each field, then the key.

        Records present in the snapshot of any table in ``unless_in`` are excluded before any cell is read.
        """
        records_df = self._snapshot.where(belongs_to_tables([table])).select(
            RECORD_ID, explode("cells").alias("cells")
        )
        if unless_in:
            records_df = records_df.join(
                self._snapshot.where(belongs_to_tables(unless_in)), RECORD_ID, "anti"
            )
        if table not in self._resolved_tables:
            return flatten_records(records_df, table, self._style.read, key)

        def read_cell(value: Column, field: Field) -> Column:
            if not field.is_link:
                return self._style.read(value, field)
            target = self.catalog.target_of(table, field)
            return self._style.join_names(
                get_linked_names(field.name),
                target.primary.kind if target else FieldKind.TEXT,
            )

        resolved_df = self._resolved.where(belongs_to_tables([table])).select(
            RECORD_ID, "resolved"
        )
        return flatten_records(
            records_df.join(resolved_df, RECORD_ID, "left"), table, read_cell, key
        )

    def unreadable(self) -> DataFrame:
        """Return rows that are not valid JSON objects, with their raw text. Line ids are always cast to string."""
        line_id = col("damage.line_id").cast("string").alias("line_id")
        return self._rows.where(isnotnull("damage")).select(
            line_id, *RECORD_KEY, "damage.fields_json"
        )
