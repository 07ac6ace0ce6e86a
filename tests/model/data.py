"""In-memory representation of a data directory."""

import csv
import io
import json
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.values import LIST_TYPES, parse, to_string_list

csv.field_size_limit(1 << 30)


def deduplicate_by_key(rows, key):
    """Map each key to the first row with that key."""
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(key(row), row)
    return first_by_key


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def header(name):
    return name.lower().replace(" ", "_")


class Data:
    def __init__(self, path):
        self.path = path
        self.tables = [
            SimpleNamespace(
                base_id=row.base_id,
                run=row.run_no,
                cell_format=row.cell_format,
                id=table["id"],
                name=table["name"],
                fields={field["name"]: field for field in table["fields"]},
                primary=table["fields"][0]["name"],
                lists=[
                    field["name"]
                    for field in table["fields"]
                    if field["type"] in LIST_TYPES
                ],
                links={
                    field["name"]: field["options"]["linkedTableId"]
                    for field in table["fields"]
                    if field["type"] == "multipleRecordLinks"
                },
            )
            for row in sorted(self.rows("base_schemas"), key=lambda row: row.run_no)
            for table in json.loads(row.schema_json)["tables"]
        ]
        self.declared = {(table.run, table.id): table for table in self.tables}
        self.film = [table for table in self.tables if table.cell_format == "json"]
        self.shown = [table for table in self.tables if table.cell_format == "string"]
        self.runs = sorted({table.run for table in self.tables})
        self.last = self.runs[-1]
        self.files = {file.file_path: file for file in self.rows("export_files")}
        self.json_rows, self.text_rows = self._parsed("json_records"), self._parsed(
            "text_records"
        )
        self.json_records = [row for row in self.json_rows if row.cells is not None]
        self.text_records = [row for row in self.text_rows if row.cells is not None]
        self.changes = [
            *deduplicate_by_key(
                self._parsed("record_changes"), lambda row: row.change_id
            ).values()
        ]
        self.warehouse = self.rows("warehouse_movies")

    def rows(self, name):
        """Read a table and return its rows sorted by the first column."""
        table = pq.read_table(f"{self.path}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in sorted(
                table.to_pylist(), key=lambda row: row[table.column_names[0]]
            )
        ]

    def _parsed(self, name):
        return [
            SimpleNamespace(**vars(row), cells=parse(row.fields_json))
            for row in self.rows(name)
        ]

    def table(self, name):
        return [table for table in self.film if table.name == name][-1]

    def records(self, name):
        table_id = self.table(name).id
        return [row for row in self.json_records if row.table_id == table_id]

    @cached_property
    def first_rows(self):
        rows_by_snapshot = defaultdict(dict)
        for row in self.json_records + self.text_records:
            rows_by_snapshot[row.run_no, row.table_id].setdefault(row.record_id, row)
        return rows_by_snapshot

    @cached_property
    def _snapshots(self):
        return {
            key: {id_: row.cells for id_, row in rows.items()}
            for key, rows in self.first_rows.items()
        }

    def snapshot(self, run, table_id):
        return self._snapshots.get((run, table_id), {})

    def named(self, name, run=None):
        return self.snapshot(run or self.last, self.table(name).id)

    def each(self, name):
        """Return ``(run, record_id, cells)`` for each record in every snapshot of a table."""
        return [
            (run, *record)
            for run in self.runs
            for record in self.named(name, run).items()
        ]

    def primary_value(self, run, table_id, record_id):
        table = self.declared.get((run, table_id))
        return (
            self.snapshot(run, table_id).get(record_id, {}).get(table.primary)
            if table
            else None
        )

    def resolved(self, table, cells):
        """Return a record's declared cells, resolving each link to a list of the linked records' primary values."""
        links = {
            name: [
                self.primary_value(table.run, target, id_)
                for id_ in to_string_list(cells.get(name))
            ]
            for name, target in table.links.items()
        }
        return {name: cells.get(name) for name in table.fields} | links

    def _bound(self, line_id, path, values):
        headers = self.files[path].headers
        cells = {
            name: value or None for name, value in zip(headers, values, strict=False)
        }
        if len(values) == len(headers) and cells["record_id"]:
            yield SimpleNamespace(
                line_id=line_id, path=path, record_id=cells["record_id"], cells=cells
            )

    @cached_property
    def sound(self):
        """Valid lines and rows from all previous exports, grouped by file path."""
        lines = []
        for row in self.rows("csv_lines"):
            if row.line_text.count('"') % 2 == 0:
                values = next(csv.reader(io.StringIO(row.line_text, newline="")), [])
                lines += self._bound(row.line_id, row.file_path, values)
        for row in self.rows("sheet_rows"):
            lines += self._bound(row.row_id, row.file_path, row.cells)
        for row in self.rows("archive_lines"):
            cells = parse(row.line_text) or {}
            if isinstance(id_ := cells.get("record_id"), str) and id_:
                lines.append(
                    SimpleNamespace(
                        line_id=row.line_id,
                        path=row.file_path,
                        record_id=id_,
                        cells=cells,
                    )
                )
        return group_by_key((line.path, line) for line in lines)

    def earlier(self, path):
        """Return a mutable copy of the cells from each record's first row in a previous export."""
        return {
            id_: dict(line.cells)
            for id_, line in deduplicate_by_key(
                self.sound[path], lambda line: line.record_id
            ).items()
        }

    def files_of(self, kind):
        return [file for file in self.files.values() if file.file_kind == kind]
