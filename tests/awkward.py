"""Generate a small edge-case dataset. All content, including the malformed text, is synthetic test data.

Run numbers are not consecutive, the data is skewed so that a third of the rows share one record id,
some ids differ only in case, and lines arrive out of order.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

RUNS = [2, 5, 9]
TEXTS = [
    *[
        "",
        " ",
        " edge ",
        "007",
        "NA",
        "nan",
        "null",
        "\\N",
        "1999.0",
        "True",
        "2020-02-30",
        "#hash",
        "[]",
        '["x"]',
    ],
    *[
        'say "hi"',
        '"',
        "a, b",
        "O'Vo",
        "back\\",
        "two\nlines",
        "cr\rlf\r\n",
        "tab\t",
        "\x01\x1f",
        "\xa0 ",
        "é😀",
    ],
    *["Same", "Same", "same", "3e5,", "long " * 400],
]
NUMBERS = [0, -1, 7, 1999.0, 2.675, -2.665, 0.001, -0.004, 12345678.5, 1e21, 1.5e-7]
DATES = [
    "2024-02-29",
    "1999-12-31",
    "1582-10-10",
    "2023-02-30",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
]
TIMESTAMPS = [
    *[
        "2024-01-01T00:00:07Z",
        "2024-03-10T06:59:59.999999Z",
        "2024-03-10T07:00:00.000Z",
        "2024-03-10T02:30:00Z",
    ],
    *[
        "2024-11-03T06:30:00.1234567Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01 00:00:07",
        "2024-01-01T00:00:07+01:00",
    ],
]
MISTYPED_VALUES = [
    "1998",
    2001.5,
    True,
    {"specialValue": "NaN"},
    [],
    [1, "a"],
    ["a", None],
    [None],
    [["a"]],
    {},
]
DISPLAY_TEXTS = [
    *[
        "5/1/2024",
        "05/01/2024",
        "31/2/2024",
        "5/1/2024 23:15",
        "3/11/2024 01:30",
        "10/3/2024 02:30",
        "5/1/2024 9:15",
    ],
    *[
        "120",
        "1,234",
        "12,34",
        "-0.5",
        "1.",
        "-€1,234.50",
        "€5",
        "€-5",
        "12.3%",
        "35%",
        "checked",
        "Checked",
        "tbc",
    ],
]
STATUSES = ["Released", "Filming", "Idea"]

_TIMESTAMP_TYPE = pa.timestamp("us")
_RECORDS = {
    "line_id": pa.int64(),
    "run_no": pa.int64(),
    "table_id": pa.string(),
    "record_id": pa.string(),
    "fields_json": pa.string(),
}
_LINES = {"line_id": pa.int64(), "file_path": pa.string(), "line_text": pa.string()}
_TEXT_LIST = pa.list_(pa.string())
SCHEMAS = {
    "base_schemas": {
        "base_id": pa.string(),
        "run_no": pa.int64(),
        "cell_format": pa.string(),
        "schema_json": pa.string(),
    },
    "json_records": _RECORDS,
    "text_records": _RECORDS,
    "record_changes": {
        "change_id": pa.int64(),
        "table_id": pa.string(),
        "record_id": pa.string(),
        "changed_at": _TIMESTAMP_TYPE,
        "landed_at": _TIMESTAMP_TYPE,
        "fields_json": pa.string(),
    },
    "export_files": {
        **dict.fromkeys(["file_path", "file_kind", "base_id", "table_id"], pa.string()),
        "written_at": _TIMESTAMP_TYPE,
        "headers": _TEXT_LIST,
    },
    "csv_lines": _LINES,
    "sheet_rows": {"row_id": pa.int64(), "file_path": pa.string(), "cells": _TEXT_LIST},
    "archive_lines": _LINES,
    "warehouse_movies": {
        "row_id": pa.int64(),
        "loaded_at": _TIMESTAMP_TYPE,
        "record_id": pa.string(),
        "title": pa.string(),
        "release_year": pa.int64(),
        "status": pa.string(),
        "budget": pa.float64(),
        "release_date": pa.date32(),
        "last_review": _TIMESTAMP_TYPE,
        "approved": pa.bool_(),
        "notes": pa.string(),
        "shelf": pa.string(),
        "actors": _TEXT_LIST,
        "genres": _TEXT_LIST,
        "owners": pa.list_(
            pa.struct(dict.fromkeys(["email", "id", "name"], pa.string()))
        ),
    },
}


def write_table(path, name, rows):
    schema = pa.schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def _make_table(table_id, name, *fields):
    qualified_fields = [
        field | {"id": f"{table_id}.{field['id']}"} for field in fields if field
    ]
    return {"id": table_id, "name": name, "fields": qualified_fields}


def _make_field(name, field_type="singleLineText", field_id=None, **options):
    return {"id": field_id or name, "name": name, "type": field_type} | (
        {"options": options} if options else {}
    )


def _make_link_field(name, linked_table_id, **options):
    return _make_field(
        name, "multipleRecordLinks", linkedTableId=linked_table_id, **options
    )


def _make_select_field(name, field_type, choices):
    return _make_field(
        name, field_type, choices=[{"name": choice} for choice in choices]
    )


def _make_film_tables(run):
    is_first_run = run == RUNS[0]
    is_last_run = run == RUNS[-1]
    movie_fields = [
        _make_field("Title"),
        _make_field("Release Year", "number", precision=0),
        _make_select_field("Status", "singleSelect", STATUSES),
        _make_field("Budget", "currency", precision=2, symbol="€"),
        _make_field("Box Office", "currency", precision=2, symbol="€"),
        _make_field("Release Date", "date"),
        _make_field("Last Review", "dateTime"),
        _make_field("Approved", "checkbox"),
        _make_field("Notes", "multilineText"),
        _make_link_field("Studio", "stu"),
        _make_link_field("Actors", "peo"),
        _make_link_field("Director(s)", "peo", inverseLinkFieldId="peo.Directed"),
        _make_link_field("Sequel Of", "mov"),
        _make_link_field("Premiere", "scr"),
        _make_select_field("Genres", "multipleSelects", ["Same", "Unused"]),
        _make_field("Owners", "multipleCollaborators"),
        _make_field("Posters", "multipleAttachments"),
        _make_field(
            "Studio Country",
            "multipleLookupValues",
            recordLinkFieldId="mov.Studio",
            fieldIdInLinkedTable="stu.Country",
        ),
        (
            _make_field("Reel Code")
            if is_last_run
            else _make_field("Reel Code", "number", precision=0)
        ),
        _make_field("Slogan" if is_last_run else "Tagline", field_id="Tagline"),
        (
            _make_field("Old Ref")
            if is_first_run
            else _make_field("Avg. Score", "number", precision=1)
        ),
    ]
    people_fields = [
        _make_field("Name"),
        _make_field("Born", "date"),
        _make_select_field("Country", "singleSelect", ["NA"]),
        _make_field("Email", "email"),
        _make_link_field("Agent", "peo"),
        _make_link_field("Coach / `Mentor`?", "peo", inverseLinkFieldId="nowhere"),
        _make_link_field("Directed", "mov", inverseLinkFieldId="mov.Director(s)"),
    ]
    studio_fields = [
        _make_field("Name"),
        _make_field("Country", "singleSelect"),
        _make_link_field("Parent", "stu"),
        _make_link_field("Lost", "undeclared"),
    ]
    screening_fields = [
        _make_field("No.", "autoNumber"),
        _make_link_field("Movie", "mov"),
        _make_field("Starts", "dateTime"),
        _make_field("Town"),
        _make_field("Tickets", "number", precision=0),
        _make_field("Sold Out", "checkbox"),
        _make_field("Share", "percent"),
    ]
    return [
        _make_table("mov", "Movies", *movie_fields),
        _make_table("peo", "People", *people_fields),
        _make_table("stu", "Studios", *studio_fields),
        _make_table("scr", "Screenings", *screening_fields),
        _make_table(
            "awa",
            "Award Entries",
            _make_field("Name"),
            _make_link_field("Movie", "mov"),
        ),
    ]


def _make_text_tables(base_id, run):
    gear_fields = [
        _make_field("Name"),
        _make_field("Day Rate", "currency", symbol="€"),
        _make_field("Bought", "date"),
        _make_field("Ökö?", "checkbox"),
    ]
    talk_fields = [
        _make_field("Ref.", "autoNumber"),
        _make_link_field("Gear", f"{base_id}-gear"),
        _make_field("Starts", "dateTime"),
    ]
    conflicting_field = run != RUNS[0] and _make_field(
        "Record ID" if base_id == "north" else "due_date"
    )
    return [
        _make_table(
            f"{base_id}-gear",
            "Kit" if run == RUNS[-1] else "Gear",
            *gear_fields,
            run != RUNS[0] and _make_field("Wear", "percent"),
        ),
        _make_table(f"{base_id}-talks", "Q&A / Talks: 100% [*]", *talk_fields),
        _make_table(
            f"{base_id}-notes",
            "_Scratch",
            _make_field("Name"),
            _make_field("Due Date", "date"),
            conflicting_field,
        ),
    ]


class _DataGenerator:
    def __init__(self, seed, size):
        self.random, self.size = random.Random(seed), size
        self.ids = [
            f"rec{letter}{suffix}"
            for suffix in ["", *range(size // 4)]
            for letter in "aA"
        ] + ["rec/é 😀"]
        self._line_ids = iter(self.random.sample(range(1, 10**12), 100_000))

    def line_id(self):
        return next(self._line_ids)

    def some(self, make_item, max_items=3):
        return [make_item() for _ in range(self.random.randint(0, max_items))]

    def any_of(self, *pools):
        return self.random.choice(self.random.choice(pools))

    def record_id(self):
        return self.ids[0] if self.random.random() < 1 / 3 else self.any_of(self.ids)

    def sparse(self, mapping):
        sampled_items = [
            (name, value)
            for name, value in mapping.items()
            if self.random.random() < 0.8
        ]
        return dict(self.random.sample(sampled_items, len(sampled_items)))

    def user(self):
        return {
            "email": self.any_of(TEXTS, [None]),
            "id": self.any_of(["u1", "U1", "u2"]),
            "name": self.any_of(TEXTS),
        }

    def file(self):
        return {
            "filename": self.any_of(TEXTS),
            "id": self.any_of(["f1", "f2"]),
            "size": 5,
            "type": "x",
            "width": 9,
        }

    def json_cell(self, field):
        if self.random.random() < 0.08:
            return self.any_of(MISTYPED_VALUES, [None])
        if (
            field["type"] == "autoNumber"
            or field.get("options", {}).get("precision") == 0
        ):
            return self.any_of([0, -3, 1999, 2000.0, 1e17])
        factories_by_type = {
            "multipleRecordLinks": lambda: self.some(
                lambda: self.any_of(self.ids, self.ids, [self.ids[0], "gone"]), 2
            ),
            "multipleSelects": lambda: self.some(lambda: self.any_of(TEXTS[-6:]), 2),
            "multipleLookupValues": lambda: self.some(lambda: self.any_of(STATUSES), 1),
            "multipleCollaborators": lambda: self.some(
                lambda: self.sparse(self.user()), 2
            ),
            "multipleAttachments": lambda: self.some(
                lambda: self.sparse(self.file()), 2
            ),
            "singleSelect": lambda: self.any_of(STATUSES, STATUSES, TEXTS),
            "checkbox": lambda: self.any_of([True, False]),
            "date": lambda: self.any_of(DATES),
            "dateTime": lambda: self.any_of(TIMESTAMPS),
            **dict.fromkeys(
                ["number", "currency", "percent"], lambda: self.any_of(NUMBERS)
            ),
        }
        return factories_by_type.get(field["type"], lambda: self.any_of(TEXTS))()

    def shown_cell(self, field):
        if field["type"] == "multipleRecordLinks":
            return ", ".join(
                self.some(
                    lambda: self.any_of(
                        ["Same", "007", '"a, b"', '"say ""hi"""', '" edge "', ""], TEXTS
                    )
                )
            )
        return (
            self.any_of(TEXTS)
            if field["type"] == "singleLineText"
            else self.any_of(DISPLAY_TEXTS, DISPLAY_TEXTS, TEXTS, [None, 5])
        )

    def cells(self, table, make_cell):
        undeclared_cells = (
            {"Temp Field": self.any_of(MISTYPED_VALUES, [None])}
            if self.random.random() < 0.1
            else {}
        )
        return self.sparse(
            {field["name"]: make_cell(field) for field in table["fields"]}
            | undeclared_cells
        )

    def json_text(self, cells):
        text = json.dumps(
            cells,
            ensure_ascii=self.any_of([True, False]),
            indent=self.any_of([None, None, 1]),
        )
        if self.random.random() < 0.15:
            return self.any_of(
                [
                    text[:-1],
                    text + "}",
                    text + text,
                    f"{text},{text}",
                    "",
                    "[]",
                    "null",
                    "{}",
                    "{'a':1}",
                    None,
                ]
            )
        return text

    def records(self, run, tables, make_cell):
        return [
            (
                self.line_id(),
                run,
                table["id"],
                self.record_id(),
                self.json_text(self.cells(table, make_cell)),
            )
            for table in tables
            for _ in range(0 if table["id"] == "awa" else self.size)
        ]

    def changes(self):
        for _ in range(5 * self.size):
            table = self.any_of(_make_film_tables(RUNS[-1])[:3])
            changed_cells = dict(list(self.cells(table, self.json_cell).items())[:4])
            offset = timedelta(
                minutes=10 * self.random.randrange(30),
                microseconds=self.any_of([0, 0, 1]),
            )
            changed_at = datetime(2024, 3, 10) + offset
            delay = timedelta(hours=1, microseconds=self.any_of([-1, 0, 1]))
            record_id = self.any_of([self.record_id()] * 9 + ["unseen"])
            change = (
                self.line_id(),
                table["id"],
                record_id,
                changed_at,
                changed_at + delay,
                self.json_text(changed_cells),
            )
            yield from [change] * self.any_of([1, 1, 3])

    def grid_row(self, headers, list_literals):
        cells = [
            (
                self.record_id()
                if name == "record_id"
                else self.any_of(TEXTS, list_literals)
            )
            for name in headers
        ]
        if self.random.random() < 0.2:
            return self.any_of([cells[:-1], [*cells, "extra"], [""] * len(cells), []])
        return cells

    def csv_line(self, headers):
        literals = [
            repr(self.some(lambda: self.any_of(TEXTS))),
            repr([self.file()]),
            "[nan]",
            "['nan', nan]",
            "['cut",
            "[x]",
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.grid_row(
                headers, [*literals, r"['\U0001f600\x7f\\x41']", "7", "7", "7.5"]
            )
        )
        return buffer.getvalue().removesuffix("\r\n") + self.any_of(
            [""] * 15 + [',"cut']
        )

    def sheet_row(self, headers):
        return self.grid_row(
            headers,
            [
                '["a",null,"a"]',
                '[{"b":1.50,"a":2},7]',
                "[]",
                '["cut',
                "[1] x",
                None,
                None,
                None,
            ],
        )

    def archive_line(self, table):
        key = {"record_id": self.any_of([self.record_id()] * 12 + ["", None, 7])}
        return self.json_text(self.cells(table, self.json_cell) | key) or ""

    def warehouse_row(self):
        values = [
            self.any_of(TEXTS),
            1999,
            self.any_of(TEXTS),
            float(self.any_of(NUMBERS)),
            self.any_of([date(2024, 2, 29), date(1900, 1, 1)]),
            datetime(2024, 3, 10, 2, 30, 7, 179575),
            self.any_of([True, False]),
            self.any_of(TEXTS),
            self.any_of(TEXTS),
            self.some(lambda: self.any_of(self.ids, [None])),
            self.some(lambda: self.any_of(TEXTS, [None])),
            self.some(lambda: self.any_of([self.user(), self.user(), None])),
        ]
        loaded_at = datetime(2024, 2, self.random.randint(1, 3))
        return (
            self.line_id(),
            loaded_at,
            self.record_id(),
            *(self.any_of([value] * 4 + [None]) for value in values),
        )


def _make_legacy_files():
    movies, people, studios, *_ = _make_film_tables(RUNS[0])
    movie_columns, people_columns = (
        [field["name"] for field in table["fields"]] for table in (movies, people)
    )
    array_columns = [
        field["name"]
        for field in movies["fields"]
        if field["type"].startswith("multiple")
    ]

    def make_csv_export(path, base_id, table_id, columns, day=2):
        headers = [
            name.lower().replace(" ", "_")
            for name in [columns[0], "record_id", *columns[1:]]
        ]
        return path, "csv", base_id, table_id, datetime(2024, 2, day), headers

    def make_film_export(path, file_kind, table_id, columns):
        return (
            path,
            file_kind,
            "film",
            table_id,
            datetime(2024, 2, 1),
            [*(name for name in columns if name != "Premiere"), "record_id"],
        )

    return [
        make_csv_export(
            "Tables/Movies/mov.csv", "film", "mov", [*movie_columns[:12], "Shelf"]
        ),
        make_csv_export(
            "Tables/Studios/stu.csv",
            "film",
            "stu",
            [field["name"] for field in studios["fields"]],
        ),
        make_csv_export(
            "Tables/Companies/stu.csv", "film", "stu", ["Name", "Founded"], day=1
        ),
        make_csv_export(
            "Tables/Firms/stu.csv", "film", "stu", ["Name", "Founded"], day=1
        ),
        make_csv_export(
            "Bases/north/Tables/Gear.csv",
            "north",
            "north-gear",
            ["Name", "Bought", "Gone"],
        ),
        make_csv_export(
            "Bases/south/Tables/Q&A / Talks: 100% [*].csv",
            "south",
            "south-talks",
            ["Ref.", "Gear"],
        ),
        make_film_export("Workbook/Movies", "sheet", "mov", [*movie_columns, "Shelf"]),
        make_film_export(
            "Workbook/Movies JOIN", "sheet", "mov", ["Title", *array_columns]
        ),
        make_film_export("Workbook/People", "sheet", "peo", people_columns[:3]),
        make_film_export("JSON/Movies.json", "ndjson", "mov", movie_columns),
        make_film_export("JSON/People.json", "ndjson", "peo", people_columns),
    ]


def write_edge_case_dataset(output_dir, seed=0, size=36):
    """Write all tables as Parquet, with ``size`` rows per source table and run, or per export file. Size 0 writes only metadata."""
    generator = _DataGenerator(seed, size)
    files = _make_legacy_files()
    undeclared_table = _make_table("undeclared", "", _make_field("Name"))
    archived_tables = {table["id"]: table for table in _make_film_tables(RUNS[0])}

    def generate_lines(file_kind, make_line):
        return [
            (generator.line_id(), file[0], make_line(file))
            for file in files
            if file[1] == file_kind
            for _ in range(size)
        ]

    text_bases = [
        (base_id, run, _make_text_tables(base_id, run))
        for base_id in ("north", "south")
        for run in RUNS
    ]
    rows_by_table = {
        "base_schemas": [
            *(
                (
                    "film",
                    run,
                    "json",
                    json.dumps({"tables": _make_film_tables(run)}, indent=1),
                )
                for run in RUNS
            ),
            *(
                (base_id, run, "string", json.dumps({"tables": table_schemas}))
                for base_id, run, table_schemas in text_bases
            ),
        ],
        "json_records": [
            row
            for run in RUNS
            for row in generator.records(
                run, [*_make_film_tables(run), undeclared_table], generator.json_cell
            )
        ],
        "text_records": [
            row
            for _, run, table_schemas in text_bases
            for row in generator.records(run, table_schemas, generator.shown_cell)
        ],
        "record_changes": list(generator.changes()),
        "export_files": files,
        "csv_lines": generate_lines("csv", lambda file: generator.csv_line(file[-1])),
        "sheet_rows": generate_lines(
            "sheet", lambda file: generator.sheet_row(file[-1])
        ),
        "archive_lines": generate_lines(
            "ndjson", lambda file: generator.archive_line(archived_tables[file[3]])
        ),
        "warehouse_movies": [generator.warehouse_row() for _ in range(size)],
    }
    for name, rows in rows_by_table.items():
        write_table(f"{output_dir}/{name}.parquet", name, rows)
