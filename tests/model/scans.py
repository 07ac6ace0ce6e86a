from tests.model.data import group_by_key
from tests.model.values import filled, flatten_cell, kind_of, text_of, cast_cell


def catalog_scan(data):
    for table in data.tables:
        for position, field in enumerate(table.fields.values()):
            options = field.get("options", {})
            described = (
                field["id"],
                field["name"],
                field["type"],
                options.get("linkedTableId"),
                options.get("precision"),
            )
            yield table.base_id, table.run, table.id, table.name, position, *described


def record_scan(data):
    fields = data.table("Screenings").fields
    for row in data.records("Screenings"):
        names = ["No.", "Movie", "Starts", "Town", "Tickets", "Sold Out"]
        yield row.run_no, row.record_id, *(
            flatten_cell(row.cells.get(name), fields[name]) for name in names
        )


def projected_scan(data):
    for row in data.json_records:
        if table := data.declared.get((row.run_no, row.table_id)):
            yield row.line_id, row.run_no, row.table_id, row.record_id, table.primary, text_of(
                row.cells.get(table.primary)
            )


def infer_table(data):
    for table_id, records in group_by_key(
        (row.table_id, row.cells) for row in data.json_records
    ).items():
        for name in set().union(*records):
            values = [cells[name] for cells in records if cells.get(name) is not None]
            kinds = "+".join(sorted(set(map(kind_of, values))))
            types = {
                "number": "double",
                "boolean": "boolean",
                "array": "array",
                "object": "struct",
            }
            inferred = types.get(kinds, "string")
            if kinds == "number" and all(
                value == int(value) and -(2**63) <= value < 2**63 for value in values
            ):
                inferred = "bigint"
            yield table_id, name, inferred, len(records), len(values)


def _find_validation_error(data, row):
    table = data.declared.get((row.run_no, row.table_id))
    if row.cells is None:
        return "unreadable", None
    if table is None:
        return "undeclared_table", None
    if data.first_rows[row.run_no, row.table_id][row.record_id] is not row:
        return "repeated_key", None
    if undeclared := set(row.cells) - set(table.fields):
        return "undeclared_field", min(undeclared)
    if mistyped := [
        name
        for name, value in filled(row.cells).items()
        if cast_cell(value, table.fields[name]) is None
    ]:
        return "mistyped_cell", min(mistyped)
    return None


def validate_landing(data):
    for row in data.json_rows:
        if fault := _find_validation_error(data, row):
            yield row.line_id, row.run_no, row.table_id, row.record_id, *fault


def csv_scan(data):
    for file in data.files_of("csv"):
        for line in data.sound[file.file_path]:
            for name, text in line.cells.items():
                if name != "record_id":
                    yield line.line_id, line.path, line.record_id, name, text


def jsonl_scan(data):
    fields = data.table("Movies").fields
    names = [
        "Title",
        "Release Year",
        "Budget",
        "Release Date",
        "Last Review",
        "Approved",
        "Actors",
        "Owners",
    ]
    for line in data.sound["JSON/Movies.json"]:
        yield line.record_id, *(
            flatten_cell(line.cells.get(name), fields[name]) for name in names
        )


def workbook_scan(data):
    names = [
        "record_id",
        "Title",
        "Release Year",
        "Status",
        "Budget",
        "Notes",
        "Actors",
        "Genres",
    ]
    for line in data.sound["Workbook/Movies"]:
        yield line.line_id, *map(line.cells.get, names)
