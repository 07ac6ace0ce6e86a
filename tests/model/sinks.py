from tests.model.values import compact, filled, flatten_cell, text_of, cast_cell

PERSON_FIELDS = ["Name", "Born", "Country", "Email"]


def jsonl_sink(data):
    for row in data.warehouse:
        values = [value for name, value in vars(row).items() if name != "loaded_at"]
        yield tuple(
            compact(value) if isinstance(value, list) else value for value in values
        )


def csv_sink(data):
    for row in jsonl_sink(data):
        yield tuple(None if value == "" else value for value in row)


def workbook_sink(data):
    sheet = data.earlier("Workbook/People")
    for _, record_id, cells in data.each("People"):
        sheet.setdefault(record_id, cells)
    for record_id, cells in sheet.items():
        yield record_id, *(text_of(cells.get(name)) or None for name in PERSON_FIELDS)


def sync_table(data):
    for mode in ("insert_only", "upsert"):
        target = {}
        for run in data.runs:
            previous_target, people = dict(target), data.named("People", run)
            for record_id, cells in people.items():
                if mode == "upsert" or record_id not in target:
                    target[record_id] = target.get(record_id, {}) | filled(
                        {name: text_of(cells.get(name)) for name in PERSON_FIELDS}
                    )
            if people:
                updated_count = sum(
                    target[record_id] != cells
                    for record_id, cells in previous_target.items()
                )
                action = "merged" if previous_target else "created"
                yield mode, run, action, len(people), len(target) - len(
                    previous_target
                ), updated_count, len(target)


def export_restart(data):
    field_names = ["Starts", "Town", "Tickets", "Sold Out"]
    fields = data.table("Screenings").fields
    target = {}
    for _, record_id, cells in data.each("Screenings"):
        target.setdefault(record_id, {}).update(
            filled(
                {name: cast_cell(cells.get(name), fields[name]) for name in field_names}
            )
        )
    return [
        (record_id, *map(cells.get, field_names)) for record_id, cells in target.items()
    ]


def warehouse_append(data):
    columns, row_count = set(), 0
    for run in data.runs:
        if movies := data.named("Movies", run):
            new_columns = {"record_id"}.union(*map(filled, movies.values())) - columns
            columns |= new_columns
            yield run, "appended" if row_count else "created", len(
                movies
            ), row_count + len(movies), len(new_columns), len(columns)
            row_count += len(movies)


def warehouse_overwrite(data):
    fields = data.table("Movies").fields
    for line in data.sound["JSON/Movies.json"]:
        yield line.record_id, *(
            flatten_cell(line.cells.get(name), fields[name])
            for name in ["Title", "Status", "Budget", "Genres"]
        )
