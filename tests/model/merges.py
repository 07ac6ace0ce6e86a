from collections import Counter

from tests.model.data import deduplicate_by_key, header
from tests.model.values import filled, flatten_cell, text_of, cast_cell

COLUMNS = ["title", "status", "budget", "approved", "genres", "shelf", "box_office"]


def _to_movie_row(data, cells):
    fields = data.table("Movies").fields
    return {
        header(name): flatten_cell(cells.get(name), field)
        for name, field in fields.items()
        if header(name) in COLUMNS
    }


def _get_merge_inputs(data):
    deduplicated = deduplicate_by_key(data.warehouse, lambda row: row.record_id)
    target = {
        record_id: vars(row) | {"genres": text_of(row.genres)}
        for record_id, row in deduplicated.items()
    }
    return target, {
        record_id: _to_movie_row(data, cells)
        for record_id, cells in data.named("Movies").items()
    }


def dedup_keep_first(data):
    row_counts = Counter(row.record_id for row in data.warehouse)
    for row in deduplicate_by_key(
        sorted(data.warehouse, key=lambda row: row.loaded_at), lambda row: row.record_id
    ).values():
        yield row.record_id, row.row_id, row.loaded_at, row.title, row.status, row.budget, row.notes, row_counts[
            row.record_id
        ]


def union_by_name(data):
    columns = ["title", "status", "budget", "shelf", "box_office"]
    yield from (
        ("old", row.record_id, *map(vars(row).get, columns)) for row in data.warehouse
    )
    yield from (
        ("new", row.record_id, *map(_to_movie_row(data, row.cells).get, columns))
        for row in data.records("Movies")
    )


def merge_insert_only(data):
    target, source = _get_merge_inputs(data)
    return [
        (record_id, *map(row.get, COLUMNS))
        for record_id, row in (source | target).items()
    ]


def merge_upsert(data):
    target, source = _get_merge_inputs(data)
    return [
        (id_, *map((target.get(id_, {}) | filled(source.get(id_, {}))).get, COLUMNS))
        for id_ in target | source
    ]


def patch_non_null(data):
    target, _ = _get_merge_inputs(data)
    return [row[:-1] for row in merge_upsert(data) if row[0] in target]


def merge_mirror(data):
    target, source = _get_merge_inputs(data)
    landed_ids = {
        row.record_id
        for row in data.json_rows
        if (row.run_no, row.table_id) == (data.last, data.table("Movies").id)
    }
    return [
        (
            id_,
            *map((target.get(id_, {}) | source.get(id_, {})).get, COLUMNS),
            id_ not in landed_ids,
        )
        for id_ in target | source
    ]


def merge_type_drift(data):
    def cast_columns(cells):
        return filled(
            {
                "code": text_of(cells.get("Reel Code")),
                "year": cast_cell(cells.get("Release Year"), "number"),
            }
        )

    target = data.earlier("JSON/Movies.json")
    source = data.named("Movies")
    for id_ in target | source:
        yield id_, *map(
            (cast_columns(target.get(id_, {})) | cast_columns(source.get(id_, {}))).get,
            ["code", "year"],
        )


def merge_by_field_id(data):
    field_names, latest_values = {}, {}
    for table in data.film:
        for name, field in table.fields.items():
            field_names[field["id"]] = name
            for record_id, cells in data.snapshot(table.run, table.id).items():
                if cells.get(name) is not None:
                    latest_values[table.id, record_id, field["id"]] = (
                        text_of(cells[name]),
                        table.run,
                    )
    return [(*key, field_names[key[2]], *value) for key, value in latest_values.items()]
