import re

from tests.awkward import SCHEMAS
from tests.model.data import deduplicate_by_key, header
from tests.model.shaping import shown
from tests.model.values import filled, text_of, cast_cell

BY_NAME_AND_ID = "Tables/{name}/{id}.csv"
BY_ID = "Tables/{id}.csv"
BY_BASE = "Bases/{base_id}/Tables/{name}.csv"


def warehouse_name(name):
    return re.sub("[^a-z0-9]", "_", name.lower())


def _has_header_collision(table):
    return len({"record_id", *map(header, table.fields)}) <= len(table.fields)


def _get_latest_tables(data, tables):
    return [table for table in tables if table.run == data.last]


def _get_raw_cells(table, cells):
    return {name: cells.get(name) for name in table.fields}


def _export(data, tables, path_template, get_values, upsert, load_existing=None):
    """Merge table snapshots into their exports in order; return ``{path: (table, {record_id: {header: text}})}``."""
    exports = {}
    for table in (table for table in tables if not _has_header_collision(table)):
        path = path_template.format(**vars(table))
        _, rows = exports.setdefault(
            path, (table, load_existing(path) if load_existing else {})
        )
        for record_id, cells in data.snapshot(table.run, table.id).items():
            if upsert or record_id not in rows:
                row = {
                    header(name): text_of(value)
                    for name, value in filled(get_values(table, cells)).items()
                }
                rows.setdefault(record_id, {"record_id": record_id}).update(row)
    return exports


def _non_empty_cells(rows):
    return [
        (record_id, name, text)
        for record_id, row in rows.items()
        for name, text in row.items()
        if text
    ]


def _cells_by_path(exports):
    return [
        (path, *cell)
        for path, (_, rows) in exports.items()
        for cell in _non_empty_cells(rows)
    ]


def _cells_by_table(exports):
    return [
        (table.base_id, table.name, *cell)
        for table, rows in exports.values()
        for cell in _non_empty_cells(rows)
    ]


def export_resolved(data):
    return _cells_by_path(
        _export(
            data,
            _get_latest_tables(data, data.film),
            BY_NAME_AND_ID,
            data.resolved,
            True,
            data.earlier,
        )
    )


def export_catch_up(data):
    movies = [table for table in data.film if table.name == "Movies"]
    [(_, rows)] = _export(data, movies, BY_ID, data.resolved, True).values()
    columns = [
        "record_id",
        "title",
        "status",
        "reel_code",
        "tagline",
        "slogan",
        "studio",
        "actors",
    ]
    return [tuple(row.get(name) or None for name in columns) for row in rows.values()]


def export_strings(data):
    return _cells_by_path(_export(data, data.shown, BY_ID, _get_raw_cells, False))


def export_rendered(data):
    def render_cells(table, cells):
        values = data.resolved(table, cells)
        for name, target_id in table.links.items():
            target = data.declared.get((table.run, target_id))
            display_values = [
                shown(value, target.fields[target.primary])
                for value in values[name]
                if target
            ]
            values[name] = [*filter(None, display_values)]
        return {
            name: shown(value, table.fields[name]) for name, value in values.items()
        }

    return _cells_by_path(_export(data, data.film, BY_ID, render_cells, False))


def export_bases(data):
    return _cells_by_table(
        _export(
            data,
            _get_latest_tables(data, data.shown),
            BY_BASE,
            _get_raw_cells,
            False,
            data.earlier,
        )
    )


def export_bases_upsert(data):
    return _cells_by_table(
        _export(data, data.shown, BY_BASE, _get_raw_cells, True, data.earlier)
    )


def export_from_settings(data):
    for table in _get_latest_tables(data, data.tables):
        path = (BY_NAME_AND_ID if table.cell_format == "json" else BY_BASE).format(
            **vars(table)
        )
        existing_ids = set(data.earlier(path))
        merged_ids = existing_ids | set(data.snapshot(table.run, table.id))
        outcome = (
            "merged" if path in data.files else "created",
            len(existing_ids),
            len(merged_ids - existing_ids),
            len(merged_ids),
        )
        yield table.base_id, table.id, table.name, *(
            ("refused", None, None, None) if _has_header_collision(table) else outcome
        )


def export_warehouse(data):
    for table in _get_latest_tables(data, data.film):
        archive = data.earlier(f"JSON/{table.name.replace(' ', '_')}.json")
        for record_id, cells in data.snapshot(table.run, table.id).items():
            archive.setdefault(
                record_id, _get_raw_cells(table, cells) | {"record_id": record_id}
            )
        for record_id, cells in archive.items():
            for name, value in filled(cells).items():
                yield warehouse_name(table.name), record_id, warehouse_name(
                    name
                ), text_of(value)


def _to_typed_row(table, cells):
    row = {
        warehouse_name(name): cast_cell(cells.get(name), field)
        for name, field in table.fields.items()
    }
    for name, struct_fields in (
        ("owners", "email id name"),
        ("posters", "filename id size type url"),
    ):
        row[name] = row[name] and [
            {key: item.get(key) for key in struct_fields.split()} for item in row[name]
        ]
    return row


def warehouse_schema_migration(data):
    first_version, *later_versions = [
        table for table in data.film if table.name == "Movies"
    ]
    existing = deduplicate_by_key(
        map(vars, data.warehouse), lambda row: row["record_id"]
    )
    for record_id, cells in data.earlier("JSON/Movies.json").items():
        existing[record_id] = existing.get(
            record_id, {"record_id": record_id}
        ) | filled(_to_typed_row(first_version, cells))
    incoming = [
        _to_typed_row(table, cells) | {"record_id": record_id, "run_no": table.run}
        for table in (first_version, *later_versions)
        for record_id, cells in data.snapshot(table.run, table.id).items()
    ]
    columns = [
        *list(SCHEMAS["warehouse_movies"])[2:],
        *first_version.fields,
        "run_no",
        *later_versions[0].fields,
    ]
    for row in [*existing.values(), *incoming]:
        migrated = {
            "tagline": row.get("slogan", row.get("tagline")),
            "reel_code": text_of(row.get("reel_code")),
            "status": filled(row).get("status", "Idea"),
        }
        values = map((row | migrated).get, dict.fromkeys(map(warehouse_name, columns)))
        yield tuple(
            text_of(value) if isinstance(value, list) else value for value in values
        )
