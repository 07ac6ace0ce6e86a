import math
from collections import Counter
from itertools import product

from tests.model.data import group_by_key
from tests.model.exports import warehouse_name
from tests.model.values import (
    round_to_cents,
    filled,
    parse,
    to_string_list,
    text_of,
    cast_cell,
)

MOVIE_LIST_FIELDS = [
    "Studio",
    "Actors",
    "Director(s)",
    "Sequel Of",
    "Premiere",
    "Genres",
    "Owners",
    "Posters",
    "Studio Country",
]


def _extract_id(element):
    return element.get("id") if isinstance(element, dict) else element


def _count_bridge_rows(table, cells):
    return math.prod(
        len(cast_cell(cells.get(name), table.fields[name]) or [None])
        for name in table.lists
    )


def dimension_table(data):
    fields = data.table("People").fields
    for run, record_id, cells in data.each("People"):
        yield run, record_id, *(
            cast_cell(cells.get(name), fields[name])
            for name in ["Name", "Born", "Country", "Email"]
        )


def bridge_columns(data):
    for run, record_id, cells in data.each("Movies"):
        yield run, record_id, *(
            text_of(cells.get(name)) for name in ["Title", *MOVIE_LIST_FIELDS]
        )


def explode_product(data):
    fields = data.table("Movies").fields
    for run, record_id, cells in data.each("Movies"):
        for elements in product(
            *(
                cast_cell(cells.get(name), fields[name]) or [None]
                for name in MOVIE_LIST_FIELDS
            )
        ):
            yield run, record_id, text_of(cells.get("Title")), *map(
                _extract_id, elements
            )


def bridge_size_forecast(data):
    for table in data.film:
        row_counts = {
            id_: _count_bridge_rows(table, cells)
            for id_, cells in data.snapshot(table.run, table.id).items()
        }
        max_fanout_id = max(sorted(row_counts), key=row_counts.get, default=None)
        yield table.run, table.id, len(row_counts), sum(
            row_counts.values()
        ), row_counts.get(max_fanout_id), max_fanout_id


def bridge_audit(data):
    list_columns = set(data.files["Workbook/Movies JOIN"].headers) - {
        "Title",
        "record_id",
    }
    actual = Counter(line.record_id for line in data.sound["Workbook/Movies JOIN"])
    expected = Counter()
    for record_id, cells in data.earlier("Workbook/Movies").items():
        expected[record_id] = math.prod(
            len(parse(cells.get(name), list) or [None]) for name in list_columns
        )
    return [
        (id_, expected[id_], actual[id_])
        for id_ in expected | actual
        if expected[id_] != actual[id_]
    ]


def list_bridges(data):
    for table in data.film:
        for (record_id, cells), name in product(
            data.snapshot(table.run, table.id).items(), table.lists
        ):
            for position, element in enumerate(
                cast_cell(cells.get(name), table.fields[name]) or []
            ):
                yield table.run, table.id, record_id, name, position, _extract_id(
                    element
                )


def export_star_upsert(data):
    return export_star(data, upsert=True)


def export_star(data, upsert=False):
    rows = []
    for table in (table for table in data.film if table.run == data.last):
        sheet = data.earlier(f"Workbook/{table.name}")
        for record_id, cells in data.snapshot(table.run, table.id).items():
            resolved = data.resolved(table, cells).items()
            text_cells = {
                name: text_of(value)
                for name, value in resolved
                if table.name == "Movies" or name not in table.lists
            }
            sheet.setdefault(record_id, text_cells | {"record_id": record_id}).update(
                filled(text_cells) if upsert else {}
            )
        rows += [(table.name, cells) for cells in sheet.values()]
        for fact in sheet.values() if table.name == "Movies" else []:
            for elements in product(
                *(parse(fact.get(name), list) or [None] for name in table.lists)
            ):
                cells = dict(zip(table.lists, map(text_of, elements), strict=True))
                rows.append(
                    (
                        "Movies JOIN",
                        cells
                        | {"record_id": fact["record_id"], "Title": fact["Title"]},
                    )
                )
    counts = Counter(
        (sheet_name, cells["record_id"], name, text)
        for sheet_name, cells in rows
        for name, text in cells.items()
        if text
    )
    return [(*key, row_count) for key, row_count in counts.items()]


def export_star_warehouse(data):
    for table in (table for table in data.film if table.run == data.last):
        records, name = data.snapshot(table.run, table.id), warehouse_name(table.name)
        if table.name in ("Movies", "Screenings"):
            bridge_row_count = sum(
                _count_bridge_rows(table, cells) for cells in records.values()
            )
            yield name, "fact", len(table.fields) + 1, len(records), len(records)
            yield f"{name}_join", "bridge", len(table.lists) + 2, bridge_row_count, len(
                records
            )
        else:
            yield name, "dimension", len(table.fields) - len(table.lists) + 1, len(
                records
            ), len(records)


def star_genre_totals(data):
    movies_by_studio_genre = group_by_key(
        ((run, studio_id, genre), cells)
        for run, _, cells in data.each("Movies")
        for studio_id, genre in set(
            product(
                to_string_list(cells.get("Studio")), to_string_list(cells.get("Genres"))
            )
        )
    )
    for (run, studio_id, genre), movies in movies_by_studio_genre.items():
        name = text_of(data.named("Studios", run).get(studio_id, {}).get("Name"))
        actor_ids = {
            id_ for cells in movies for id_ in to_string_list(cells.get("Actors"))
        }
        yield run, studio_id, genre, name, len(movies), len(actor_ids), sum(
            round_to_cents(cells.get("Budget")) for cells in movies
        )


def backlink_rollups(data):
    movies_by_person = group_by_key(
        ((run, person_id), cells)
        for run, _, cells in data.each("Movies")
        for person_id in {
            *to_string_list(cells.get("Actors")),
            *to_string_list(cells.get("Director(s)")),
        }
    )
    for run, person_id, _ in data.each("People"):
        movies = movies_by_person[run, person_id]
        role_counts = [
            sum(person_id in to_string_list(cells.get(name)) for cells in movies)
            for name in ("Actors", "Director(s)")
        ]
        dates = [
            release_date
            for cells in movies
            if (release_date := cast_cell(cells.get("Release Date"), "date"))
        ]
        total_box_office = sum(
            round_to_cents(cells.get("Box Office")) for cells in movies
        )
        yield run, person_id, len(movies), *role_counts, min(dates, default=None), max(
            dates, default=None
        ), total_box_office


def _group_occurrences_by_id(data, field_type):
    """Group ``(row, object)`` pairs by object ID, canonical occurrence first (latest run, then lowest line ID)."""
    occurrences = [
        (row, element)
        for table in data.film
        for row in data.first_rows[table.run, table.id].values()
        for name, field in table.fields.items()
        if field["type"] == field_type
        for element in cast_cell(row.cells.get(name), field) or []
        if element.get("id") is not None
    ]
    occurrences.sort(key=lambda pair: (-pair[0].run_no, pair[0].line_id))
    return group_by_key(
        (element["id"], (row, element)) for row, element in occurrences
    ).items()


def attachment_manifest(data):
    for id_, occurrences in _group_occurrences_by_id(data, "multipleAttachments"):
        runs = [row.run_no for row, _ in occurrences]
        record_keys = {(row.table_id, row.record_id) for row, _ in occurrences}
        yield id_, *map(
            occurrences[0][1].get, ["filename", "size", "type", "url"]
        ), len(record_keys), min(runs), max(runs)


def collaborator_dimension(data):
    for id_, occurrences in _group_occurrences_by_id(data, "multipleCollaborators"):
        names = {user.get("name") for _, user in occurrences} - {None}
        record_keys = {
            (row.table_id, row.record_id)
            for row, _ in occurrences
            if row.run_no == data.last
        }
        yield id_, *map(occurrences[0][1].get, ["name", "email"]), len(names), len(
            record_keys
        )
