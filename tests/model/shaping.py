import re
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

from tests.model.data import group_by_key, header
from tests.model.values import (
    LIST_TYPES,
    NUMERIC_TYPES,
    round_to_scale,
    compact,
    filled,
    flatten_cell,
    is_integer_field,
    text_of,
    cast_cell,
)

NEW_YORK = ZoneInfo("America/New_York")


def flatten_records(data):
    fields = data.table("Movies").fields
    scalar_fields = [
        "Title",
        "Release Year",
        "Status",
        "Budget",
        "Box Office",
        "Release Date",
        "Last Review",
        "Approved",
    ]
    for row in data.records("Movies"):
        values = [
            flatten_cell(row.cells.get(name), fields[name])
            for name in [*scalar_fields, "Notes", "Actors", "Genres", "Posters"]
        ]
        yield row.line_id, row.run_no, row.record_id, *values


def field_roles(data):
    for table in data.tables:
        for name in table.fields:
            target_table = data.declared.get((table.run, table.links.get(name)))
            is_primary = name == table.primary
            is_list = name in table.lists
            roles = (
                is_primary,
                name in table.links,
                is_list,
                not is_primary and not is_list,
            )
            yield table.base_id, table.run, table.id, name, *roles, target_table and target_table.primary


def normalize_headers(data):
    records = data.json_records + data.text_records
    non_null_counts = Counter(
        (row.run_no, row.table_id, name)
        for row in records
        for name in filled(row.cells)
    )
    for table in data.tables:
        header_counts = Counter(["record_id", *map(header, table.fields)])
        for name in table.fields:
            key = (table.run, table.id, name)
            yield table.base_id, *key, header(name), header_counts[
                header(name)
            ] > 1, non_null_counts[key]


def coerce_array(data):
    for row in data.records("Movies"):
        values = map(row.cells.get, ["Actors", "Genres", "Owners"])
        yield row.line_id, row.record_id, *(
            compact(value if isinstance(value, list) else []) for value in values
        )


def nested_to_text(data):
    for row in data.warehouse:
        yield row.row_id, row.record_id, text_of(row.actors), text_of(
            row.genres
        ), text_of(row.owners)


def explode_field(data):
    for row in data.warehouse:
        for element in list(enumerate(row.actors or [])) or [(None, None)]:
            yield row.row_id, row.record_id, *element


def collect_ordered(data):
    for record_id, rows in group_by_key(
        (line.record_id, line.cells) for line in data.sound["Workbook/Movies JOIN"]
    ).items():
        yield record_id, len(rows), *(
            compact([cells[name] for cells in rows]) for name in ("Actors", "Genres")
        )


def shown(cell, field):
    value, field_type = cast_cell(cell, field), field["type"]
    if value is None:
        return None
    if field_type in NUMERIC_TYPES:
        return format(
            round_to_scale(
                cell,
                (
                    0
                    if is_integer_field(field)
                    else field.get("options", {}).get("precision", 2)
                ),
            ),
            "f",
        )
    if field_type == "checkbox":
        return "checked" if value else None
    if field_type == "date":
        return f"{value.day}/{value.month}/{value.year:04}"
    if field_type == "dateTime":
        local_dt = value.replace(tzinfo=UTC).astimezone(NEW_YORK)
        return f"{local_dt.day}/{local_dt.month}/{local_dt.year:04} {local_dt:%H:%M}"
    if display_key := {
        "multipleCollaborators": "name",
        "multipleAttachments": "filename",
    }.get(field_type):
        value = [
            element[display_key]
            for element in value
            if element.get(display_key) is not None
        ]
    return (", ".join(value) if field_type in LIST_TYPES else value) or None


def render_cells(data):
    for row in data.json_records:
        table = data.declared.get((row.run_no, row.table_id))
        for name, cell in filled(row.cells).items():
            if table and name in table.fields:
                yield row.line_id, name, shown(cell, table.fields[name])


def _parse_display_value(text, field_type):
    if field_type in NUMERIC_TYPES:
        prefix = "€" * (field_type == "currency")
        suffix = "%" * (field_type == "percent")
        match = re.fullmatch(
            rf"(-?){prefix}((\d{{1,3}}(,\d{{3}})+|\d+)(\.\d+)?){suffix}", text, re.ASCII
        )
        return match and float(
            Decimal(match[1] + match[2].replace(",", "")) / (100 if suffix else 1)
        )
    if field_type == "checkbox":
        return text == "checked" or None
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})" + r" (\d\d):(\d\d)" * (field_type == "dateTime"),
        text,
        re.ASCII,
    )
    if not match:
        return None
    day, month, year, *time_parts = map(int, match.groups())
    try:
        local_dt = datetime(year, month, day, *time_parts)
    except ValueError:
        return None
    if field_type == "date":
        return local_dt.date()
    utc_dt = local_dt.replace(tzinfo=NEW_YORK).astimezone(UTC)
    return (
        utc_dt.replace(tzinfo=None)
        if utc_dt.astimezone(NEW_YORK).replace(tzinfo=None) == local_dt
        else None
    )


def parse_display_cells(data):
    type_groups = [NUMERIC_TYPES, {"checkbox"}, {"date"}, {"dateTime"}]
    for row in data.text_records:
        table = data.declared.get((row.run_no, row.table_id))
        for name, field in (table.fields if table else {}).items():
            text, field_type = row.cells.get(name), field["type"]
            if (
                isinstance(text, str)
                and text
                and any(field_type in types for types in type_groups)
            ):
                value = _parse_display_value(text, field_type)
                yield row.line_id, name, value is not None, *(
                    value if field_type in types else None for types in type_groups
                )
