"""Helpers for parsing and serializing JSON values and casting them to declared field types."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

TEXT_LIST_TYPES = {"multipleRecordLinks", "multipleSelects", "multipleLookupValues"}
OBJECT_LIST_TYPES = {"multipleCollaborators", "multipleAttachments"}
LIST_TYPES = TEXT_LIST_TYPES | OBJECT_LIST_TYPES
NUMERIC_TYPES = {"number", "currency", "percent", "autoNumber"}


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse(text, wanted=dict):
    """Parse JSON text, returning None if it is malformed or the value is not of type ``wanted``."""
    try:
        value = json.loads(
            text,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, wanted) else None


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, (Decimal, float)):
        fixed_point = format(Decimal(str(value)), "f") if value else "0"
        return (
            fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
        )
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u([0-9a-f]{4})|.)",
        lambda escape: rf"\u{escape[1].upper()}" if escape[1] else escape[0],
        text,
    )


def text_of(value):
    return value if value is None or isinstance(value, str) else compact(value)


def filled(cells: dict) -> dict:
    return {name: value for name, value in cells.items() if value is not None}


def kind_of(value) -> str:
    return {
        list: "array",
        bool: "boolean",
        Decimal: "number",
        dict: "object",
        str: "string",
    }[type(value)]


def is_integer_field(field) -> bool:
    return (
        field["type"] == "autoNumber" or field.get("options", {}).get("precision") == 0
    )


def cast_cell(value, field):
    """Cast a cell to the Python type for its field, returning None for nulls and type mismatches."""
    field = {"type": field} if isinstance(field, str) else field
    field_type = field["type"]
    if field_type in LIST_TYPES:
        element_type = str if field_type in TEXT_LIST_TYPES else dict
        return (
            value
            if isinstance(value, list)
            and all(isinstance(element, element_type) for element in value)
            else None
        )
    if field_type in NUMERIC_TYPES:
        if not isinstance(value, Decimal):
            return None
        return (
            (int(value) if value == int(value) else None)
            if is_integer_field(field)
            else float(value)
        )
    if field_type == "checkbox":
        return value if isinstance(value, bool) else None
    if not isinstance(value, str):
        return None
    try:
        if field_type == "date":
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)
                else None
            )
        if field_type == "dateTime":
            is_utc_timestamp = re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", value, re.ASCII
            )
            return datetime.fromisoformat(value[:-1]) if is_utc_timestamp else None
    except ValueError:
        return None
    return value


def flatten_cell(value, field):
    value = cast_cell(value, field)
    return compact(value) if isinstance(value, list) else value


def to_string_list(value) -> list[str]:
    return cast_cell(value, "multipleSelects") or []


def round_to_scale(value: Decimal, scale: int) -> Decimal:
    rounded = value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=60))
    return rounded if rounded else abs(rounded)


def round_to_cents(value) -> Decimal:
    return round_to_scale(value, 2) if isinstance(value, Decimal) else Decimal(0)
