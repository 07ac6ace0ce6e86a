from collections import Counter

from tests.model.values import text_of, cast_cell


def field_profile(data):
    for table in data.film:
        records = data.snapshot(table.run, table.id).values()
        for name, field in table.fields.items():
            values = [cells[name] for cells in records if cells.get(name) is not None]
            distinct_texts = set(map(text_of, values))
            mistyped_count = sum(cast_cell(value, field) is None for value in values)
            max_length = max(map(len, distinct_texts), default=None)
            yield table.run, table.id, name, len(records), len(
                values
            ), mistyped_count, len(distinct_texts), max_length


def select_choice_counts(data):
    for table in data.film:
        for name, field in table.fields.items():
            if field["type"] not in ("singleSelect", "multipleSelects"):
                continue
            declared_choices = {
                choice["name"] for choice in field.get("options", {}).get("choices", [])
            }
            counts = Counter()
            for cells in data.snapshot(table.run, table.id).values():
                value = cast_cell(cells.get(name), field)
                counts.update({value} if isinstance(value, str) else set(value or []))
            for choice in declared_choices | set(counts):
                yield table.run, table.id, name, choice, choice in declared_choices, counts[
                    choice
                ]
