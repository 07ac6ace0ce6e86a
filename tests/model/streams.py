from datetime import timedelta
from itertools import product

from tests.model.data import deduplicate_by_key, group_by_key
from tests.model.values import compact, filled, to_string_list, text_of, cast_cell


def _get_ordered_changes(data):
    parsed_changes = [change for change in data.changes if change.cells is not None]
    return sorted(
        parsed_changes, key=lambda change: (change.changed_at, change.change_id)
    )


def _get_current_records(data, table_name):
    records = dict(data.named(table_name))
    table_id = data.table(table_name).id
    for change in _get_ordered_changes(data):
        if change.table_id == table_id:
            records[change.record_id] = records.get(change.record_id, {}) | filled(
                change.cells
            )
    return records


def stream_insert_only(data):
    for key, row in deduplicate_by_key(
        data.json_records, lambda row: (row.table_id, row.record_id)
    ).items():
        yield *key, row.line_id, row.run_no, compact(filled(row.cells))


def stream_flatten_landing(data):
    for key, rows in group_by_key(
        ((row.run_no, row.table_id), row) for row in data.json_rows
    ).items():
        table = data.declared.get(key)
        written_records = [row.cells for row in rows if table and row.cells is not None]
        values = [
            cast_cell(cells.get(name), field)
            for cells in written_records
            for name, field in table.fields.items()
        ]
        yield *key, len(written_records), len(rows) - len(written_records), sum(
            value is not None for value in values
        )


def stream_upsert(data):
    latest_values = {
        (change.table_id, change.record_id, name): (text_of(value), change.changed_at)
        for change in _get_ordered_changes(data)
        for name, value in filled(change.cells).items()
    }
    return [(*key, *value) for key, value in latest_values.items()]


def stream_resolved_links(data):
    people = _get_current_records(data, "People")
    for record_id, cells in _get_current_records(data, "Movies").items():
        actor_names = [
            people.get(id_, {}).get("Name")
            for id_ in to_string_list(cells.get("Actors"))
        ]
        yield record_id, text_of(cells.get("Title")), compact(actor_names)


def stream_bridge_refresh(data):
    for record_id, cells in _get_current_records(data, "Movies").items():
        for pair in product(
            to_string_list(cells.get("Actors")) or [None],
            to_string_list(cells.get("Genres")) or [None],
        ):
            yield record_id, text_of(cells.get("Title")), *pair


def stream_change_counts(data):
    hourly_windows = group_by_key(
        (
            (
                change.table_id,
                change.changed_at.replace(minute=0, second=0, microsecond=0),
            ),
            change,
        )
        for change in data.changes
    )
    for key, changes in hourly_windows.items():
        late_count = sum(
            change.landed_at - change.changed_at > timedelta(hours=1)
            for change in changes
        )
        record_ids = {change.record_id for change in changes}
        yield *key, len(changes), len(record_ids), late_count, sum(
            change.cells is None for change in changes
        )


def stream_edit_bursts(data):
    times_by_record = group_by_key(
        ((change.table_id, change.record_id), change.changed_at)
        for change in data.changes
    )
    for record_key, event_times in times_by_record.items():
        sessions = []
        for event_time in sorted(event_times):
            if not sessions or event_time - sessions[-1][-1] > timedelta(minutes=10):
                sessions.append([])
            sessions[-1].append(event_time)
        yield from (
            (*record_key, session[0], session[-1], len(session)) for session in sessions
        )
