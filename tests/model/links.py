from collections import Counter

from tests.model.data import group_by_key
from tests.model.values import compact, to_string_list, text_of


def _edges(data):
    for table in data.film:
        for record_id, cells in data.snapshot(table.run, table.id).items():
            for name, target_table_id in table.links.items():
                for position, target_id in enumerate(to_string_list(cells.get(name))):
                    yield table, record_id, name, position, target_table_id, target_id


def _get_field_name(table, field_id):
    return (
        next(
            (name for name, field in table.fields.items() if field["id"] == field_id),
            None,
        )
        if table
        else None
    )


def resolve_links(data):
    for run, record_id, cells in data.each("Movies"):
        resolved = data.resolved(data.declared[run, data.table("Movies").id], cells)
        field_names = [
            "Title",
            "Studio",
            "Actors",
            "Director(s)",
            "Sequel Of",
            "Premiere",
        ]
        yield run, record_id, *(text_of(resolved[name]) for name in field_names)


def link_lookup(data):
    for table, record_id, name, position, target_table_id, target_id in _edges(data):
        target_exists = target_id in data.snapshot(table.run, target_table_id)
        target_name = text_of(data.primary_value(table.run, target_table_id, target_id))
        yield table.run, table.id, record_id, name, position, target_id, target_exists, target_name


def replace_column(data):
    movies = data.named("Movies")
    for row in data.warehouse:
        if row.record_id in movies:
            actors = data.resolved(data.table("Movies"), movies[row.record_id])[
                "Actors"
            ]
            yield row.row_id, row.record_id, row.title, compact(actors), row.status


def resolve_two_hops(data):
    for run, record_id, cells in data.each("Screenings"):
        movies = [
            data.named("Movies", run).get(id_, {})
            for id_ in to_string_list(cells.get("Movie"))
        ]
        studios = [
            data.named("Studios", run).get(id_, {})
            for movie in movies
            for id_ in to_string_list(movie.get("Studio"))
        ]
        titles = [movie.get("Title") for movie in movies]
        studio_names = [studio.get("Name") for studio in studios]
        yield run, record_id, compact(titles), compact(studio_names)


def link_integrity(data):
    for table in data.film:
        for name, target_table_id in table.links.items():
            link_lists = [
                to_string_list(cells.get(name))
                for cells in data.snapshot(table.run, table.id).values()
            ]
            target_ids = [id_ for links in link_lists for id_ in links]
            matched_ids = [
                id_
                for id_ in target_ids
                if id_ in data.snapshot(table.run, target_table_id)
            ]
            unnamed_count = sum(
                data.primary_value(table.run, target_table_id, id_) is None
                for id_ in matched_ids
            )
            duplicate_count = sum(len(links) - len(set(links)) for links in link_lists)
            link_counts = (
                len(target_ids),
                len(target_ids) - len(matched_ids),
                unnamed_count,
                duplicate_count,
            )
            yield table.run, table.id, name, len(link_lists), link_lists.count(
                []
            ), *link_counts


def inverse_link_mismatches(data):
    mismatches = set()
    for table, record_id, name, _, target_table_id, target_id in _edges(data):
        inverse_id = table.fields[name]["options"].get("inverseLinkFieldId")
        inverse_name = _get_field_name(
            data.declared.get((table.run, target_table_id)), inverse_id
        )
        target = data.snapshot(table.run, target_table_id).get(target_id)
        if inverse_name and record_id not in to_string_list(
            (target or {}).get(inverse_name)
        ):
            mismatches.add(
                (
                    table.run,
                    table.id,
                    record_id,
                    name,
                    target_id,
                    "missing_target" if target is None else "missing_inverse",
                )
            )
    return mismatches


def ambiguous_names(data):
    backlink_counts = Counter(
        (table.run, target_table_id, target_id)
        for table, *_, target_table_id, target_id in _edges(data)
    )
    for table in data.film:
        records = data.snapshot(table.run, table.id).items()
        for name, ids in group_by_key(
            (text_of(cells.get(table.primary)), id_) for id_, cells in records
        ).items():
            if name is not None and len(ids) > 1:
                yield table.run, table.id, name, len(ids), min(ids), sum(
                    backlink_counts[table.run, table.id, id_] for id_ in ids
                )


def stale_lookups(data):
    for table in data.film:
        for name, field in table.fields.items():
            if field["type"] != "multipleLookupValues":
                continue
            link_field = _get_field_name(table, field["options"]["recordLinkFieldId"])
            target_key = (table.run, table.links.get(link_field))
            source_field = _get_field_name(
                data.declared.get(target_key), field["options"]["fieldIdInLinkedTable"]
            )
            for record_id, cells in data.snapshot(table.run, table.id).items():
                values = [
                    data.snapshot(*target_key).get(id_, {}).get(source_field)
                    for id_ in to_string_list(cells.get(link_field))
                ]
                stored = compact(to_string_list(cells.get(name)))
                expected = compact([value for value in values if value is not None])
                if stored != expected:
                    yield table.run, table.id, record_id, name, stored, expected


def _parse_display_names(text):
    names = []
    for token in text.split(", "):
        if names and names[-1].count('"') % 2:
            names[-1] += ", " + token
        else:
            names.append(token)
    return [
        (
            name[1:-1].replace('""', '"')
            if len(name) > 1 and name[0] == name[-1] == '"'
            else name
        )
        for name in names
    ]


def relink_display_names(data):
    for table in data.shown:
        for name, target_table_id in table.links.items():
            ids_by_name = group_by_key(
                (text_of(data.primary_value(table.run, target_table_id, id_)), id_)
                for id_ in data.snapshot(table.run, target_table_id)
            )
            for record_id, cells in data.snapshot(table.run, table.id).items():
                text = text_of(cells.get(name))
                for position, display_name in enumerate(
                    _parse_display_names(text) if text else []
                ):
                    candidate_ids = ids_by_name[display_name]
                    resolved_id = candidate_ids[0] if len(candidate_ids) == 1 else None
                    yield table.run, table.id, record_id, name, position, display_name, len(
                        candidate_ids
                    ), resolved_id
