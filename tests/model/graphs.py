from tests.model.data import group_by_key
from tests.model.values import round_to_cents, to_string_list


def walk_ancestors(parents, node):
    """Return the path from a node through its ancestors, without repeats, and whether a cycle was detected."""
    path = {}
    while node is not None and node not in path:
        path[node] = None
        node = parents.get(node)
    return [*path], node is not None


def bfs_distances(sources, adjacency):
    distances = dict.fromkeys(sources, 0)
    queue = [*distances]
    for node in queue:
        for neighbor in adjacency.get(node, []):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def _get_first_linked_ids(records, name, targets):
    return {
        id_: ids[0]
        for id_, cells in records.items()
        if (ids := to_string_list(cells.get(name))) and ids[0] in targets
    }


def _build_link_graph(data):
    tables = [table for table in data.film if table.run == data.last]
    return {
        (table.id, record_id): [
            (target, id_)
            for name, target in table.links.items()
            for id_ in to_string_list(cells.get(name))
            if id_ in data.snapshot(data.last, target)
        ]
        for table in tables
        for record_id, cells in data.snapshot(data.last, table.id).items()
    }


def self_link_roots(data):
    for table in (table for table in data.film if table.run == data.last):
        records = data.snapshot(table.run, table.id)
        for name in (
            name for name, target in table.links.items() if target == table.id
        ):
            parents = _get_first_linked_ids(records, name, records)
            for record_id in records:
                path, is_cyclic = walk_ancestors(parents, record_id)
                yield table.id, name, record_id, *(
                    (None, None) if is_cyclic else (path[-1], len(path) - 1)
                ), is_cyclic


def hierarchy_rollup(data):
    studios = data.named("Studios")
    movies = data.named("Movies")
    parents = _get_first_linked_ids(studios, "Parent", studios)
    movies_by_studio = group_by_key(
        (studio, movies[id_])
        for id_, studio in _get_first_linked_ids(movies, "Studio", studios).items()
    )
    for root, subtree in group_by_key(
        (ancestor, studio)
        for studio in studios
        for ancestor in walk_ancestors(parents, studio)[0]
    ).items():
        budgets = [
            round_to_cents(cells.get("Budget"))
            for studio in subtree
            for cells in movies_by_studio[studio]
        ]
        yield root, len(subtree), len(budgets), sum(budgets)


def linked_components(data):
    graph, visited = _build_link_graph(data), set()
    adjacency = group_by_key(
        edge
        for node, neighbors in graph.items()
        for neighbor in neighbors
        for edge in ((node, neighbor), (neighbor, node))
    )
    for node in graph:
        if node not in visited:
            members = bfs_distances([node], adjacency)
            visited.update(members)
            component_id = min(map("/".join, members))
            yield from (
                (*member, component_id, len(members))
                for member in members
                if member in graph
            )


def export_link_closure(data):
    movies_table_id = data.table("Movies").id
    sources = [
        (movies_table_id, id_)
        for id_, cells in data.named("Movies").items()
        if cells.get("Status") == "Filming"
    ]
    return [
        (*node, hops)
        for node, hops in bfs_distances(sources, _build_link_graph(data)).items()
    ]
