"""Multi-hop traversal of the link graph. Each function operates on the link snapshot of a single run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    substring_index,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.operators.graph import (
    connected_components,
    find_roots,
    shortest_hops,
    subtree_totals,
)
from linkloom.operators.links import (
    TARGET_KEY,
    as_targets,
    explode_link_cells,
    build_link_edges,
)
from linkloom.operators.skew import lookup_join


def _make_node_id(
    table_id_col: str = "table_id", record_id_col: str = RECORD_ID
) -> Column:
    return concat(table_id_col, lit("/"), record_id_col)


def _extract_record_id(node_col: str) -> Column:
    return split(node_col, "/", 2)[1]


def _split_node_id() -> list[Column]:
    return [
        substring_index("node", "/", 1).alias("table_id"),
        _extract_record_id("node").alias(RECORD_ID),
    ]


def _drop_dangling_edges(edges: DataFrame, snapshot: DataFrame) -> DataFrame:
    return lookup_join(
        edges, as_targets(snapshot), TARGET_KEY, spread_by=[RECORD_ID], how="semi"
    )


def _build_graph_edges(snapshot: DataFrame) -> DataFrame:
    """Build edges from links whose target exists. Self-links are preferred because they form the long chains."""
    is_cross_table = col("table_id") != col("linked_table_id")
    return _drop_dangling_edges(build_link_edges(snapshot), snapshot).select(
        _make_node_id().alias("source"),
        _make_node_id("linked_table_id", "target_id").alias("target"),
        struct(
            is_cross_table.alias("leaves_table"), "link_position", "field_name"
        ).alias("preference"),
    )


def find_self_link_roots(snapshot: DataFrame) -> DataFrame:
    """Return ``root_id``, ``depth`` and ``is_cyclic`` per self-link field and record, using the first id as parent."""
    # Each field forms a separate forest. Hex-encode its name to keep slashes out of the node id prefix.
    cells = (
        explode_link_cells(snapshot)
        .where(col("table_id") == col("linked_table_id"))
        .withColumns(
            {
                "forest": concat_ws(":", "table_id", F.hex("field_name")),
                "target_id": get("ids", 0),
            }
        )
        .withColumn("node", _make_node_id("forest"))
    )
    parents = _drop_dangling_edges(cells.where(isnotnull("target_id")), snapshot)
    roots = find_roots(
        parents.select("node", _make_node_id("forest", "target_id").alias("parent"))
    )
    is_root = isnull("has_parent")
    return cells.join(roots.withColumn("has_parent", lit(True)), "node", "left").select(
        "table_id",
        "field_name",
        RECORD_ID,
        when(is_root, col(RECORD_ID))
        .otherwise(_extract_record_id("root"))
        .alias("root_id"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
        (~is_root & isnull("root")).alias("is_cyclic"),
    )


def roll_up_hierarchy(
    members: DataFrame, facts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Roll up facts over a parent-child dimension, summing each member and its descendants.

    ``members`` has ``record_id`` and ``parent_id``; ``facts`` has ``member_id`` and the ``measures``.
    The result adds ``n_members`` and ``n_facts``. Each member is counted once, even in a cycle.
    """
    member_totals = facts.groupBy(col("member_id").alias("node")).agg(
        count("*").alias("n_facts"), *(F.sum(name).alias(name) for name in measures)
    )
    nodes = (
        members.select(col(RECORD_ID).alias("node"), col("parent_id").alias("parent"))
        .join(member_totals, "node", "left")
        .fillna(0, ["n_facts", *measures])
        .withColumn("n_members", lit(1).cast("bigint"))
    )
    return subtree_totals(nodes, ["n_members", "n_facts", *measures]).withColumnRenamed(
        "node", RECORD_ID
    )


def find_connected_components(snapshot: DataFrame) -> DataFrame:
    """Return each record's connected component, identified by its minimum ``table_id/record_id``."""
    components = connected_components(
        snapshot.select(_make_node_id().alias("node")), _build_graph_edges(snapshot)
    )
    return components.select(
        *_split_node_id(),
        col("component").alias("component_id"),
        col("size").alias("component_size")
    )


def compute_link_closure(snapshot: DataFrame, is_selected: Column) -> DataFrame:
    """Return the selected records and all records reachable from them, with the minimum ``hops`` to each."""
    reachable = shortest_hops(
        snapshot.where(is_selected).select(_make_node_id().alias("node")),
        _build_graph_edges(snapshot),
    )
    return reachable.select(*_split_node_id(), col("hops").cast("int"))
