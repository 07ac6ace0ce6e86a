"""Graph algorithms that converge in far fewer iterations than the length of a long chain.

Node ids are strings. Each iteration is checkpointed to shared storage, which truncates the lineage
and survives executor loss. A checkpoint is released as soon as the next one is complete.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import ScratchDir
from linkloom.runtime.splits import find_compaction_start, get_shuffle_partitions

PLAIN_BFS_ITERATIONS = 12


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``(node, parent)`` row, using pointer jumping.

    A node without a row is a root. Both results are null if the path enters a cycle. Each iteration
    doubles the length of the open paths; if none reaches a root, the remaining ones never will.
    """
    scratch = ScratchDir(parents.sparkSession)
    is_open = col("is_open")
    initial_paths = parents.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    paths, counts = scratch.store_and_measure(
        initial_paths.withColumn("is_open", lit(True)), n_open=F.count("*")
    )
    while counts["n_open"]:
        next_paths = paths.toDF("root", "next_root", "next_depth", "next_open")
        extended = lookup_join(
            paths.where(is_open), next_paths, ["root"], spread_by=["node"]
        ).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            coalesce("next_open", lit(False)).alias("is_open"),
        )
        prev_paths, prev_counts = paths, counts
        paths, counts = scratch.store_and_measure(
            extended.union(paths.where(~is_open)), n_open=count_if(is_open)
        )
        scratch.release(prev_paths)
        if counts == prev_counts:
            break
    return paths.select(
        "node", *(when(~is_open, col(name)).alias(name) for name in ("root", "depth"))
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` of each ``(node, parent)`` row over the node and its descendants.

    Ancestor-descendant pairs are never materialized. After k iterations, a node holds the sum of all
    nodes fewer than 2^k levels below it and propagates it to the ancestor 2^k levels above. Nodes that
    keep receiving sums are on a cycle; each gets the total of all nodes that reach that cycle.
    """
    scratch = ScratchDir(nodes.sparkSession)
    node_values = scratch.store(nodes.select("node", "parent", *measures))
    # ``lowest`` is the minimum node id visited so far, which becomes the cycle id.
    state = node_values.select(
        "node", col("parent").alias("ancestor"), col("node").alias("lowest"), *measures
    )
    n_receivers = None
    while True:
        prev_state = state
        state, counts = scratch.store_and_measure(
            _propagate_to_ancestors(state, measures),
            n_receivers=count_if("received"),
            n_unsettled=count_if(col("received") & col("lowered")),
        )
        scratch.release(prev_state)
        if counts["n_receivers"] in (0, n_receivers) and not counts["n_unsettled"]:
            break
        n_receivers = counts["n_receivers"]

    on_cycle = col("received")
    cycle_totals = (
        node_values.join(state.select("node", "cycle").dropna(), "node")
        .groupBy("cycle")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    cyclic = lookup_join(
        state.where(on_cycle).select("node", "cycle"),
        cycle_totals,
        ["cycle"],
        spread_by=["node"],
    )
    return (
        state.where(~on_cycle)
        .select("node", *measures)
        .union(cyclic.select("node", *measures))
    )


def _propagate_to_ancestors(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    incoming_totals = (
        state.where(isnotnull("ancestor"))
        .groupBy(col("ancestor").alias("node"))
        .agg(
            lit(True).alias("received"),
            *(F.sum(name).alias(f"more_{name}") for name in measures),
        )
    )
    ancestors = state.select("node", "ancestor", "lowest").toDF(
        "ancestor", "next_ancestor", "cycle"
    )
    joined = lookup_join(
        state.select("node", "ancestor", "lowest", *measures),
        ancestors,
        ["ancestor"],
        spread_by=["node"],
    )
    return joined.join(incoming_totals, "node", "left").select(
        "node",
        col("next_ancestor").alias("ancestor"),
        least("lowest", "cycle").alias("lowest"),
        "cycle",
        isnotnull("received").alias("received"),
        (col("cycle") < col("lowest")).alias("lowered"),
        *(
            coalesce(col(name) + col(f"more_{name}"), name).alias(name)
            for name in measures
        ),
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component`` and the component's ``size``.

    Edges ``(source, target)`` are undirected and must connect nodes in ``nodes``. As in Boruvka's
    algorithm, each iteration points every node at a neighbour and contracts the resulting trees, so
    the graph shrinks by a large factor regardless of its topology.
    """
    scratch = scratch or ScratchDir(nodes.sparkSession)
    contractions = []
    edges, counts = scratch.store_and_measure(
        _to_undirected_edges(edges), n_edges=F.count("*")
    )
    while counts["n_edges"]:
        leaders = _choose_leaders(scratch, edges, seed=len(contractions))
        contractions.append(leaders)
        prev_edges = contracted = edges
        for end, other_end in (("source", "target"), ("target", "source")):
            contracted = _relabel_with_leaders(
                contracted, end, leaders, spread_by=other_end, key_source=prev_edges
            )
        edges, counts = scratch.store_and_measure(
            _to_undirected_edges(contracted), n_edges=F.count("*")
        )
        scratch.release(prev_edges)

    members = nodes.select("node", col("node").alias("leader"))
    if contractions:
        # Compose the leader mappings from smallest to largest, so that each is joined only once.
        mapping = contractions[-1]
        for leaders in reversed(contractions[:-1]):
            mapping = _relabel_with_leaders(leaders, "leader", mapping)
        members = scratch.store(
            nodes.join(mapping, "node", "left").withColumn(
                "leader", coalesce("leader", "node")
            )
        )
        scratch.release(edges, *contractions)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["leader"], spread_by=["node"]).select(
        "node", "component", "size"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ordered.where(col("source") != col("target")).distinct()


def _choose_leaders(scratch: ScratchDir, edges: DataFrame, seed: int) -> DataFrame:
    """Choose leaders by pointing each node at its lowest-hash neighbour and following a few pointers.

    The resulting trees are shallow and rooted at two nodes that point at each other; the smaller is
    the leader. Deeper nodes get an intermediate ancestor as leader, which the next iteration resolves.
    """
    parents = scratch.store(
        edges.select(
            stack(lit(2), "source", "target", "target", "source").alias(
                "node", "neighbour"
            )
        )
        .groupBy("node")
        .agg(min_by("neighbour", xxhash64(lit(seed), "neighbour")).alias("leader"))
    )
    two_hop = scratch.store(_relabel_with_leaders(parents, "leader", parents))
    four_hop = _relabel_with_leaders(two_hop, "leader", two_hop).withColumn(
        "below", col("leader")
    )
    five_hop = _relabel_with_leaders(four_hop, "leader", parents)
    leaders = scratch.store(
        five_hop.select("node", least("leader", "below").alias("leader"))
    )
    scratch.release(parents, two_hop)
    return leaders


def _relabel_with_leaders(
    df: DataFrame,
    col_name: str,
    leaders: DataFrame,
    spread_by: str = "node",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Replace each node id in ``col_name`` with its leader, if it has one."""
    lookup = leaders.select("node", "leader").toDF(col_name, "_leader")
    joined = lookup_join(df, lookup, [col_name], [spread_by], key_source=key_source)
    return joined.withColumn(col_name, coalesce("_leader", col_name)).drop("_leader")


def shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, with its shortest distance in ``hops``.

    Runs a breadth-first search over ``(source, target, preference)`` edges. A search that exceeds
    ``PLAIN_BFS_ITERATIONS`` is following long chains, so each further iteration adds shortcuts of twice
    the length along each node's lowest-``preference`` edge. Shortcuts are real paths, so hops stay exact.

    Edges are partitioned by source once. Each iteration checkpoints only the nodes that are newly
    visited or reached in fewer hops, and the checkpoints are merged by size-tiered compaction.
    """
    scratch = ScratchDir(start_nodes.sparkSession)
    edges = scratch.store(edges.withColumn("length", lit(1).cast("bigint")))
    by_source = (
        edges.drop("preference")
        .repartition(get_shuffle_partitions(edges), "source")
        .sortWithinPartitions("source")
    )
    edge_dfs = [by_source.persist(StorageLevel.DISK_ONLY)]
    shortcuts = iter(())
    next_frontier = start_nodes.select(
        "node", lit(0).cast("bigint").alias("hops")
    ).distinct()
    checkpoints, sizes = [], []
    try:
        for iteration in count():
            frontier, counts = scratch.store_and_measure(
                next_frontier, n_nodes=F.count("*")
            )
            if (start := find_compaction_start(sizes)) is not None:
                merged = scratch.store(_merge_min_hops(checkpoints[start:]))
                scratch.release(*checkpoints[start:])
                checkpoints[start:], sizes[start:] = [merged], [sum(sizes[start:])]
            checkpoints.append(frontier)
            sizes.append(counts["n_nodes"])
            if not counts["n_nodes"]:
                return _merge_min_hops(checkpoints)

            visited = reduce(DataFrame.union, checkpoints).toDF("reached", "known")
            if iteration == PLAIN_BFS_ITERATIONS:
                shortcuts = _iter_shortcut_edges(
                    scratch,
                    edges.join(visited, col("target") == col("reached"), "anti"),
                )
            if (shortcut_edges := next(shortcuts, None)) is not None:
                edge_dfs[1:] = [reduce(DataFrame.union, edge_dfs[1:], shortcut_edges)]
            expanded = [
                df.join(frontier.toDF("source", "hops"), "source") for df in edge_dfs
            ]
            candidates = _merge_min_hops(
                [
                    df.selectExpr("target AS node", "hops + length AS hops")
                    for df in expanded
                ]
            )
            next_frontier = candidates.join(
                visited, expr("node = reached AND known <= hops"), "anti"
            )
    finally:
        by_source.unpersist()
        scratch.release(edges)


def _merge_min_hops(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs).groupBy("node").agg(F.min("hops").alias("hops"))


def _iter_shortcut_edges(scratch: ScratchDir, edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts spanning 2, 4, 8, ... preferred edges, until no remaining path could be acyclic."""
    preferred = edges.groupBy("source").agg(
        min_by("target", struct("preference", "target")).alias("target"),
        F.min("length").alias("length"),
    )
    paths, counts = scratch.store_and_measure(preferred, n_paths=F.count("*"))
    max_length, length = counts["n_paths"], 2
    while counts["n_paths"] and length <= max_length:
        next_paths = paths.select("source", "target").toDF("target", "beyond")
        extended = lookup_join(paths, next_paths, ["target"], ["source"], "inner")
        paths, counts = scratch.store_and_measure(
            extended.select(
                "source",
                col("beyond").alias("target"),
                (col("length") * 2).alias("length"),
            ),
            n_paths=F.count("*"),
        )
        length *= 2
        yield paths
