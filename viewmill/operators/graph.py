"""Graph algorithms for members connected through shared groups.

Both operations take a bipartite graph of distinct links with the columns ``member`` and ``group``,
such as accounts and the devices they signed in on. They never expand a group into member pairs.
Every iteration is materialized to the shared scratch folder, so a lost executor costs at most one
iteration, and Spark knows the size of both sides of each join when it splits skewed partitions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from viewmill.operators.frames import union_by_name
from viewmill.operators.skew import salted_join
from viewmill.sources.scratch import ScratchSlot, materialize

_LINK_COLUMNS = ("member", "group")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``member`` with the smallest member of its ``component``."""
    star_edges = _filter_multi_member_groups(links).filter(
        col("member") != col("least_member")
    )
    roots = materialize(
        find_component_roots(materialize(star_edges.select("member", "least_member")))
    )
    labels = roots.groupBy("root").agg(F.min("node").alias("component"))
    return salted_join(roots, labels, ["root"]).select(
        col("node").alias("member"), "component"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a materialized two-column edge list to its component's ``root``.

    The graph is contracted iteratively. Every node merges into the node within two edges that comes
    first in a fresh pseudo-random order, which removes a constant fraction of the nodes for any
    graph shape. A star takes one iteration and a chain of n nodes about log n, each smaller than
    the last (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges, merges = edges.toDF("a", "b"), []
    with ScratchSlot() as edges_slot:
        for step in count():
            merges.append(_choose_merge_targets(edges, step))
            edges = edges_slot.replace(_contract_edges(edges, merges[-1]))
            if edges.isEmpty():
                break
    roots = merges.pop()
    while merges:
        roots = _compose_merges(merges.pop(), roots)
    return roots.toDF("node", "root")


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, patience: int = 48
) -> DataFrame:
    """Return the nearest ``source`` and ``hops`` for each ``member`` reachable from ``sources``.

    Members of a group are one hop apart, ties go to the smallest source, and distance is unbounded.
    A multi-source breadth-first search advances one link per iteration and writes only the newly
    visited nodes. If it has not finished after ``patience`` iterations, it is following long
    chains, so shortcuts are added that traverse n links in log n iterations.
    """
    shared_links = _filter_multi_member_groups(links)
    null_member, null_group = (
        lit(None).cast(links.schema[name].dataType).alias(name)
        for name in _LINK_COLUMNS
    )
    member_node = struct("member", null_group)
    group_node = struct(null_member, "group")
    arcs = materialize(
        shared_links.select(
            _explode_bidirectional_arcs(member_node, group_node, lit(1))
        )
    )

    initial_route = struct(lit(0).alias("length"), col("member").alias("source"))
    frontier = materialize(
        sources.select(member_node.alias("a"), initial_route.alias("route")).distinct()
    )
    prev_frontier = frontier.limit(0)
    visited = [frontier]
    with ScratchSlot() as groups_slot:
        for step in range(patience):
            # The graph is bipartite, so a neighbour is unvisited or in the previous frontier.
            next_frontier = (
                _extended(frontier, arcs)
                .groupBy("a")
                .agg(F.min("route").alias("route"))
            )
            next_frontier = next_frontier.join(prev_frontier, "a", "left_anti")
            prev_frontier, frontier = frontier, (
                materialize(next_frontier)
                if step % 2
                else groups_slot.replace(next_frontier)
            )
            if frontier.isEmpty():
                break
            if step % 2:
                visited.append(frontier)
        else:
            for endpoint in ("a", "b"):
                arcs = arcs.join(
                    prev_frontier.select(col("a").alias(endpoint)),
                    endpoint,
                    "left_anti",
                )
            visited.append(
                _find_shortest_routes(frontier, materialize(arcs)).filter(
                    _route_length() > patience
                )
            )

    members = union_by_name(visited).filter(_route_length() % 2 == 0)
    return members.select(
        "a.member", "route.source", (_route_length() / 2).cast("int").alias("hops")
    )


def _filter_multi_member_groups(links: DataFrame) -> DataFrame:
    """Keep the links of groups with multiple members, adding each group's ``least_member``."""
    member_bounds = links.groupBy("group").agg(
        F.min("member").alias("least_member"), F.max("member").alias("greatest_member")
    )
    shared_groups = member_bounds.filter(
        col("least_member") != col("greatest_member")
    ).drop("greatest_member")
    return salted_join(links, shared_groups, ["group"])


def _random_priority(node_col: str, step: int) -> Column:
    """Return a unique pseudo-random sort key for each node, seeded by ``step``."""
    return struct(
        xxhash64(lit(step), node_col).alias("rank"), col(node_col).alias("node")
    )


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` with an edge to a nearby merge target (``into``), possibly itself."""
    arcs = edges.select(_explode_bidirectional_arcs(col("a"), col("b"), lit(1)))
    min_priority = F.min(
        least(_random_priority("a", step), _random_priority("b", step))
    ).alias("first")
    with ScratchSlot() as priorities_slot:
        candidates = arcs.join(
            priorities_slot.replace(arcs.groupBy("b").agg(min_priority)), "b"
        )
        return materialize(
            candidates.groupBy("a").agg(F.min("first")["node"]).toDF("node", "into")
        )


def _compose_merges(merges: DataFrame, later_merges: DataFrame) -> DataFrame:
    """Compose two merge mappings, resolving each node's target through ``later_merges``."""
    next_targets = later_merges.select(
        col("node").alias("into"), col("into").alias("onward")
    )
    return merges.join(next_targets, "into", "left").select(
        "node", coalesce("onward", "into").alias("into")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, dropping self-loops and duplicates."""
    for endpoint in ("a", "b"):
        edges = edges.join(merges.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _explode_bidirectional_arcs(src: Column, dst: Column, length: Column) -> Column:
    """Explode an edge into one arc per direction, with the columns ``a``, ``b`` and ``length``."""
    arcs = [
        struct(a.alias("a"), b.alias("b"), length.alias("length"))
        for a, b in ((src, dst), (dst, src))
    ]
    return inline(array(*arcs))


def _route_length() -> Column:
    return col("route.length")


def _extended(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend each route along every outgoing arc of its node ``a``."""
    extended_route = col("route").withField("length", _route_length() + col("length"))
    return routes.join(arcs, "a").select("b", extended_route).toDF("a", "route")


def _find_shortest_routes(frontier: DataFrame, arcs: DataFrame) -> DataFrame:
    """Find the shortest route to every node reachable from ``frontier``.

    With shortcuts, the first route found may not be the shortest, so this iterates to convergence.
    """
    arcs = _add_shortcut_arcs(arcs)
    routes = frontier.withColumn("is_new", lit(True))
    with ScratchSlot() as routes_slot:
        while not routes.filter("is_new").isEmpty():
            known_routes = routes.withColumn("earlier", col("route"))
            candidates = union_by_name(
                [known_routes, _extended(routes.filter("is_new"), arcs)]
            ).groupBy("a")
            is_new = ~F.min("route").eqNullSafe(F.min("earlier"))
            routes = routes_slot.replace(
                candidates.agg(F.min("route").alias("route"), is_new.alias("is_new"))
            )
        return materialize(routes.drop("is_new"))


def _add_shortcut_arcs(arcs: DataFrame) -> DataFrame:
    """Add distance-preserving shortcut arcs over progressively longer chain segments.

    Each iteration removes the leaves and a fraction of the degree-2 nodes, replacing each of the
    latter with a shortcut between its neighbours (tree contraction; Miller and Reif, 1985). This
    adds at most one shortcut per node.
    """
    arc_dfs, degree = [arcs], col("neighbours")
    for step in count():
        low_degree_nodes = materialize(
            arcs.groupBy("a")
            .agg(
                F.count("*").alias("neighbours"),
                F.min(struct("b", "length")).alias("left"),
                F.max(struct("b", "length")).alias("right"),
                bool_and(
                    _random_priority("a", step) < _random_priority("b", step)
                ).alias("goes_first"),
            )
            .filter(degree <= 2)
        )
        if low_degree_nodes.isEmpty():
            break
        removed_nodes = low_degree_nodes.filter((degree == 1) | col("goes_first"))
        shortcut_length = col("left.length") + col("right.length")
        bypassed_nodes = removed_nodes.filter(degree == 2)
        arc_dfs.append(
            bypassed_nodes.select(
                _explode_bidirectional_arcs(
                    col("left.b"), col("right.b"), shortcut_length
                )
            )
        )
        for endpoint in ("a", "b"):
            arcs = arcs.join(
                removed_nodes.select(col("a").alias(endpoint)), endpoint, "left_anti"
            )
        remaining_arcs = union_by_name([arcs, arc_dfs[-1]]).groupBy("a", "b")
        arcs = materialize(remaining_arcs.agg(F.min("length").alias("length")))
    return materialize(union_by_name(arc_dfs))
