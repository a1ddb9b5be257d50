"""Verify connected components and shortest distances against a Python breadth-first search."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from tests.helpers import frame
from viewmill.operators import graph
from viewmill.operators.graph import connected_components, find_nearest_sources


def chain(members):
    pairs = zip(members, members[1:])
    return {(member, f"between {pair}") for pair in pairs for member in pair}


def generate_random_edges(seed, n_members, n_edges):
    rng = random.Random(seed)
    return {
        (rng.randrange(n_members), f"g{rng.randrange(n_members)}")
        for _ in range(n_edges)
    }


def search(edges, sources):
    """Map each reachable member to (hops, nearest source), breaking ties by lowest source ID."""
    groups_by_member = defaultdict(set)
    members_by_group = defaultdict(set)
    for member, group in edges:
        groups_by_member[member].add(group)
        members_by_group[group].add(member)
    visited, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        visited.update(frontier)
        candidates = [
            (hops + 1, source, neighbour)
            for member, (hops, source) in frontier.items()
            for group in groups_by_member[member]
            for neighbour in members_by_group[group] - visited.keys()
        ]
        frontier = {
            neighbour: (hops, source)
            for hops, source, neighbour in sorted(candidates, reverse=True)
        }
    return visited


def create_edges_df(spark, edges):
    return frame(spark, "member int, group string", sorted(edges))


GRAPH_CASES = {
    "no links": set(),
    "nothing shared": {(1, "a"), (1, "b"), (2, "c")},
    "a chain in id order": chain(range(300)),
    "one huge group and one busy member": (
        {(member, "hub") for member in range(80)} | {(79, f"g{n}") for n in range(80)}
    ),
    "many small tangles": generate_random_edges(1, 300, 330),
}


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_connected_components(spark, low_hot_key_threshold, shape):
    edges, expected = GRAPH_CASES[shape], {}
    for member in sorted({member for member, _ in edges}):
        if member not in expected and len(component := search(edges, [member])) > 1:
            expected.update(dict.fromkeys(component, member))
    assert (
        dict(connected_components(create_edges_df(spark, edges)).collect()) == expected
    )


def assert_nearest_sources(spark, edges, sources, **options):
    sources_df = frame(spark, "member int", [(source,) for source in sources])
    result = find_nearest_sources(
        create_edges_df(spark, edges), sources_df, **options
    ).collect()
    assert len(result) == len({row.member for row in result})
    assert {row.member: (row.hops, row.source) for row in result} == search(
        edges, sources
    )


@pytest.mark.parametrize(
    ("links", "sources"),
    [
        (chain(range(9)), [0, 8, 8, 100]),
        (chain(range(5)), []),
        (generate_random_edges(2, 120, 200), range(0, 120, 17)),
    ],
    ids=["a tie in the middle", "no source", "tangles"],
)
def test_nearest_sources(spark, links, sources):
    assert_nearest_sources(spark, links, sources)


def test_shortcuts_limit_iterations_and_preserve_distances_on_long_paths(
    spark, monkeypatch
):
    main_path = list(range(1000, 2200))
    side_branches = set().union(
        *[chain([member, -member]) for member in main_path[::3]]
    )
    cycle = chain([*range(3000, 3100), 3000])
    edges = (
        chain(main_path) | side_branches | cycle | generate_random_edges(3, 120, 200)
    )

    extend_spy = Mock(wraps=graph._extended)
    monkeypatch.setattr(graph, "_extended", extend_spy)
    assert_nearest_sources(spark, edges, [0, 17, 1000, 3000, 3050], patience=1)
    assert extend_spy.call_count < 30
