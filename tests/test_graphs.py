"""Compare graph algorithms with plain Python on graphs that risk slow convergence or infinite loops."""

from itertools import pairwise
from random import Random

import pytest

from issuetrail.operators import graphs, hierarchy
from issuetrail.operators.hierarchy import Scope
from issuetrail.sources.scratch import materialize
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry for each pass an algorithm materializes."""
    calls = []
    original = graphs.materialize_and_measure

    def record_call(*args):
        calls.append(None)
        return original(*args)

    for module in (graphs, hierarchy):
        monkeypatch.setattr(module, "materialize_and_measure", record_call)
    return calls


def make_graph_edges(seed):
    """Build an edge list with a long chain, a hub, a cycle with a tail, and random edges."""
    rng = Random(seed)
    chain = pairwise(rng.sample(range(1_000, 2_000), 1_000))
    hub = [(500, leaf) for leaf in range(501, 900)]
    cycle = pairwise([900, 901, 902, 903, 900, 904])
    random_edges = [tuple(rng.sample(range(120), 2)) for _ in range(150)]
    return sorted({*chain, *hub, *cycle, *random_edges})


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def make_projects_df(spark, parents):
    rows = [(key, parent, f"p{key}", str(key)) for key, parent in parents.items()]
    schema = "id bigint, parent_id bigint, identifier string, name string"
    return materialize(spark.createDataFrame(rows, schema))


def test_connected_components_converge_in_few_passes(spark, passes):
    edges = make_graph_edges(seed=1)
    expected = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(expected.get(endpoint, ()) for endpoint in edge)
        )
        expected.update(dict.fromkeys(merged, merged))
    actual = {}
    for vertex, component in graphs.connected_components(
        make_edges_df(spark, edges)
    ).collect():
        actual.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert len(passes) < 20


def test_nearest_sources_matches_breadth_first_search(spark, passes):
    edges = make_graph_edges(seed=2)
    targets = [dst for _, dst in edges]
    frontier = {src: (0, src) for src, _ in edges if src not in targets}
    visited = {}
    while frontier:
        visited |= frontier
        candidates = [(frontier[src], dst) for src, dst in edges if src in frontier]
        frontier = {
            dst: (distance + 1, source)
            for (distance, source), dst in sorted(candidates, reverse=True)
            if dst not in visited
        }
    expected = [
        (v, targets.count(v), *visited.get(v, (None, None)))
        for v in sorted(set(targets))
    ]
    assert (
        collect_sorted_rows(graphs.nearest_sources(make_edges_df(spark, edges)))
        == expected
    )
    assert len(passes) < 25


def test_nearest_sources_needs_far_fewer_passes_than_dag_depth(spark, passes):
    vertex_ids = Random(3).sample(range(10**6), 1_002)
    edges = [
        (vertex_ids[i], vertex_ids[i + step]) for i in range(1_000) for step in (1, 2)
    ]
    result_df = graphs.nearest_sources(make_edges_df(spark, edges)).select(
        "id", "distance"
    )
    assert dict(result_df.collect()) == {
        vertex_ids[i]: (i + 1) // 2 for i in range(1, 1_002)
    }
    assert len(passes) < 100


def test_each_pass_materializes_only_the_frontier(spark, monkeypatch):
    original = graphs.materialize_and_measure
    frontier_sizes = []

    def record_frontier_size(df, measure):
        materialized_df, metric = original(df, measure)
        if "distance" in materialized_df.columns:
            frontier_sizes.append(materialized_df.count())
        return materialized_df, metric

    monkeypatch.setattr(graphs, "materialize_and_measure", record_frontier_size)
    fan_out_edges = [(source, leaf) for source in (1, 2) for leaf in range(100, 400)]
    result_df = graphs.nearest_sources(
        make_edges_df(spark, [*fan_out_edges, (100, 500), (101, 500)])
    )
    assert result_df.filter("id = 500").first() == (500, 2, 2, 1)
    assert frontier_sizes == [300, 1, 0]


def test_page_rank_redistributes_sink_scores(spark):
    edges_df = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1)], ["src", "dst", "weight"]
    )
    ranks_df = graphs.page_rank(edges_df, n_iterations=1, damping=0.5)
    base_score = 0.5 / 3 + 0.5 * (2 / 3) / 3
    assert collect_sorted_rows(ranks_df) == [
        ("a", 4, 0, pytest.approx(base_score)),
        ("b", 0, 3, pytest.approx(base_score + 0.5 * 0.75 / 3)),
        ("c", 0, 1, pytest.approx(base_score + 0.5 * 0.25 / 3)),
    ]


def test_hierarchy_supports_hundreds_of_levels(spark, passes):
    projects_df = make_projects_df(
        spark, {level: level - 1 or None for level in range(1, 201)}
    )
    expected = [
        (ancestor, node, node - ancestor)
        for ancestor in range(1, 201)
        for node in range(ancestor, 201)
    ]
    assert collect_sorted_rows(hierarchy.build_project_closure(projects_df)) == expected
    deepest = hierarchy.build_root_paths(projects_df, "/").filter("id = 200").first()
    assert deepest == (200, "rooted", 1, 199, "/".join(map(str, range(1, 201))))
    assert len(passes) < 20


def test_scopes_exclude_whole_subtrees_and_handle_cycles(spark):
    projects_df = make_projects_df(
        spark, {1: None, 2: 1, 3: 2, 4: 1, 5: 6, 6: 5, 7: 6, 8: 8}
    )
    expected = {
        Scope(): [1, 2, 3, 4, 5, 6, 7, 8],
        Scope("p1", "p2"): [1, 4],
        Scope("", "p1,p8"): [5, 6, 7],
        Scope("p5"): [5, 6, 7],
        Scope("p3", "p1"): [],
        Scope("p8, p1,P2,"): [8],
    }
    scopes = {str(scope): scope for scope in expected}
    actual = collect_sorted_rows(hierarchy.resolve_project_scopes(projects_df, scopes))
    assert actual == sorted(
        (str(scope), project_id)
        for scope, ids in expected.items()
        for project_id in ids
    )
