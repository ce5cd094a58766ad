"""Iterative graph algorithms on DataFrames.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration. Only a scalar convergence metric is
returned to the driver per iteration. High-degree vertices are handled by `skew_join`.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.operators.skew import skew_join
from issuetrail.sources.scratch import materialize, materialize_and_measure

PASSES_BETWEEN_DIJKSTRA = 3


def follow_pointers(
    paths: DataFrame, column_updates: Mapping[str, Column], progress: Column
) -> DataFrame:
    """Traverse `next_id` from every `id` by pointer jumping, doubling the distance each iteration.

    Each path is joined to the path starting at its `next_id`, exposed as the struct `above` (null
    if there is none), and `column_updates` is then applied. Iteration stops once the aggregate
    `progress` is unchanged, so the traversal also terminates on cycles.
    """
    previous_progress = -1
    while True:
        next_paths = paths.select(
            F.col("id").alias("next_id"), F.struct("*").alias("above")
        )
        updated = (
            skew_join(paths, next_paths, "next_id")
            .withColumns(dict(column_updates))
            .drop("above")
        )
        paths, current_progress = materialize_and_measure(updated, progress)
        if current_progress == previous_progress:
            return paths
        previous_progress = current_progress


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` in undirected edges (`src`, `dst`) with its connected `component`.

    The label is the id of one of the component's vertices.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every
    vertex into the neighbour with the lowest hash, shrinking the graph by a constant factor.
    Long chains therefore take O(log n) iterations, each on less data than the previous one.
    """
    symmetric_edges = F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    remaining = edges.select(symmetric_edges)
    contractions = []
    while True:
        simple_edges = remaining.filter(F.col("src") != F.col("dst")).distinct()
        remaining, n_edges = materialize_and_measure(simple_edges, F.count("*"))
        if not n_edges:
            break
        neighbours = remaining.select(
            "src", F.explode(F.array("src", "dst")).alias("near")
        )
        min_hash_vertex = F.min_by("near", F.xxhash64(F.lit(len(contractions)), "near"))
        leaders = materialize(
            neighbours.groupBy("src").agg(min_hash_vertex.alias("leader"))
        )
        contractions.append(leaders.toDF("id", "component"))
        remaining = _relabel(remaining, leaders)

    labels = contractions.pop() if contractions else remaining.toDF("id", "component")
    for contraction in reversed(contractions):
        joined = skew_join(contraction, labels.toDF("component", "later"), "component")
        labels = joined.select(
            "id", F.coalesce("later", "component").alias("component")
        )
    return labels


def nearest_sources(edges: DataFrame) -> DataFrame:
    """Find the nearest source of each destination `id` in distinct directed edges (`src`, `dst`).

    A source is a vertex with no incoming edges. Returns `in_degree`, the `distance` in hops and
    the lowest `source_id` at that distance; the last two are null if no source reaches the vertex.

    A vertex with a single predecessor inherits its nearest source, so chains of such vertices are
    compressed first. Edges are then relaxed only between sources and junctions (in-degree > 1).
    """
    edges = materialize(edges)
    targets = materialize(
        edges.groupBy(F.col("dst").alias("id")).agg(
            F.count("*").alias("in_degree"), F.min("src").alias("predecessor")
        )
    )
    anchored = _anchor_chains(targets)
    compressed_edges = skew_join(
        edges.join(
            targets.filter("in_degree > 1").selectExpr("id AS dst"), "dst", "left_semi"
        ),
        anchored.selectExpr("id AS src", "anchor_id", "steps"),
        "src",
        spread_by="dst",
        keys_like=edges,
    ).select(
        F.coalesce("anchor_id", "src").alias("src"),
        "dst",
        (F.zeroifnull("steps") + 1).alias("length"),
    )
    sources = edges.selectExpr("src AS id").distinct().join(targets, "id", "left_anti")
    nearest = _compute_shortest_paths(
        materialize(compressed_edges), sources
    ).withColumnRenamed("id", "anchor_id")
    return skew_join(anchored, nearest, "anchor_id").select(
        "id",
        "in_degree",
        (F.col("distance") + F.col("steps")).alias("distance"),
        "source_id",
    )


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over edges (`src`, `dst`, `weight`), starting from uniform scores.

    Returns each vertex's `id`, `out_weight`, `in_weight` and `score`. The scores of sinks (vertices
    with no outgoing edges) are redistributed uniformly, so the scores always sum to 1.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (id, given, taken)"
    )
    weight_sums = [
        F.sum("given").alias("out_weight"),
        F.sum("taken").alias("in_weight"),
    ]
    is_sink = F.col("out_weight") == 0
    vertices, (n_vertices, n_sinks) = materialize_and_measure(
        endpoints.groupBy("id").agg(*weight_sums),
        F.array(F.count("*"), F.count_if(is_sink)),
    )
    uniform_score = 1 / max(n_vertices, 1)
    out_weights = vertices.selectExpr("id AS src", "out_weight")
    transitions = materialize(
        skew_join(edges, out_weights, "src", "inner", spread_by="dst").selectExpr(
            "src", "dst AS id", "weight / out_weight AS share"
        )
    )

    scores = vertices.withColumn("score", F.lit(uniform_score))
    sink_mass = n_sinks * uniform_score
    for _ in range(n_iterations if n_vertices else 0):
        scored_edges = skew_join(
            transitions, scores.selectExpr("id AS src", "score"), "src", "inner"
        )
        contributions = scored_edges.selectExpr("id", "share * score AS received")
        base_score = (1 - damping + damping * sink_mass) * uniform_score
        updated = (
            contributions.unionByName(vertices, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("out_weight").alias("out_weight"),
                F.max("in_weight").alias("in_weight"),
                (base_score + damping * F.zeroifnull(F.sum("received"))).alias("score"),
            )
        )
        scores, sink_mass = materialize_and_measure(
            updated, F.sum(F.when(is_sink, F.col("score")).otherwise(0.0))
        )
    return scores


def _relabel(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        id_mapping = leaders.toDF(endpoint, f"new_{endpoint}")
        joined = skew_join(
            joined, id_mapping, endpoint, spread_by=other_endpoint, keys_like=edges
        )
    return joined.selectExpr("new_src AS src", "new_dst AS dst")


def _anchor_chains(targets: DataFrame) -> DataFrame:
    """Find each target's nearest upstream source or junction (`anchor_id`) and hop count (`steps`).

    A junction is its own anchor. On a cycle without junctions, the anchor is an arbitrary vertex
    of that cycle and is unreachable from any source.
    """
    paths = targets.selectExpr(
        "id",
        "in_degree",
        "IF(in_degree = 1, predecessor, NULL) AS next_id",
        "IF(in_degree = 1, predecessor, id) AS anchor_id",
        "IF(in_degree = 1, 1, 0) AS steps",
    )
    column_updates = {
        "next_id": F.col("above.next_id"),
        "anchor_id": F.coalesce("above.anchor_id", "anchor_id"),
        "steps": F.col("steps") + F.zeroifnull("above.steps"),
    }
    return follow_pointers(paths, column_updates, progress=F.count("next_id"))


def _compute_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute multi-source shortest paths over edges weighted by `length`.

    A regular iteration advances the frontier by one edge and writes only the vertices it reaches.
    To converge faster on deep graphs, a local Dijkstra step runs periodically. It starts from all
    known paths, and is the only step that compacts the accumulated frontiers into one table.
    """
    known_paths = frontier = materialize(
        sources.selectExpr("id", "0 AS distance", "id AS source_id")
    )
    for iteration in count(1):
        if iteration % (PASSES_BETWEEN_DIJKSTRA + 1):
            src_paths = frontier.withColumnRenamed("id", "src")
            candidates = skew_join(
                edges, src_paths, "src", "inner", spread_by="dst"
            ).selectExpr("dst AS id", "distance + length AS distance", "source_id")
        else:
            known_paths = materialize(_select_shortest_paths(known_paths))
            candidates = _run_local_dijkstra(edges, known_paths)
        frontier, n_improved = _materialize_improved_paths(
            materialize(_select_shortest_paths(candidates)), known_paths
        )
        if not n_improved:
            return _select_shortest_paths(known_paths)
        known_paths = known_paths.union(frontier)


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    """Select the minimum path per `id`, comparing the remaining columns in order."""
    shortest = F.min(F.struct(*paths.drop("id").columns)).alias("best")
    return paths.groupBy("id").agg(shortest).select("id", "best.*")


def _materialize_improved_paths(
    candidates: DataFrame, known_paths: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count the candidates that improve on every known path to their vertex."""
    # False sorts first, so a candidate that ties with a known path does not count as new.
    existing = known_paths.join(candidates.select("id"), "id", "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    shortest = _select_shortest_paths(
        existing.union(candidates.withColumn("is_new", F.lit(True)))
    )
    return materialize_and_measure(
        shortest.filter("is_new").drop("is_new"), F.count("*")
    )


def _run_local_dijkstra(edges: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Generate candidate paths by running Dijkstra's algorithm on each Arrow batch of edges.

    Linked issues tend to have nearby ids, so sorting by id keeps long chain segments in one batch.
    Any other batching would still produce valid candidates, just fewer of them.
    """

    def run_dijkstra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            adjacency = defaultdict(list)
            queue = []
            visited = {}
            for src, dst, length, distance, source_id in zip(
                *batch.to_pydict().values()
            ):
                adjacency[src].append((dst, length))
                if distance is not None:
                    heappush(queue, (distance, source_id, src))
            while queue:
                distance, source_id, vertex = heappop(queue)
                if vertex not in visited:
                    visited[vertex] = {
                        "dst": vertex,
                        "distance": distance,
                        "source_id": source_id,
                    }
                    for dst, length in adjacency[vertex]:
                        heappush(queue, (distance + length, source_id, dst))
            yield pa.RecordBatch.from_pylist(
                [*visited.values()], batch.select(output_columns).schema
            )

    output_columns = ["dst", "distance", "source_id"]
    joined = skew_join(
        edges, known_paths.withColumnRenamed("id", "src"), "src", spread_by="dst"
    )
    sorted_edges = joined.select(
        "src", "dst", "length", "distance", "source_id"
    ).orderBy("dst", "src")
    return sorted_edges.mapInArrow(
        run_dijkstra, sorted_edges.select(output_columns).schema
    ).withColumnRenamed("dst", "id")
