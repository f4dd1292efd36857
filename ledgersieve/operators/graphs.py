"""Graph algorithms based on iterative contraction.

Each pass merges nodes and relabels the edges between the merged nodes, so the graph shrinks with
every pass. Neighbours are always aggregated, never collected into lists, so a hub costs no more per
edge than any other node. Every pass is staged, which limits recomputation after executor loss.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersieve import session
from ledgersieve.functions.literals import double
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.relational import extend, join_lookup, summarize
from ledgersieve.operators.staging import stage, stage_counted, stage_with_metrics

_BIDIRECTIONAL_EDGES_SQL = "stack(2, a, b, b, a) AS (node, other)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the ``leader`` of its connected component.

    Each pass maps a node to the lowest-hash node among itself and its neighbours, followed by one
    round of pointer jumping. The hash changes with every pass, so even a path graph takes only a
    logarithmic number of passes. Once the edge count is within the ``MAX_GROUP_ROWS`` limit, a
    single task finishes the contraction.
    """
    max_local_edges = session.limit(edges.sparkSession, session.MAX_GROUP_ROWS)
    edges, edge_count = stage_counted(
        _normalize_edges(edges.select("a", "b")).distinct()
    )
    passes = []
    while edge_count > max_local_edges:
        neighbour_key, node_key = (
            f"named_struct('hash', xxhash64({column}, {len(passes)}), 'id', {column})"
            for column in ("other", "node")
        )
        adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL)
        mapping = summarize(
            adjacency, ["node"], leader=f"least(min({neighbour_key}), {node_key}).id"
        )
        passes.append(stage(_compose_mappings(mapping, mapping)))
        edges, edge_count = stage_counted(
            _normalize_edges(relabel_edges(edges, passes[-1])).distinct()
        )
    return _compose_passes([*passes, stage(_union_find_components(edges))])


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b, weight)`` with the ``leader`` of its community.

    Uses greedy agglomerative modularity optimization. Every group selects the neighbour with the
    highest merge gain. When two groups select each other, the one with the higher strength (weighted
    degree) absorbs the groups that selected it, in descending order of gain, while the gain stays
    positive. Passes repeat until no merge improves modularity. A higher ``resolution`` gives smaller
    communities.
    """
    edges, totals = stage_with_metrics(
        _sum_edge_weights(edges), weight="sum(weight)", edges="count(1)"
    )
    # Under the null model, the expected weight between two groups is this times both strengths.
    null_model_factor = double(resolution / (2 * (totals["weight"] or 1)))
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL, "weight")
    passes = [
        summarize(adjacency, ["node"], leader="node", size="1L", strength="sum(weight)")
    ]
    while True:
        groups = summarize(
            passes[-1], ["leader"], size="sum(size)", strength="sum(strength)"
        )
        candidates = stage(_find_merge_candidates(edges, groups, null_model_factor))
        mapping, metrics = stage_with_metrics(
            _granted(candidates, null_model_factor, totals["edges"]),
            moved="count_if(leader != node)",
        )
        if not metrics["moved"]:
            return _compose_passes(passes)
        passes.append(mapping)
        edges = stage(_sum_edge_weights(relabel_edges(edges, mapping)))


def relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, leaders.selectExpr(f"node AS {endpoint}", "leader"), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Map each node of a small graph to its component's smallest node, using union-find."""

    def run_union_find(batches):
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values()):
                low, high = sorted(map(find_root, endpoints))
                parents[high] = low
        if parents:
            columns = list(parents), [find_root(node) for node in parents]
            yield pa.record_batch(list(columns), schema=batch.schema)

    return (
        edges.coalesce(1)
        .mapInArrow(run_union_find, edges.schema)
        .toDF("node", "leader")
    )


def _find_merge_candidates(
    edges: DataFrame, groups: DataFrame, chance: str
) -> DataFrame:
    """Return each group that has an edge, with its best positive-gain merge, if any, as ``wish``."""
    neighbours = join_lookup(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL, "weight"),
        groups.toDF("other", "other_size", "other_strength"),
        ["other"],
    )
    gains = extend(
        join_lookup(neighbours, groups.toDF("node", "size", "strength"), ["node"]),
        # Normalizing the gain by node count favours small, dense groups over growing large ones.
        gain=f"(weight - strength * other_strength * {chance}) / (size + other_size)",
        tie_break="xxhash64(least(node, other), greatest(node, other))",
    )
    candidate = "struct(gain, tie_break, other, other_strength, weight)"
    return summarize(
        gains,
        ["node", "size", "strength"],
        wish=f"max(if(gain > 0, {candidate}, NULL))",
    )


def _granted(wishes: DataFrame, chance: str, at_most: int) -> DataFrame:
    """Resolve merge candidates, setting each group's ``leader`` to its merge target or itself."""
    proposals = wishes.where("wish IS NOT NULL").select(
        "node", "size", "strength", "wish.*"
    )
    reversed_proposals = proposals.selectExpr("node AS other", "other AS node")
    targets = proposals.join(reversed_proposals, ["node", "other"], "semi").where(
        "strength > other_strength OR strength = other_strength AND node < other"
    )
    sources = join_lookup(
        proposals, targets.selectExpr("node AS other"), ["other"], "semi"
    )
    by_target = OrderedGroups.of(sources, ["other"], at_most)
    with_running_strength = by_target.running(
        ["-gain", "node"], taken=("sum", "strength")
    ).rows
    has_positive_gain = (
        f"weight > strength * (other_strength + (taken - strength)) * {chance}"
    )
    accepted = with_running_strength.where(has_positive_gain).select("node", "other")
    return wishes.join(accepted, "node", "left").selectExpr(
        "node", "coalesce(other, node) AS leader", "size", "strength"
    )


def _normalize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that ``a < b``."""
    return edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", *extra_columns
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return summarize(
        _normalize_edges(edges, "weight"), ["a", "b"], weight="sum(weight)"
    )


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose two node-to-leader mappings, applying ``mapping`` and then ``next_mapping``."""
    next_leaders = next_mapping.select("node", "leader").toDF("leader", "destination")
    joined = join_lookup(mapping, next_leaders, ["leader"])
    return joined.selectExpr("node", "coalesce(destination, leader) AS leader")


def _compose_passes(passes: list[DataFrame]) -> DataFrame:
    """Compose all passes into one mapping, working backwards from the last and smallest."""
    result = passes[-1].select("node", "leader")
    for mapping in reversed(passes[:-1]):
        result = _compose_mappings(mapping, result)
    return result
