"""Approximate nearest neighbour search with one HNSW graph per shard.

The index is a table with one row per shard, so it can be persisted and reused. Shards are bounded
in size and built independently. Every query searches every shard, and the results are merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm import vectors
from ledgersieve.llm.small_world import SEARCH_BATCH_SIZE, HnswGraph
from ledgersieve.llm.tiles import TileSearch, group_by_shard
from ledgersieve.operators.staging import stage

_SHARD_SCHEMA = (
    "shard int, ids array<array<long>>, vector array<array<double>>, degree array<int>,"
    " links array<array<int>>"
)


def build_index(
    embeddings: DataFrame, degree: int = 16, beam: int = 64, shard_values: int = 1 << 20
) -> DataFrame:
    """Build an HNSW index over ``vec_id`` and ``embedding``, and return the staged shards.

    Each ``shard`` row holds arrays with one element per node: its ``vector``, the ``ids`` of all
    rows in the shard with that vector, its ``degree``, and its ``links`` on all layers, flattened.

    Rows are skipped if their id, their vector or any component is null or non-finite, or if the
    vector is all zeros. Shorter vectors are zero-padded, and rows are deduplicated by id. An empty
    input produces an empty index. The index does not depend on row order.

    Args:
        embeddings: Rows to index. Only ``vec_id`` and ``embedding`` are read.
        degree: Links per node per layer (HNSW ``M``). The base layer allows twice as many.
        beam: Number of candidate neighbours considered when inserting a node (``efConstruction``).
        shard_values: Approximate number of vector components per shard.
    """
    if not 2 <= degree <= beam:
        raise ValueError("The degree must be at least 2, and the beam no smaller")
    shards = group_by_shard(_filter_nonzero_vectors(embeddings), shard_values)
    return stage(shards.applyInArrow(_make_shard_builder(degree, beam), _SHARD_SCHEMA))


def nearest(
    queries: DataFrame,
    index: DataFrame,
    k: int,
    beam: int = 256,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each query.

    The output columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact
    Euclidean distance. Ties are broken by the smaller id, and a query never matches its own id.

    Args:
        queries: Rows with ``vec_id`` and ``embedding``, preprocessed as in ``build_index``.
        index: The shards from ``build_index``, either newly built or loaded from storage.
        k: Number of neighbours to return per query.
        beam: Beam width of the search (``efSearch``). Larger values improve recall.
        block_values: Approximate number of query vector components to broadcast at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_fn = partial(_search_tile, k, max(beam, k + 1))
    search = TileSearch(search_fn, "double", F.asc("score"), k)
    return search.best(
        _filter_nonzero_vectors(queries), index.drop("shard"), block_values
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact results that the approximate search found; 1 if none exist."""
    hits = approximate.select("query_id", "vec_id", F.lit(True).alias("hit"))
    joined = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    num_expected, num_hits = joined.agg(F.count("*"), F.count("hit")).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return vectors.select_valid_vectors(embeddings).where(
        F.exists("vector", lambda x: x != 0)
    )


def _make_shard_builder(degree: int, beam: int):
    def build_shard(shard: pa.Table) -> pa.Table:
        ids, points = vectors.deduplicate_by_id(
            shard["id"].to_numpy(), *vectors.to_padded_matrices(shard["vector"])
        )
        # Duplicate vectors share a node. As separate nodes, they would fill each other's
        # neighbour lists and disconnect the graph.
        points, inverse = np.unique(points, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(points))
        nodes = np.argsort(order)[inverse.ravel()]
        graph = HnswGraph.build(points[order], degree, beam)
        num_nodes, dim = points.shape
        id_offsets = np.concatenate([[0], np.cumsum(np.bincount(nodes))])
        vector_offsets = np.arange(num_nodes + 1) * dim
        by_node = {
            "ids": pa.ListArray.from_arrays(
                id_offsets, ids[np.argsort(nodes, kind="stable")]
            ),
            "vector": pa.ListArray.from_arrays(vector_offsets, graph.points.ravel()),
            "degree": np.full(num_nodes, degree, np.int32),
            "links": pa.ListArray.from_arrays(graph.starts, graph.links),
        }
        row = {
            name: pa.ListArray.from_arrays([0, num_nodes], arr)
            for name, arr in by_node.items()
        }
        return pa.table({"shard": shard["shard"][:1], **row})

    return build_shard


def _search_tile(k: int, beam: int, block: pa.Table, shard: pa.Table):
    queries, points = vectors.to_padded_matrices(block["vector"], shard["vector"])
    query_ids, queries = vectors.deduplicate_by_id(block["id"].to_numpy(), queries)
    links = shard["links"].combine_chunks()
    degree = shard["degree"][0].as_py()
    offsets = links.offsets.to_numpy()
    graph = HnswGraph(points, offsets - offsets[0], links.flatten().to_numpy(), degree)
    # A node's ids are sorted and tie on distance, so only the first k can reach the top k.
    # Keep one extra in case the query's own id is among them.
    candidate_ids = pc.list_slice(shard["ids"].combine_chunks(), 0, k + 1)

    results = []
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        nodes, distances = graph.nearest(
            queries[start : start + SEARCH_BATCH_SIZE], beam
        )
        rows, columns = np.nonzero(nodes >= 0)
        id_lists = candidate_ids.take(nodes[rows, columns])
        hits, ids = (
            pc.list_parent_indices(id_lists).to_numpy(),
            id_lists.flatten().to_numpy(),
        )
        hit_query_ids, scores = (
            query_ids[start + rows[hits]],
            distances[rows, columns][hits],
        )
        order = np.lexsort((ids, scores, hit_query_ids))
        order = order[ids[order] != hit_query_ids[order]]
        ranks = np.arange(len(order)) - np.searchsorted(
            hit_query_ids[order], hit_query_ids[order]
        )
        results.append(
            [values[order[ranks < k]] for values in (hit_query_ids, ids, scores)]
        )
    return map(np.concatenate, zip(*results))
