"""Exact top-k search with coarse-to-fine pruning based on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum over
segments of length * ((difference of means)^2 + (difference of standard deviations)^2). The
statistics preserve a vector's norm, so the same sum also gives an upper bound on the inner product.
A candidate is pruned as soon as a bound shows that it cannot beat the query's current k-th best,
and only the remaining candidates are scored.
"""

from __future__ import annotations

from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgersieve.llm import vectors
from ledgersieve.llm.tiles import TileSearch, group_by_shard
from ledgersieve.operators.staging import stage

_QUERY_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 1024
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_FLOAT_TOLERANCE = 1e-10
# Approximate cost of gathering one pair, relative to one entry of a full matrix product.
_GATHER_COST = 16
# The inner product of two vectors fits in int64 if the product of their squared norms is below this.
_MAX_SAFE_NORM_PRODUCT = 0.99 * 2.0**126


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    shard_values: int = 1 << 20,
    block_values: int = 1 << 20,
    scale: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates for each query, or all of them if there are fewer.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to
    the smaller id, and a query never matches its own id. Inner products of integer vectors are
    exact integers.

    Ranking is exact for vectors of any magnitude. The job fails only if an integer score in the
    result overflows 64 bits.

    Rows are ignored if their id, vector or any component is null or non-finite. Shorter vectors
    are zero-padded, and rows are deduplicated by id. If either input is empty, so is the result.

    Args:
        queries: DataFrame with ``vec_id`` and ``embedding``. No other column is read.
        candidates: DataFrame to search, with the same columns as ``queries``.
        k: Number of results per query.
        metric: ``inner_product`` (highest first) or ``euclidean`` (lowest first).
        shard_values: Approximate number of candidate vector components per task.
        block_values: Approximate number of query vector components per broadcast.
        scale: If set, each component x is first quantized to the integer ``floor(scale * x)``.
    """
    if metric not in ("inner_product", "euclidean") or k < 1:
        raise ValueError(
            "The metric must be inner_product or euclidean, and k at least 1"
        )
    euclidean = metric == "euclidean"
    use_integers = not (euclidean or scale) and all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "long" if use_integers else "double"
    query_df, candidate_df = (
        vectors.select_valid_vectors(df, element_type) for df in (queries, candidates)
    )
    members = F.collect_list(F.struct("id", "vector")).alias("members")
    shards_df = (
        group_by_shard(candidate_df, shard_values)
        .agg(members)
        .select("members.id", "members.vector")
    )
    score_type = "long" if scale and not euclidean else element_type
    order = F.asc("score") if euclidean else F.desc("score")
    search = TileSearch(
        partial(_search_tile, k, euclidean, scale=scale), score_type, order, k
    )
    return search.best(query_df, stage(shards_df), block_values)


def segment_statistics(points: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations, scaled by sqrt(segment length).

    Returns one matrix per resolution, coarsest first. In each matrix, the distance between two
    rows is a lower bound on the distance between the corresponding points.
    """
    n_dims = points.shape[1]
    resolutions, segment_length = [], 2
    while not resolutions or segment_length < n_dims:
        starts = np.arange(0, n_dims, segment_length)
        lengths = np.diff(starts, append=n_dims)
        means = np.add.reduceat(points, starts, axis=1, dtype=np.float64) / lengths
        sum_squares = np.add.reduceat(
            (points - means.repeat(lengths, axis=1)) ** 2, starts, axis=1
        )
        resolutions.insert(
            0, np.hstack([means * np.sqrt(lengths), np.sqrt(sum_squares)])
        )
        segment_length *= 4
    return resolutions


class _TileVectors:
    """A tile's query or candidate vectors, sorted by id, with their segment statistics."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, resolutions: list[np.ndarray]
    ):
        self.ids = ids
        self.points = points
        self.resolutions = resolutions
        self.squared_norms = vectors.inner_products(resolutions[0], resolutions[0])

    @classmethod
    def of(cls, table: pa.Table, points: np.ndarray) -> _TileVectors:
        ids, points = vectors.deduplicate_by_id(table["id"].to_numpy(), points)
        return cls(ids, points, segment_statistics(points))

    def __getitem__(self, key: slice) -> _TileVectors:
        return _TileVectors(
            self.ids[key], self.points[key], [stats[key] for stats in self.resolutions]
        )


def _search_tile(
    k: int, euclidean: bool, block: pa.Table, shard: pa.Table, scale: int | None = None
):
    query_matrix, candidate_matrix = vectors.to_padded_matrices(
        block["vector"], shard["vector"]
    )
    integer_scores = not euclidean and bool(scale or candidate_matrix.dtype == np.int64)
    if scale:
        query_matrix = np.floor(query_matrix * scale)
        candidate_matrix = np.floor(candidate_matrix * scale)
    queries = _TileVectors.of(block, query_matrix)
    candidates = _TileVectors.of(shard, candidate_matrix)
    batch_results = (
        _scan(
            queries[start : start + _QUERY_BATCH_SIZE],
            candidates,
            k,
            euclidean,
            integer_scores,
        )
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE)
    )
    query_ids, ids, costs = map(np.concatenate, zip(*batch_results))
    scores = costs if euclidean else -costs
    if scores.dtype == object:
        if len(overflow_ids := query_ids[scores >= 2**63]):
            raise OverflowError(
                f"A score of query {overflow_ids[0]} does not fit 64 bits"
            )
        scores[scores < -(2**63)] = None
    return query_ids, ids, scores


def _scan(
    queries: _TileVectors,
    candidates: _TileVectors,
    k: int,
    euclidean: bool,
    integer_scores: bool,
):
    """Return the query ids, candidate ids and costs of each query's top ``k`` matches.

    The cost is the distance or the negated inner product, so lower is better.
    """
    best = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, np.int64 if integer_scores else float),
    ]
    cutoffs = np.full(len(queries.ids), np.inf)
    offset = 0
    while offset < len(candidates.ids):
        # Start with small batches, because nothing can be pruned until cutoffs are known.
        batch = candidates[
            offset : offset + min(max(offset, k + 1), _MAX_CANDIDATE_BATCH_SIZE)
        ]
        offset += len(batch.ids)
        rows, columns = _prune_candidate_pairs(queries, batch, cutoffs, euclidean)
        if integer_scores:
            costs = -_integer_products(queries, batch, rows, columns)
        else:
            metric_fn, sign = (
                (vectors.distances, 1) if euclidean else (vectors.inner_products, -1)
            )
            costs = sign * vectors.compute_pair_metric(
                metric_fn, queries.points, batch.points, rows, columns
            )
        within_cutoff = costs.astype(float) <= cutoffs[rows]
        new_matches = (
            rows[within_cutoff],
            batch.ids[columns[within_cutoff]],
            costs[within_cutoff],
        )
        rows, ids, costs = map(np.concatenate, zip(best, new_matches))
        sort_key = (
            np.unique(costs, return_inverse=True)[1] if costs.dtype == object else costs
        )
        order = np.lexsort((ids, sort_key, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        best = [values[order[ranks < k]] for values in (rows, ids, costs)]
        kth_indices = order[ranks == k - 1]
        cutoffs[rows[kth_indices]] = costs[kth_indices]
    return queries.ids[best[0]], best[1], best[2]


def _integer_products(
    queries: _TileVectors,
    candidates: _TileVectors,
    rows: np.ndarray,
    columns: np.ndarray,
):
    """Compute exact inner products in int64, falling back to Python ints where it may overflow."""
    with np.errstate(invalid="ignore"):
        query_ints = queries.points.astype(np.int64)
        candidate_ints = candidates.points.astype(np.int64)
    products = vectors.compute_pair_metric(
        vectors.inner_products, query_ints, candidate_ints, rows, columns
    )
    norm_products = queries.squared_norms[rows] * candidates.squared_norms[columns]
    if len(unsafe_pairs := np.flatnonzero(~(norm_products < _MAX_SAFE_NORM_PRODUCT))):
        products = products.astype(object)
        for pair in unsafe_pairs:
            operands = queries.points[rows[pair]], candidates.points[columns[pair]]
            products[pair] = sum(map(mul, *(map(int, vector) for vector in operands)))
    return products


def _prune_candidate_pairs(
    queries: _TileVectors,
    candidates: _TileVectors,
    cutoffs: np.ndarray,
    euclidean: bool,
):
    """Return the row and column indices of the pairs that are not pruned at any resolution.

    The lower bound on the squared distance is the sum of the squared norms minus twice the inner
    product of the statistics. The cutoff is therefore converted once, up front, into the minimum
    inner product that a pair must reach.
    """
    norm_sums = queries.squared_norms[:, None] + candidates.squared_norms
    min_products = (
        (norm_sums - cutoffs[:, None] ** 2) / 2 if euclidean else -cutoffs[:, None]
    )
    min_products = (min_products - _FLOAT_TOLERANCE * norm_sums).ravel()
    remaining = np.flatnonzero(queries.ids[:, None] != candidates.ids)
    for query_stats, candidate_stats in zip(
        queries.resolutions, candidates.resolutions
    ):
        if len(remaining) * _GATHER_COST > norm_sums.size:
            upper_bounds = (query_stats @ candidate_stats.T).ravel()[remaining]
        else:
            pairs = np.divmod(remaining, len(candidate_stats))
            upper_bounds = vectors.compute_pair_metric(
                vectors.inner_products, query_stats, candidate_stats, *pairs
            )
        remaining = remaining[~(upper_bounds < min_products[remaining])]
    return np.divmod(remaining, len(candidates.ids))
