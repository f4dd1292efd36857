"""Shared vector search utilities: input validation and distance and similarity metrics."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_valid_vectors(rows: DataFrame, component_type: str = "double") -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and only finite components."""
    vectors = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{component_type}>").alias("vector"),
    )
    return vectors.where(F.col("id").isNotNull() & F.forall("vector", is_finite))


def is_finite(number: Column) -> Column:
    """Check that a value is finite. This also rejects NaN, which Spark orders above infinity."""
    return F.abs(number.cast("double")) < float("inf")


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(lengths.max(initial=1)) for lengths in column_lengths)
    matrices = []
    for column, lengths in zip(columns, column_lengths):
        components = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(lengths), width), components.dtype))
        matrices[-1][np.arange(width) < lengths[:, None]] = components
    return matrices


def deduplicate_by_id(
    ids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order, each with its lexicographically smallest vector."""
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(points.T[::-1])
        first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return unique_ids, points[first_indices]


def compute_pair_metric(
    metric: Callable,
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Apply ``metric`` to each pair ``left[rows[i]], right[columns[i]]``, in cache-sized chunks."""
    chunk_size = max(1, (1 << 15) // left.shape[1])
    result = np.empty(len(rows), left.dtype)
    for offset in range(0, len(rows), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        result[chunk] = metric(left.take(rows[chunk], 0), right.take(columns[chunk], 0))
    return result


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    deltas = left - right
    return np.sqrt(inner_products(deltas, deltas))
