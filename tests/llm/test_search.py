"""Tests for exact and approximate (graph-based) vector search against a brute-force reference."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ledgersieve.llm import definitions, exact_search, queries, vectors
from ledgersieve.llm.approximate_search import build_index, nearest, recall
from ledgersieve.llm.exact_search import segment_statistics, top_k
from ledgersieve.llm.tiles import TileSearch
from tests.expected import assert_tables_equal
from tests.llm.texts import with_extra_columns
from tests.plans import get_shuffle_columns

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, None),
    (2, [1.0, None]),
    (3, [NAN, 1.0]),
    (4, [-INFINITY, 1.0]),
    (None, [1.0, 0.0]),
    (5, [0.0, -0.0]),
    (6, []),
    (7, [2.0]),
    (9, [1.0, 0.0, 1.0]),
    (9, [1.0, 0.0, 1.0]),
    (8, [-0.01, 0.0]),
    (10, [1e30, 0.0]),
]


def embeddings(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    )


def create_edge_case_df(spark):
    df = spark.createDataFrame(EDGE_CASE_ROWS, "vec_id long, embedding array<double>")
    return with_extra_columns(df, "id", "vector", "shard", "block", "score", "rank")


def brute_force_knn(
    points: np.ndarray, step: int, k: int, euclidean: bool
) -> list[tuple]:
    results = []
    for query in range(0, len(points), step):
        scores = (
            vectors.distances(points, points[query])
            if euclidean
            else points @ points[query]
        )
        order = np.argsort(scores if euclidean else -scores, kind="stable")
        neighbours = order[order != query][:k]
        results += [
            (query, rank, idx, scores[idx]) for rank, idx in enumerate(neighbours, 1)
        ]
    return results


def listed(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_exact_query_matches_reference_sql(spark, folder):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'")
    expected = pa.table(conn.sql(definitions.HIGHEST_INNER_PRODUCTS))
    assert_tables_equal(queries.highest_inner_products(spark, folder), expected)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("width, span", [(1, 3), (2, 2), (37, 4), (5, 10**9)])
def test_tiled_search_matches_brute_force_with_ties_and_duplicates(
    spark, metric, width, span
):
    points = np.random.default_rng(width).integers(-span, span, (1500, width))
    points[::3] = points[0]
    df = embeddings(spark, points)
    result_df = top_k(
        df.where("vec_id % 5 = 0"), df, 7, metric, 20_000, block_values=6000
    )
    euclidean = metric == "euclidean"
    assert listed(result_df) == brute_force_knn(
        points * 1.0 if euclidean else points, 5, 7, euclidean
    )


def test_more_queries_add_scans_without_reshuffling_candidates(spark, monkeypatch):
    points = np.random.default_rng(0).integers(-9, 9, (200, 32))
    df = embeddings(spark, points)
    block_sizes = []
    original_search = TileSearch._found

    def search_spy(search, block, shards):
        block_sizes.append(len(block.value))
        results = original_search(search, block, shards)
        assert get_shuffle_columns(search._merged(results)) == [
            {"query_id", "vec_id", "score"}
        ]
        return results

    monkeypatch.setattr(TileSearch, "_found", search_spy)
    result_df = top_k(df, df, 3, shard_values=3200, block_values=1280)
    assert listed(result_df) == brute_force_knn(points, 1, 3, euclidean=False)
    assert len(block_sizes) == 5 and sum(block_sizes) == 200 and max(block_sizes) < 60


def test_large_magnitude_vector_is_a_valid_candidate(spark):
    df = embeddings(spark, np.array([[1, 0], [5e7, 0], [0.5, 0]]))
    result_df = top_k(df.where("vec_id = 0"), df, 20, scale=64)
    assert listed(result_df) == [(0, 1, 1, 204_800_000_000), (0, 2, 2, 2048)]


def test_products_exceeding_int64_are_exact_and_raise_only_if_returned(spark):
    points = np.array([[1e30, 1e30, 1], [1e30, -1e30, 3], [0, 0, 2], [-1e30, 0, 9]])
    df = embeddings(spark, points)
    query_df = df.where("vec_id = 0")
    assert listed(top_k(query_df, df, 2, scale=1)) == [(0, 1, 1, 3), (0, 2, 2, 2)]
    with pytest.raises(Exception, match="query 0 does not fit 64 bits"):
        top_k(query_df, df, 3, scale=1)


def test_lower_bounds_tighten_from_coarse_to_fine_and_never_exceed_distance():
    points = np.random.default_rng(0).normal(size=(200, 75))
    bounds = [
        vectors.distances(level, level[0])
        for level in [*segment_statistics(points), points]
    ]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) >= -1e-12).all()


def test_prunes_most_candidates_for_smooth_vectors(monkeypatch):
    points = np.random.default_rng(0).normal(size=(4000, 64)).cumsum(axis=1)
    table = pa.table({"id": range(4000), "vector": list(points)})
    counts, distances = [], vectors.distances
    monkeypatch.setattr(
        vectors, "distances", lambda a, b: counts.append(len(a)) or distances(a, b)
    )
    exact_search._search_tile(5, True, table[:100], table)
    assert 0 < sum(counts) < 0.03 * 100 * 4000


def test_exact_search_handles_edge_case_rows(spark):
    df = create_edge_case_df(spark)
    with pytest.raises(Exception, match="query 0 does not fit 64 bits"):
        top_k(df.where("vec_id < 5"), df, 20, scale=64)
    result_df = top_k(
        df.where("vec_id < 5"), df.where("NOT vec_id <=> 10"), 20, scale=64
    )
    assert listed(result_df) == [
        (0, 1, 7, 8192),
        (0, 2, 9, 4096),
        (0, 3, 5, 0),
        (0, 4, 6, 0),
        (0, 5, 8, -64),
    ]
    assert (
        top_k(df, df.limit(0), 3).collect() == top_k(df.limit(0), df, 3).collect() == []
    )


def test_approximate_query_has_high_recall(spark, folder):
    df = spark.read.parquet(f"{folder}/embeddings.parquet")
    exact_df = top_k(df.where("vec_id % 100 = 0"), df, 10, "euclidean")
    approx_df = queries.nearest_neighbours(spark, folder)
    assert approx_df.dtypes == exact_df.dtypes
    assert recall(approx_df, exact_df) >= 0.98


def test_persisted_sharded_index_handles_duplicates_and_dense_cluster(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9000, 48))
    points[::3] = points[0]
    points[1::9] = points[1] + rng.normal(scale=1e-3, size=(1000, 48))
    df = embeddings(spark, points)
    build_index(df, shard_values=150_000).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.selectExpr(
        "count(DISTINCT shard)", "sum(size(flatten(ids)))"
    ).first() == (3, 9000)

    approx = listed(
        nearest(df.where("vec_id % 20 = 0"), index, 10, block_values=15_000)
    )
    exact = brute_force_knn(points, 20, 10, euclidean=True)
    assert len(approx) == len(exact)
    assert len(
        {row[::2] for row in approx} & {row[::2] for row in exact}
    ) >= 0.98 * len(exact)
    assert [row for row in approx if row[0] % 3 == 0] == [
        row for row in exact if row[0] % 3 == 0
    ]
    for query, _, vec_id, score in approx:
        assert score == pytest.approx(
            np.linalg.norm(points[query] - points[vec_id]), rel=1e-14
        )


def test_approximate_search_handles_edge_case_rows(spark):
    df = create_edge_case_df(spark)
    index = build_index(df)
    result_df = nearest(df.where("vec_id < 7"), index, 10)
    assert listed(result_df) == [
        (0, 1, 7, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 8, 1.01),
        (0, 4, 10, 1e30),
    ]
    assert nearest(df.limit(0), index, 3).collect() == []
    assert nearest(df, build_index(df.limit(0)), 3).collect() == []
    single_row_df = df.where("vec_id = 7")
    assert nearest(single_row_df, build_index(single_row_df), 3).collect() == []
