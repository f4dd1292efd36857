"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from ledgersieve.llm import queries, simhash
from ledgersieve.operators.staging import stage
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    table,
    with_extra_columns,
    create_documents_df,
)
from tests.plans import get_broadcast_columns


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(num_nodes: int, edges) -> list[int]:
    components = {node: {node} for node in range(num_nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in range(num_nodes)]


def brute_force_clusters(hashes: list[int], max_distance: int) -> list[int]:
    bits = np.array(hashes, np.uint64)
    edges = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return label_connected_components(len(hashes), edges.tolist())


def test_query_matches_brute_force_on_sample_corpus(spark, folder, corpus):
    rows = by_id(queries.near_duplicates(spark, folder))
    hashes = [fingerprint(document["text"]) for document in corpus]
    assert [row["fingerprint"] for row in rows] == [f"{value:016x}" for value in hashes]
    assert [row["component_id"] for row in rows] == brute_force_clusters(hashes, 2)


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(0, 1500).split()
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 300, 3)]
    hashes = list(map(fingerprint, texts))
    labels = [
        row["component_id"]
        for row in by_id(simhash.find_near_duplicate_groups(table(spark, texts)))
    ]
    assert labels == brute_force_clusters(hashes, 2) != brute_force_clusters(hashes, 1)
    assert any(
        (value ^ hashes[label]).bit_count() > 2 for value, label in zip(hashes, labels)
    )


def test_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "two shingles that tie", "ÉCOLE", "école"]
    rows = by_id(simhash.find_near_duplicate_groups(table(spark, texts)))
    hashes = list(map(fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == hashes
    assert [row["component_id"] for row in rows] == brute_force_clusters(hashes, 2)


@pytest.mark.parametrize(
    "distance, crowd", [(0, 4), (1, 4), (2, 1), (2, 4), (2, 1000), (3, 4), (4, 8)]
)
def test_components_are_independent_of_hot_bucket_threshold(spark, distance, crowd):
    rng = random.Random(distance)
    hashes = {0, 2**64 - 1, 2**63}
    for centre in [*hashes, *(rng.getrandbits(64) for _ in range(5))]:
        bit_positions = rng.choice([range(64), range(32), range(24, 40)])
        for _ in range(60):
            hashes.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 5)))
            )
    hashes = sorted(hashes)
    signed = np.array(hashes, np.uint64).view(np.int64).tolist()
    hashes_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = [
        map(signed.index, row)
        for row in simhash.links(hashes_df, distance, crowd).collect()
    ]
    assert label_connected_components(len(hashes), edges) == brute_force_clusters(
        hashes, distance
    )


def test_edge_count_is_linear_in_hot_bucket_size(spark):
    hot_bucket_df = spark.range(4096).toDF("fingerprint")
    variants_per_fingerprint = 1 + 64
    assert simhash.links(hot_bucket_df).count() <= variants_per_fingerprint * 4096


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    documents = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, other_text),
        (None, text),
    ]
    df = with_extra_columns(
        create_documents_df(spark, documents), "fingerprint", "component_id", "leader"
    )
    groups = by_id(simhash.find_near_duplicate_groups(df))
    assert [row["component_id"] for row in groups] == [3, 3, 3, 9, 3]
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [(row["doc_id"], row["leader"]) for row in by_id(deduped_df)] == [
        (3, "leader"),
        (9, "leader"),
        (None, "leader"),
    ]
    assert simhash.drop_near_duplicates(df.limit(0)).collect() == []


@pytest.fixture
def broadcast(monkeypatch) -> set[str]:
    """Return a set that records the columns broadcast while finding near-duplicate edges."""
    columns = set()

    def stage_spy(df):
        columns.update(*get_broadcast_columns(df))
        return stage(df)

    monkeypatch.setattr(simhash, "stage", stage_spy)
    return columns


def test_dedup_does_not_broadcast_fingerprint_variants(spark, broadcast):
    deduped_df = simhash.drop_near_duplicates(
        table(spark, [generate_text(n % 5, 50) for n in range(10)])
    )
    assert [row["doc_id"] for row in by_id(deduped_df)] == [0, 1, 2, 3, 4]
    assert "wildcard" not in broadcast


def test_grouping_broadcasts_only_hot_index_keys(spark, broadcast):
    groups_df = simhash.find_near_duplicate_groups(
        table(spark, [generate_text(n % 5, 50) for n in range(10)])
    )
    assert [row["component_id"] for row in by_id(groups_df)] == [0, 1, 2, 3, 4] * 2
    assert broadcast <= {
        "segment",
        "value",
        "crowded",
        "_lookup_segment",
        "_lookup_value",
    }
