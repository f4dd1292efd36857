"""Tests for components, communities and transfer chains on graphs with known results."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from ledgersieve import session
from ledgersieve.network import queries, round_trips
from ledgersieve.network.round_trips import RoundTripFinder
from ledgersieve.operators import graphs
from ledgersieve.operators.graphs import detect_communities, connected_components
from tests.expected import SqlOracle, assert_tables_equal
from tests.rows import DAY, HOUR, MILLION, TICK, configured, entry, write_tables


def find_connected_components(memberships):
    groups = defaultdict(set)
    for member, group in memberships:
        groups[group].add(member)
    return sorted(groups.values(), key=min)


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    path = [(n, n + 1) for n in range(499)]
    star = [(1_000, n) for n in range(1_001, 3_000)]
    edges_df = spark.createDataFrame(
        [*path, *star, *star, (5_000, 5_000), (7, None)], "a int, b int"
    )
    with configured(spark, {session.MAX_GROUP_ROWS: edges_per_task}):
        memberships = connected_components(edges_df).collect()
    assert find_connected_components(memberships) == [
        set(range(500)),
        set(range(1_000, 3_000)),
    ]


def test_star_graph_forms_single_community(spark):
    edges_df = spark.range(1, 200).selectExpr("0L AS a", "id AS b", "1D AS weight")
    assert find_connected_components(detect_communities(edges_df).collect()) == [
        set(range(200))
    ]


def test_communities_merge_until_no_modularity_gain(spark, monkeypatch):
    """On a path with monotonic weights, each iteration finds few mutual best neighbours."""
    edges = [(n, n + 1, 100.0 - n) for n in range(30)]
    iterations, original_granted = [], graphs._granted
    monkeypatch.setattr(
        graphs,
        "_granted",
        lambda *args: iterations.append(1) or original_granted(*args),
    )
    edges_df = spark.createDataFrame(edges, "a int, b int, weight double")
    labels = dict(detect_communities(edges_df, resolution=0.8).collect())
    strength = Counter()
    for a, b, weight in edges:
        strength[labels[a]] += weight
        strength[labels[b]] += weight
    assert len(iterations) > 9 and len(strength) > 1
    for a, b, weight in edges:
        expected_weight = (
            0.8 * strength[labels[a]] * strength[labels[b]] / strength.total()
        )
        assert labels[a] == labels[b] or weight <= expected_weight


def test_transfer_communities_split_weakly_linked_clusters(spark, tmp_path):
    clusters = [[f"G{cluster_id}-{n}" for n in range(6)] for cluster_id in range(8)]
    transfers = [pair for cluster in clusters for pair in combinations(cluster, 2)]
    transfers += [
        (account, f"X{i}") for i, cluster in enumerate(clusters) for account in cluster
    ]
    transfers += [(left[0], right[1]) for left, right in zip(clusters, clusters[1:])]
    transfers += [("G0-0", "paid by one"), ("loner", "X0")]
    folder = write_tables(
        tmp_path,
        ledger=[entry(sender, -MILLION, to=receiver) for sender, receiver in transfers],
        signups=[
            ("loner",),
            *((account,) for cluster in clusters for account in cluster),
        ],
    )
    members = queries.transfer_communities(spark, folder).collect()
    assert find_connected_components(
        (row.member_id, row.case_id) for row in members
    ) == [{*cluster, f"X{i}"} for i, cluster in enumerate(clusters)]
    assert Counter(row.member_type for row in members) == {"account": 48, "receiver": 8}
    assert {(r.ring_id, r.case_size, r.case_value) for r in members} == {
        ("G0-0", 7, 21 * MILLION)
    }


def test_transfer_chains_match_oracle_on_random_graph_with_hub(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    accounts = [f"A{n}" for n in range(25)]
    amounts = [
        MILLION,
        950_000,
        900_000,
        "899999.99",
        810_000,
        729_000,
        656_100,
        590_490,
    ]
    ledger = [
        entry(
            rng.choice(accounts + ["A0"] * 12),
            f"-{rng.choice(amounts)}",
            rng.randrange(60) * 6 * HOUR + rng.choice([0, 0, 1]) * TICK,
            to=rng.choice(accounts + ["A0"] * 12),
        )
        for _ in range(900)
    ]
    loans = [entry("A1", 5, 7 * DAY), entry("A2", 5, 7 * DAY), entry(None, 5)]
    oracle = SqlOracle(
        write_tables(
            tmp_path,
            ledger=ledger + loans,
            loans=[(row["txn_id"], "Staff Loan") for row in loans],
            signups=[(account,) for account in accounts],
        )
    )
    assert set(oracle["round_trip_transfers"]["hops"].to_pylist()) == {2, 3, 4, 5, 6}
    assert_tables_equal(
        queries.round_trip_transfers(spark, oracle.folder),
        oracle["round_trip_transfers"],
    )
    assert_tables_equal(
        queries.loan_fund_tracing(spark, oracle.folder), oracle["loan_fund_tracing"]
    )

    monkeypatch.setattr("ledgersieve.network.round_trips._BUSY_PAIR", 1)
    assert_tables_equal(
        queries.round_trip_transfers(spark, oracle.folder),
        oracle["round_trip_transfers"],
    )


def test_round_trips_through_hub_avoid_join_explosion(spark):
    """50,000 accounts pay the hub and are repaid, so a self-join on it would yield 2.5 billion rows."""
    transfers_df = spark.range(100_000).selectExpr(
        "id AS entry_id",
        "if(id % 2 = 0, string(id div 2), 'hub') AS account_id",
        "TIMESTAMP_NTZ '2025-11-10' + id % 2 * INTERVAL 1 DAY AS ts",
        "CAST(500000 AS decimal(18,2)) AS amount",
        "if(id % 2 = 0, 'hub', string(id div 2)) AS receiver_account",
    )
    assert RoundTripFinder().find(transfers_df).groupBy("hops").count().collect() == [
        (2, 50_000)
    ]


def test_round_trips_in_high_volume_cycles_avoid_join_explosion(spark):
    """A two-account cycle and a separate three-account cycle each have one transfer per second."""

    def make_cycle(prefix, size):
        return spark.range(60_000).selectExpr(
            f"id * 10 + {size} AS entry_id",
            f"'{prefix}' || id % {size} AS account_id",
            "TIMESTAMP_NTZ '2025-11-10' + id * INTERVAL 1 SECOND AS ts",
            "CAST(500000 AS decimal(18,2)) AS amount",
            f"'{prefix}' || (id + 1) % {size} AS receiver_account",
        )

    trips_df = RoundTripFinder(max_hops=4).find(
        make_cycle("pair", 2).union(make_cycle("trio", 3))
    )
    counts_df = (
        trips_df.selectExpr("hops", "returned_at - ts AS took")
        .groupBy("hops", "took")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (2, timedelta(seconds=1), 59_999),
        (3, timedelta(seconds=2), 59_998),
    ]


@pytest.mark.parametrize(
    "sender, receiver, amount, hops",
    [
        ("id % 4", "(id + 1) % 4", "500000", 4),
        ("id % 5", "(id + 1) % 5", "500000 - id", 5),
        ("id % 6", "(id + 1) % 6", "500000", 6),
        (
            "if(id % 3 = 0, id, -id % 3)",
            "if(id % 3 = 2, id - 2, -(id + 1) % 3)",
            "500000",
            3,
        ),
    ],
    ids=["four", "five with falling amounts", "six", "between two hubs"],
)
def test_staged_rows_scale_linearly_with_transfers_in_cycle(
    spark, monkeypatch, sender, receiver, amount, hops
):
    staged_counts = Counter()
    original_stage_counted = round_trips.stage_counted

    def stage_counted_spy(df):
        staged_df, count = original_stage_counted(df)
        staged_counts[size] += count
        return staged_df, count

    monkeypatch.setattr(round_trips, "stage_counted", stage_counted_spy)
    for size in (600, 1_200):
        transfers_df = spark.range(size).selectExpr(
            "id AS entry_id",
            f"string({sender}) AS account_id",
            "TIMESTAMP_NTZ '2025-11-10' + id * INTERVAL 4 MINUTE AS ts",
            f"CAST({amount} AS decimal(18,2)) AS amount",
            f"string({receiver}) AS receiver_account",
        )
        trips_df = RoundTripFinder().find(transfers_df).where(f"entry_id % {hops} = 0")
        actual = trips_df.selectExpr("hops", "returned_at - ts AS took").collect()
        assert actual == [(hops, timedelta(minutes=4 * (hops - 1)))] * (size // hops)
    assert staged_counts[1_200] < 2.5 * staged_counts[600]
