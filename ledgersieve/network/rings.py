"""Find rings (connected components of accounts) and split them into cases (communities)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import named
from ledgersieve.functions.money import total
from ledgersieve.network.payments import filter_internal_transfers
from ledgersieve.operators.graphs import (
    relabel_edges,
    detect_communities,
    connected_components,
)
from ledgersieve.operators.relational import (
    extend,
    join_lookup,
    filter_by_group_aggregates,
    summarize,
    union,
)
from ledgersieve.operators.staging import stage

_FLOW_KEY = ("account_id", "receiver_account")


def find_rings(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Assign every account to a ring of accounts connected by shared holders or transfers.

    A ring's id is its smallest account id, and its value is the total of its transfers.
    """
    flows = stage(summarize(transfers, _FLOW_KEY, value=total()))
    edges = union([flows.toDF("a", "b", "value"), _build_holder_edges(accounts)])
    components = connected_components(edges).toDF("account_id", "leader")
    members = stage(
        accounts.join(components, "account_id", "left")
        .join(
            summarize(flows, ["account_id"], sent=total("value")), "account_id", "left"
        )
        .selectExpr("account_id", "coalesce(leader, account_id) AS leader", "sent")
    )
    ring_stats = summarize(
        members,
        ["leader"],
        ring_id="min(account_id)",
        ring_size="count(1)",
        ring_value=total("sent"),
    )
    return join_lookup(members, ring_stats, ["leader"]).drop("leader", "sent")


def cases(
    accounts: DataFrame, payments: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Split rings of two or more accounts into densely connected cases.

    An external receiver becomes a member of each ring in which at least two accounts pay it.
    Returns one row per ring and member, with the case's id, its size and the total paid within it.
    Case size is not capped, but a higher ``resolution`` gives smaller cases.
    """
    flows = stage(summarize(payments, _FLOW_KEY, amount=total(), times="count(1)"))
    ring_accounts = find_rings(
        accounts, filter_internal_transfers(flows, accounts)
    ).where("ring_size > 1")
    ring_ids = ring_accounts.select("account_id", "ring_id")
    edges = stage(_build_weighted_edges(accounts, flows, ring_ids))
    communities = stage(detect_communities(edges, resolution))

    intra_case_edges = (
        relabel_edges(edges, communities)
        .where("a = b")
        .selectExpr("a AS leader", "amount")
    )
    case_stats = summarize(
        union([communities, intra_case_edges]),
        ["leader"],
        first_member="min(node).member_id",
        case_size="count(node)",
        case_value=total(),
    )
    members = extend(
        join_lookup(communities, case_stats, ["leader"]), account_id="node.ring_account"
    )
    return join_lookup(members, ring_ids, ["account_id"]).selectExpr(
        "ring_id",
        "node.member_type",
        "node.member_id",
        "concat(ring_id, '/', first_member) AS case_id",
        "case_size",
        "case_value",
    )


def _build_weighted_edges(
    accounts: DataFrame, flows: DataFrame, ring_ids: DataFrame
) -> DataFrame:
    """Build weighted edges between ring members, with the ``amount`` paid along each.

    Repeated payments increase the weight; a receiver or holder shared by many accounts reduces it.
    """

    def build_node(member_type: str, member_id: str, ring_account: str) -> str:
        fields = f"'member_type', '{member_type}', 'member_id', {member_id}, 'ring_account', {ring_account}"
        return f"named_struct({fields})"

    def build_account_node(column: str) -> str:
        return build_node("account", column, column)

    known_accounts = accounts.selectExpr("account_id AS receiver_account")
    external_flows = join_lookup(
        flows.where("receiver_account != ''"),
        known_accounts,
        ["receiver_account"],
        "anti",
    )
    shared_receiver_flows = filter_by_group_aggregates(
        join_lookup(external_flows, ring_ids, ["account_id"], "inner"),
        ["ring_id", "receiver_account"],
        "payers > 1",
        payers="count(1)",
    )
    payer_node = build_account_node("account_id")
    external_node = build_node("receiver", "receiver_account", "ring_id")
    transfer_exprs = named(
        a=payer_node, b=build_account_node("receiver_account"), weight="log2(1 + times)"
    )
    payment_exprs = named(
        a=payer_node, b=external_node, weight="log2(1 + times) / log2(payers)"
    )
    holder_exprs = named(
        a=build_account_node("a"), b=build_account_node("b"), weight="2 / log2(held)"
    )
    return union(
        [
            filter_internal_transfers(flows, accounts).selectExpr(
                *transfer_exprs, "amount"
            ),
            shared_receiver_flows.selectExpr(*payment_exprs, "amount"),
            _build_holder_edges(accounts).selectExpr(*holder_exprs),
        ]
    )


def _build_holder_edges(accounts: DataFrame) -> DataFrame:
    """Link each holder's smallest account id ``a`` to each of their other accounts.

    This star topology gives the same connectivity as linking all pairs.
    """
    holder_accounts = accounts.selectExpr("account_id AS b", "bvn")
    return filter_by_group_aggregates(
        holder_accounts, ["bvn"], "held > 1", a="min(b)", held="count(1)"
    ).where("a != b")
