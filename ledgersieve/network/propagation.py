"""Propagate risk scores from senders to receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.functions.literals import double
from ledgersieve.functions.money import total
from ledgersieve.operators.relational import join_lookup, summarize, union
from ledgersieve.operators.staging import stage

_STEPS_PER_STAGE = 5


def propagate_risk(
    scores: DataFrame,
    transfers: DataFrame,
    iterations: int = 10,
    own_weight: float = 0.5,
) -> DataFrame:
    """Return each account's ``own_score`` along with its ``exposure`` and ``sender_count``.

    Each iteration sets an account's exposure to a blend of its own score and the mean exposure of
    its senders, weighted by amount paid. An account with no senders keeps its own score.
    """
    flows = stage(
        summarize(transfers, ["account_id", "receiver_account"], paid=total())
    )
    incoming = summarize(
        flows, ["receiver_account"], received=total("paid"), sender_count="count(1)"
    )
    edge_weights = stage(
        join_lookup(flows, incoming, ["receiver_account"]).selectExpr(
            "account_id",
            "receiver_account",
            f"{double(1 - own_weight)} * double(paid) / double(received) AS share",
        )
    )
    sender_counts = incoming.selectExpr(
        "receiver_account AS account_id", "sender_count"
    )
    accounts = stage(
        scores.join(sender_counts, "account_id", "left").fillna(0, ["sender_count"])
    )

    own_risk = accounts.selectExpr(
        "account_id",
        f"own_score * if(sender_count > 0, {double(own_weight)}, 1) AS part",
    )
    exposures = accounts.selectExpr("account_id", "own_score AS exposure")
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_STAGE == 0:
            exposures = stage(exposures)
        propagated_risk = join_lookup(
            edge_weights, exposures, ["account_id"]
        ).selectExpr("receiver_account AS account_id", "share * exposure AS part")
        exposures = summarize(
            union([own_risk, propagated_risk]), ["account_id"], exposure="sum(part)"
        )
    return accounts.join(exposures, "account_id").select(
        "account_id", "own_score", "exposure", "sender_count"
    )
