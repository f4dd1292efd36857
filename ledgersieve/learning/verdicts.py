"""Derive labels from investigator verdicts, fit models to them and evaluate scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgersieve.functions.literals import literal, named
from ledgersieve.operators.ordered import OrderedGroups
from ledgersieve.operators.relational import summarize, union

# Accounts whose latest case closed at or after this time form the holdout set.
DEFAULT_HOLD_OUT_FROM = datetime(2026, 1, 24)


def labelled(
    accounts: DataFrame, outcomes: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Add ``label`` (true if any decided case confirmed fraud) and the train/holdout ``split``."""
    verdicts = summarize(
        outcomes.where("confirmed IS NOT NULL AND closed_at IS NOT NULL"),
        ["account_id"],
        split=f"if(max(closed_at) >= {literal(hold_out_from)}, 'held_out', 'train')",
        label="bool_or(confirmed)",
    )
    return accounts.join(verdicts, "account_id", "left").fillna("unlabelled", ["split"])


def fit_logistic(
    accounts: DataFrame, features: Sequence[str], **params: object
) -> PipelineModel:
    """Fit a ridge logistic regression on the training split, using numeric feature columns."""
    train_df = accounts.where("split = 'train'").selectExpr(
        *features, *named(target="double(label)", weight="1D")
    )
    # A weak prior of one all-zero example per class keeps the fit defined when a class is missing.
    prior_df = accounts.sparkSession.range(2, numPartitions=1).selectExpr(
        *named(**dict.fromkeys(features, "0D"), target="double(id)", weight="0.01D")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(labelCol="target", weightCol="weight", tol=1e-4, **params)
    return PipelineModel(
        [assembler, lr.fit(assembler.transform(union([train_df, prior_df])))]
    )


def evaluate_holdout_auc(accounts: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Compute the exact holdout ROC AUC of each named score expression; ties count as 0.5."""
    stacked = ", ".join(
        f"{literal(name)}, coalesce({score}, 0D)" for name, score in scores.items()
    )
    counts = summarize(
        accounts.where("split = 'held_out'").selectExpr(
            "label", f"stack({len(scores)}, {stacked}) AS (scored_by, score)"
        ),
        ["scored_by", "score"],
        confirmed="count_if(label)",
        cleared="count_if(NOT label)",
    )
    ranked = OrderedGroups.of(counts, ["scored_by"]).running(
        ["score"], up_to=("sum", "cleared")
    )
    concordant_pairs = "sum(confirmed * (up_to - cleared / 2))"
    return summarize(
        ranked.rows,
        ["scored_by"],
        positives="sum(confirmed)",
        negatives="sum(cleared)",
        roc_area=f"try_divide({concordant_pairs}, sum(confirmed) * sum(cleared))",
    )
