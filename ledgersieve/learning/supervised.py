"""Supervised training of catalogue weights and a triage model on investigator verdicts."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from ledgersieve.functions.literals import double, literal, named
from ledgersieve.learning.verdicts import fit_logistic, evaluate_holdout_auc, labelled
from ledgersieve.operators.relational import extend
from ledgersieve.operators.staging import stage
from ledgersieve.reports.profiles import account_profiles
from ledgersieve.reports.scoring import Weights
from ledgersieve.reports.screening import Screening
from ledgersieve.sources.outputs import OutputFolder

_PROFILE_MEASURES = (
    "in_count",
    "in_value",
    "out_count",
    "out_value",
    "receiver_count",
    "night_count",
    "median_out",
    "active_days",
    "reversed_count",
)

# Many flags are rare, so regularize their coefficients to avoid overfitting.
_RIDGE_PENALTY = 0.05


def learn_weights(
    screening: Screening,
    outcomes: DataFrame,
    hold_out_from: datetime,
    output: OutputFolder,
) -> DataFrame:
    """Return each flag's training counts and learned weight, with weights summing to 100.

    The weights are logistic regression coefficients, constrained to be non-negative because a flag
    should never lower a score. Writes them to ``catalogue``, and writes the holdout AUC of both
    the learned and the current weights to ``quality``.
    """
    flags = screening.flags
    accounts = stage(labelled(screening.accounts, outcomes, hold_out_from))
    with_flags = extend(accounts, **{flag: flags.value(flag) for flag in flags.names})
    lower_bounds = Matrices.dense(1, len(flags.names), [0.0] * len(flags.names))
    model = fit_logistic(
        with_flags,
        flags.names,
        regParam=_RIDGE_PENALTY,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    coefs = [
        max(coef, 0.0) for coef in model.stages[-1].coefficients.toArray().tolist()
    ]
    if not any(coefs):
        coefs = [1.0] * len(coefs)
    learned = Weights(
        {f: 100 * c / math.fsum(coefs) for f, c in zip(flags.names, coefs)}
    )

    structs = ", ".join(
        f"named_struct('flag_name', {literal(flag)}, 'train_flagged', count_if({flag} = 1),"
        f" 'train_positive', count_if({flag} = 1 AND label), 'learned_weight', {double(weight)})"
        for flag, weight in learned.by_flag.items()
    )
    flag_stats = with_flags.where("split = 'train'").selectExpr(
        f"array({structs}) AS records"
    )
    report = stage(flag_stats.selectExpr("inline(records)"))
    catalogue = report.join(screening.catalogue, "flag_name", "left").selectExpr(
        "flag_name", "learned_weight AS weight", "description"
    )
    scores = {
        "learned": learned.score(flags),
        "current": screening.weights.score(flags),
    }
    output.write_all(
        {"catalogue": catalogue, "quality": evaluate_holdout_auc(accounts, scores)}
    )
    return report


def train_triage(
    screening: Screening,
    outcomes: DataFrame,
    hold_out_from: datetime,
    output: OutputFolder,
) -> DataFrame:
    """Train a model and return each account's fraud ``probability``, to rank the review queue.

    Writes the ``model``, the saved model's ``scores``, and a ``quality`` report comparing its
    holdout AUC with that of the rule score. The screening must have retained ``PROFILE_READS``.
    """
    accounts = stage(
        labelled(build_triage_features(screening), outcomes, hold_out_from)
    )
    features = [*screening.flags.names, *_PROFILE_MEASURES]
    model = fit_logistic(accounts, features, regParam=_RIDGE_PENALTY)
    model.write().overwrite().save(output / "model")

    scores = output.write(
        "scores", with_probability(accounts, output / "model").drop(*features)
    )
    quality = evaluate_holdout_auc(
        scores, {"model": "probability", "rules": "risk_score"}
    )
    output.write("quality", quality)
    return scores.drop("risk_score")


def build_triage_features(screening: Screening) -> DataFrame:
    """Return each account's rule score, flags and log-transformed profile measures."""
    flags = screening.flags
    accounts = screening.scored(screening.accounts)
    return accounts.join(account_profiles(screening.scope), "account_id").selectExpr(
        "account_id",
        "risk_score",
        *named(**{flag: flags.value(flag) for flag in flags.names}),
        *named(
            **{
                measure: f"log1p(coalesce({measure}, 0))"
                for measure in _PROFILE_MEASURES
            }
        ),
    )


def with_probability(features: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved triage model to features from the current or a later screening."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("probability")
    )
