"""Entry points for training jobs that read a folder of input tables.

Without an ``output`` folder, models and quality reports are kept only until the application exits.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.configuration import DEFAULTS, Configuration
from ledgersieve.learning import supervised
from ledgersieve.learning.verdicts import DEFAULT_HOLD_OUT_FROM
from ledgersieve.rules import Scope
from ledgersieve.sources.outputs import OutputFolder


def learned_rule_weights(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    hold_out_from: datetime = DEFAULT_HOLD_OUT_FROM,
    config: Configuration = DEFAULTS,
) -> DataFrame:
    """Learn catalogue weights from investigator verdicts to replace manually tuned weights."""
    screening = config.screening(spark, folder)
    outcomes = screening.books.master.inputs["case_outcomes"]
    return supervised.learn_weights(
        screening, outcomes, hold_out_from, OutputFolder(spark, output)
    )
