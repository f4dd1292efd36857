"""Helpers for inspecting shuffles and broadcasts in physical plans and counting rows read."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the output column names of each shuffle exchange."""
    return _get_operator_columns("Exchange", df)


def get_broadcast_columns(df: DataFrame) -> list[set[str]]:
    """Return the output column names of each broadcast exchange."""
    return _get_operator_columns("BroadcastExchange", df)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _get_operator_columns(operator: str, df: DataFrame) -> list[set[str]]:
    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk(node) -> list[set[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        output = (
            [{c.name() for c in to_list(node.output())}]
            if node.nodeName() == operator
            else []
        )
        return output + [
            columns for child in to_list(node.children()) for columns in walk(child)
        ]

    return walk(df._jdf.queryExecution().executedPlan())
