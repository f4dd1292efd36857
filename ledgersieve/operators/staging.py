"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Staged tables are written as Parquet, which survives executor loss, truncates the lineage, and
supports column pruning and predicate pushdown for each reader.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersieve.functions.literals import named
from ledgersieve.operators.concurrency import run_concurrently
from ledgersieve.sources import files

_OBSERVATION_WAIT_SECONDS = 30
# A Spark local property, so that concurrent jobs started in the same block inherit it.
_TEMP_FOLDER_KEY = "ledgersieve.shortLivedFolder"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{files.get_application_folder(spark, checkpoint_dir)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this block on exit, so long-running jobs do not leak storage."""
    temp_folder = new_scratch_path(spark)
    previous_folder = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
    spark.sparkContext.setLocalProperty(_TEMP_FOLDER_KEY, temp_folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_TEMP_FOLDER_KEY, previous_folder)
        files.remove_scratch(spark, temp_folder)


def stage(
    rows: DataFrame, into: AppendableStage | None = None, lasting: bool = False
) -> DataFrame:
    """Materialize the rows as Parquet and return a DataFrame that reads them back.

    Args:
        rows: The DataFrame to materialize.
        into: A staged table to append the rows to.
        lasting: Whether to keep the data after an enclosing ``short_lived_stages`` block exits.
    """
    spark = rows.sparkSession
    path = (
        _new_staging_path(spark, lasting)
        if into is None
        else into.new_part(rows.schema)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame,
    into: AppendableStage | None = None,
    /,
    lasting: bool = False,
    **metric_exprs: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the rows and compute table-level metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *map(F.expr, named(**metric_exprs))), into, lasting
    )
    # Observed metrics arrive as listener events, which may be dropped under heavy load.
    metrics_queue = SimpleQueue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return staged_df, metrics_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except Empty:
        return staged_df, staged_df.selectExpr(*named(**metric_exprs)).first().asDict()


def stage_counted(
    rows: DataFrame, into: AppendableStage | None = None
) -> tuple[DataFrame, int]:
    staged_df, metrics = stage_with_metrics(rows, into, row_count="count(1)")
    return staged_df, metrics["row_count"]


def stage_concurrently(
    spark: SparkSession, builders: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Build and stage same-schema DataFrames as concurrent jobs, then read them as one table.

    A union would produce a single large plan, which adaptive query execution re-optimizes after
    each of its many stages.
    """
    table = AppendableStage(spark)

    def build_and_stage(builder: Callable[[], DataFrame]) -> None:
        stage(builder(), table)

    run_concurrently(spark, (partial(build_and_stage, builder) for builder in builders))
    return table.rows


class AppendableStage:
    """A staged table built by appending parts with the same schema."""

    def __init__(self, spark: SparkSession, lasting: bool = False):
        self._spark = spark
        self._folder = _new_staging_path(spark, lasting)
        self._schema = None

    def new_part(self, schema: StructType) -> str:
        self._schema = schema
        return f"{self._folder}/{uuid.uuid4().hex}"

    def release(self) -> None:
        """Delete all parts. They must not be read afterwards."""
        files.remove_scratch(self._spark, self._folder)

    @property
    def rows(self) -> DataFrame:
        """All parts written so far, read in a single scan."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _new_staging_path(spark: SparkSession, lasting: bool) -> str:
    temp_folder = spark.sparkContext.getLocalProperty(_TEMP_FOLDER_KEY)
    if temp_folder and not lasting:
        return f"{temp_folder}/{uuid.uuid4().hex}"
    return new_scratch_path(spark)
