"""Tests that results stay complete when shuffle output is lost mid-job, as on executor failure."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import functions as F

from ledgersieve import session
from ledgersieve.llm import substring_dedup
from tests.llm.texts import by_id, generate_text, table


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Drop all shuffle output once, after some but not all tasks have read their partitions."""
    num_partitions = 3 * os.cpu_count()
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_requested, output_dropped = Event(), Event()

    def drop_output_mid_stage() -> None:
        while not (output_dropped.is_set() or stop_requested.wait(0.01)):
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            if any(
                stage.numTasks == num_partitions and stage.numCompletedTasks
                for stage in stages
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                output_dropped.set()

    watcher = Thread(target=drop_output_mid_stage)
    watcher.start()
    try:
        with session.overridden(
            spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            yield
    finally:
        stop_requested.set()
        watcher.join()
    assert output_dropped.is_set()


def test_finds_all_duplicates_after_stage_retry_with_nondeterministic_row_order(spark):
    duplicated_df = table(
        spark, [generate_text(doc_id // 2, 13) for doc_id in range(400)]
    )
    random_sort_key = F.expr("java_method('java.lang.Math', 'random')")
    documents_df = duplicated_df.repartition(1).sortWithinPartitions(random_sort_key)
    two_arrow_batches = session.overridden(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "200"
    )
    with two_arrow_batches, losing_shuffle_output(spark):
        actual = by_id(substring_dedup.find_repeated_spans(documents_df))
    assert [row["doc_id"] for row in actual] == list(range(1, 400, 2))
