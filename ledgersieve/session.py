"""Spark session configuration that the library reads or sets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Groups with more rows than this are split into slices before sorting.
MAX_GROUP_ROWS = "spark.ledgersieve.maxGroupRows"
# Maximum total length, in characters, of the search strings broadcast to executors.
MAX_BROADCAST_CHARS = "spark.ledgersieve.maxBroadcastChars"
# Maximum size of a join key Bloom filter, in 64-bit words.
MAX_FILTER_WORDS = "spark.ledgersieve.maxFilterWords"

_DEFAULT_LIMITS = {
    MAX_GROUP_ROWS: 500_000,
    MAX_BROADCAST_CHARS: 4_000_000,
    MAX_FILTER_WORDS: 4_000_000,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the limits above, or its default."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def set_default_conf(spark: SparkSession, name: str, value: str) -> None:
    """Set a Spark config value unless the cluster or the user has already set it."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Default partition discovery to one task per core, rather than one per directory."""
    cores = spark.sparkContext.defaultParallelism
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores)
    )


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
