"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Day and month boundaries are in UTC. Timestamps are written as INT64 because Parquet keeps no
# statistics for Spark's default INT96, which prevents data skipping on timestamp filters.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance defaults: these don't affect results and never override existing session values.
TUNING_DEFAULTS = {
    # IDs share a common prefix, which makes them slow to sort. Let AQE use a shuffled hash join
    # instead of a sort-merge join when every build-side partition is below this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For schemas as wide as the mart's, whole-stage codegen would produce methods that the JVM
    # JIT-compiles poorly or, above this bytecode size, not at all.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "32",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set at session startup. DataFrame debugging captures the Python call site of
# every expression, which would make building a wide plan several times slower.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's configuration and any additional `settings`."""
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("pledgemart")
        .config(map=startup_settings)
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session; every reader and writer calls this first."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables don't leave the cluster idle.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
