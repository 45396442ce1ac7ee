"""SparkSession builders for the command line and for local development."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Tune GC for batch throughput. A fixed-size young generation keeps the memory footprint small.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms1536m -Xmn768m "
        "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    # By default, each sort or aggregation task zero-fills 64 MB, and each broadcast 4 MB.
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "256k",
}

# Compressed text expands about 20x in memory when exploded to one row per word.
_STORED_BYTES_PER_TASK = 8 << 20


def get_cluster_session(app_name: str = "linemill") -> SparkSession:
    """Return the session configured by ``spark-submit``, with its time zone set to UTC."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(cores)}
    conf = {**_SETTINGS, **_LOCAL_SETTINGS, **shuffle_conf, **(settings or {})}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("linemill")
    return builder.config(map=conf).getOrCreate()


def session_with_small_tasks(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a copy of the session that scales partition count, not size, with the input.

    Intended for jobs that group or sort all the words in ``n_bytes`` of stored text. The
    configuration of ``spark`` is not modified, so other jobs that share it are unaffected.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    n_tasks = math.ceil(n_bytes / _STORED_BYTES_PER_TASK)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set(
        "spark.sql.shuffle.partitions", max(n_tasks, configured_partitions)
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", 2 * _STORED_BYTES_PER_TASK)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", 2 * _STORED_BYTES_PER_TASK
    )
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
