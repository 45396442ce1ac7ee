"""Shared logic for starting, resuming and backfilling streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linemill.session import default_settings
from linemill.sources.tables import SCHEMAS, scan_table
from linemill.storage import glob, publish_text
from linemill.streaming.backfill import plan_slices
from linemill.workspace import is_local

BATCH_BYTES = 64 << 30
"""Default limit on input bytes per batch, which also bounds reprocessing after a crash."""

_STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job relies on a watermark to emit rows, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Starting a query temporarily changes the session config, so jobs must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one directory.

    Restarting with the same directory resumes from the checkpoint. Spark may rerun the last batch,
    but writes to the versioned output tables are idempotent, which gives exactly-once results.
    """

    source: ClassVar[str]
    """Name of the source table."""

    arrival: ClassVar[str] = "landed_at"
    """Name of the source column that holds each row's arrival time."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the query on a stream of source rows, passing ``trigger`` to the stream writer."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _START_LOCK, default_settings(
            self.spark, _get_stream_defaults(self.spark)
        ):
            return writer.foreachBatch(self.write_batch).start()

    def catch_up(self, inbox: str, **options: str) -> None:
        """Process the Parquet files under ``inbox`` that are new since the last run, then stop.

        ``options`` are passed to the file source. Batches are limited to ``BATCH_BYTES`` unless
        ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` is given.
        """
        if self._issued_tickets() and not glob(self.spark, self._backfill_end):
            raise RuntimeError(f"The backfill in {self.folder} must be finished first.")
        # By default, Spark ignores files that are more than a week older than the newest file.
        options = {"maxFileAge": "36500d", "recursiveFileLookup": "true", **options}
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(BATCH_BYTES))
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).options(**options)
        self.start(reader.parquet(inbox), availableNow=True).awaitTermination()

    def replay(
        self, data_dir: str, deliveries: int = 3, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Backfill a new job from the stored source table, read in place, and return the result.

        The table is split into batches of up to ``batch_bytes``, with at least ``deliveries``
        batches if arrival times differ. The query is restarted for each batch, as it would be by a
        scheduler. Replaying the same table again resumes an interrupted backfill, and is a no-op
        once all batches are complete.
        """
        source_df = scan_table(self.spark, data_dir, self.source)
        slices = plan_slices(source_df, self.arrival, deliveries, batch_bytes)
        published = self._issued_tickets()
        if not published <= slices.keys():
            raise ValueError(
                f"{self.folder} holds the replay of another table or in other batches."
            )
        if not published and glob(self.spark, f"{self.folder}/checkpoint"):
            raise ValueError(
                f"The job in {self.folder} has already run without this backfill."
            )
        if glob(self.spark, self._backfill_end):
            return self.result()

        # A manifest is published after all earlier ones commit, so only the last can be pending.
        for batch_id, (name, slice_) in list(enumerate(slices.items()))[
            max(len(published) - 1, 0) :
        ]:
            if name not in published:
                publish_text(
                    self.spark, f"{self.folder}/backfill/{name}", slice_.ticket
                )
            manifests = self.spark.readStream.text(f"{self.folder}/backfill")
            stream = slice_.as_stream(source_df, self.arrival, manifests)
            self.start(stream, availableNow=True).awaitTermination()
            if not glob(self.spark, f"{self.folder}/checkpoint/commits/{batch_id}"):
                raise InterruptedError(f"The backfill in {self.folder} was stopped.")
        publish_text(self.spark, self._backfill_end, "")
        return self.result()

    @property
    def _backfill_end(self) -> str:
        return f"{self.folder}/backfill/_finished"

    def _issued_tickets(self) -> set[str]:
        return set(map(basename, glob(self.spark, f"{self.folder}/backfill/[0-9]*")))


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the settings that a query captures at startup, unless the session overrides them."""
    settings = dict(_STREAM_DEFAULTS)
    if is_local(spark):
        # Spark never coalesces state store partitions, and 200 is excessive on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for use by multiple actions and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
