"""A versioned Parquet table with atomic writes and consistent reads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.storage import glob, get_size_bytes


class _VersionRange(NamedTuple):
    """A directory that covers versions ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """An idempotent ``foreachBatch`` sink that uses the batch id as the version.

    Each write goes to a new directory and is committed by Spark's ``_SUCCESS`` marker, so a partial
    write leaves the table unchanged. Readers use one directory per version, so a batch that is
    retried after a restart is not double-counted.

    ``merge`` combines rows with the same key, for example by summing them. When it is set, each
    batch writes only its delta and readers merge on read. To keep reads fast, compaction is tiered:
    every ``compact_every`` batches are compacted into one directory, every ``compact_every`` of
    those are compacted again, and so on. This keeps write amplification low as the table ages.
    Without ``merge``, compaction only reduces the file count, so it is skipped when the directories
    total more than ``compact_bytes``.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 16
    compact_bytes: int = 4 << 30

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("Compaction needs at least two batches.")

    def add(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as one version: an append, or a delta if ``merge`` is set."""
        self._write(rows, version, version)
        compaction_span = 1
        while (version + 1) % (compaction_span * self.compact_every) == 0:
            compaction_span *= self.compact_every
        if compaction_span > 1:
            self._compact(
                [part for part in self._live() if part.last > version - compaction_span]
            )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with ``rows``. ``version`` defaults to the next version."""
        if version is None:
            version = max((part.last for part in self._live()), default=-1) + 1
        self._write(rows, 0, version)

    def read(self) -> DataFrame:
        """Read the table as of its last committed write."""
        parts = self._live()
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self._read(parts)

    def superseded_folders(self) -> list[str]:
        """List committed directories that new readers no longer use, for retention cleanup."""
        committed = set(filter(self._is_complete, self._parts()))
        return sorted(part.path for part in committed - set(self._live()))

    def _compact(self, parts: list[_VersionRange]) -> None:
        first, last = parts[-1].first, parts[0].last
        if self.merge:
            self._write(self._read(parts), first, last)
        elif (
            sum(get_size_bytes(self.spark, part.path) for part in parts)
            <= self.compact_bytes
        ):
            self._write(self._read(parts).hint("rebalance"), first, last)

    def _read(self, parts: list[_VersionRange]) -> DataFrame:
        df = self.spark.read.parquet(*(part.path for part in parts))
        return self.merge(df) if self.merge else df

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{first:010d}-{last:010d}-{uuid4().hex}")

    def _parts(self) -> list[_VersionRange]:
        parts = []
        for folder in glob(self.spark, f"{self.path}/[0-9]*-[0-9]*-*"):
            first, last, _ = basename(folder).split("-")
            parts.append(_VersionRange(int(first), int(last), folder))
        return parts

    def _is_complete(self, part: _VersionRange) -> bool:
        return bool(glob(self.spark, f"{part.path}/_SUCCESS"))

    def _live(self) -> list[_VersionRange]:
        """Return the fewest committed directories that cover each version once, newest first.

        Version ranges come from a single listing. Superseded directories are never accessed.
        """
        live_parts: list[_VersionRange] = []
        for part in sorted(
            self._parts(), key=lambda part: (-part.last, part.first, part.path)
        ):
            if (
                not live_parts or part.last < live_parts[-1].first
            ) and self._is_complete(part):
                live_parts.append(part)
        return live_parts


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sum_exprs)

    return merge
