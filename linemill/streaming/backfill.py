"""Backfill a stream from a stored table in bounded slices, without copying the data.

Spark's file source cannot split a file across micro-batches, and a table may be a single file.
Instead, the stream reads small manifest files ("tickets") that each list the files of one slice.
A stream-static join of the manifest to the table then reads the slice's rows in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class Slice:
    """The rows in a subset of a table's files with an arrival time in ``[start, end)``."""

    files: tuple[str, ...]
    start: datetime | None
    end: datetime | None

    @property
    def ticket(self) -> str:
        """The contents of the slice's manifest file, with one path per line."""
        return "\n".join(self.files) + "\n"

    def as_stream(
        self, table_df: DataFrame, arrival_col: str, manifests: DataFrame
    ) -> DataFrame:
        """Return a stream that emits the slice's rows when its manifest appears in ``manifests``."""
        slice_df = table_df.filter(
            F.col(_FILE_PATH_COLUMN).isin(list(self.files))
        ).withColumn("_file", F.col(_FILE_PATH_COLUMN))
        if self.start:
            slice_df = slice_df.filter(
                F.col(arrival_col) >= _timestamp_literal(self.start)
            )
        if self.end:
            slice_df = slice_df.filter(
                F.isnull(arrival_col)
                | (F.col(arrival_col) < _timestamp_literal(self.end))
            )
        return (
            F.broadcast(manifests.toDF("_file")).join(slice_df, "_file").drop("_file")
        )


def plan_slices(
    table_df: DataFrame, arrival_col: str, min_slices: int, max_bytes: int
) -> dict[str, Slice]:
    """Split a table into ordered slices that cover each row exactly once.

    Each key holds the slice's sequence number and a hash of the whole plan. Files are sorted by
    earliest arrival time and packed into groups of up to ``max_bytes``; a larger file gets its own
    group. If there are fewer groups than ``min_slices``, each is also split into time ranges.
    Only ``arrival_col`` is scanned, and one row per file is collected to the driver.
    """
    by_file = table_df.groupBy(
        F.col(_FILE_PATH_COLUMN).alias("path"),
        F.col("_metadata.file_size").alias("size"),
    )
    files = by_file.agg(
        F.min(arrival_col).alias("first"), F.max(arrival_col).alias("last")
    ).collect()
    files.sort(key=lambda file: (file.first or datetime.min, file.path))

    groups: list[list[Row]] = [[]]
    group_bytes = 0
    for file in files:
        if groups[-1] and group_bytes + file.size > max_bytes:
            groups.append([])
            group_bytes = 0
        groups[-1].append(file)
        group_bytes += file.size
    slices = [
        slice_
        for group in groups
        for slice_ in _split_by_time(group, ceil(min_slices / len(groups)))
    ]
    plan_hash = sha256(repr((files, slices)).encode()).hexdigest()[:16]
    return {
        f"{index:08d}-of-{plan_hash}": slice_ for index, slice_ in enumerate(slices)
    }


def _split_by_time(files: list[Row], n_slices: int) -> list[Slice]:
    times = sorted({time for file in files for time in (file.first, file.last) if time})
    boundaries = [
        times[0] + (times[-1] - times[0]) * i / n_slices
        for i in range(1, n_slices)
        if len(times) > 1
    ]
    paths = tuple(file.path for file in files)
    return [
        Slice(paths, start, end) for start, end in pairwise([None, *boundaries, None])
    ]


def _timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")
