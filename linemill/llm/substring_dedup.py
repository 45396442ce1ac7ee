"""Exact substring deduplication using a distributed suffix sort.

Suffixes are shuffled as runs (see :mod:`linemill.llm.suffix_sort`). Runs are range-partitioned by
the first bytes of their prefix, using splitters sampled by Spark. Each partition is split into
buckets of bounded size, and duplicates within a bucket are found with multikey quicksort.

Only a bucket's first and last prefix can extend into an adjacent bucket. To compare those runs
across the boundary, they are split into narrower runs with longer prefixes and sorted again. This
handles skew: a passage found in a third of all documents is spread over many buckets without
missing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    Batches,
    to_binary_array,
    limit_arrow_batch_size,
    slice_by_size,
    hash_slices,
    find_item_indices,
    to_list_array,
    lengths_to_offsets,
    to_ragged_bytes,
    rebatch_by_size,
    estimate_row_sizes,
    find_word_bounds,
)
from linemill.llm.scratch import ScratchDirectory
from linemill.llm.suffix_sort import SuffixRuns, merge_spans, max_run_width

# Each row is either a run awaiting comparison or, if `bytes` is null, a confirmed duplicate span.
_RUN_SCHEMA = (
    "text_key binary, start long, end long, anchor long, lead_hash long, bytes binary"
)
_SPAN_REMOVAL_SCHEMA = (
    "spans array<struct<start: long, end: long>>, kept binary, kept_text string"
)
_TEXT_BYTES_PER_BATCH = 1 << 20
_RUNS_PER_BATCH = 1 << 16
_SPLITTER_BYTES = 8
_WIDTH_REDUCTION_FACTOR = 16


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, min_words: int = 0, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from each ``text`` all substrings of ``length`` bytes that occur more than once.

    Every occurrence is removed, within or across texts, including overlapping ones. Matching uses
    the UTF-8 bytes of the input and never crosses text boundaries. Spans with fewer than
    ``min_words`` words are retained. ``bucket_bytes`` limits how much data a task sorts at a time
    and does not affect the result. Adds or replaces three columns:

    - ``spans``: the maximal removed spans, as byte offsets from ``start`` to ``end`` (exclusive).
    - ``kept``: the remaining bytes.
    - ``kept_text``: the remaining bytes as a string, excluding partially removed characters.

    Null text is treated as empty. Each row counts as an occurrence, so duplicate rows lose their
    entire text if it has at least ``length`` bytes. No id column is required, and empty input
    returns an empty result.
    """
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    limit_arrow_batch_size(docs.sparkSession)
    long_docs_df = docs.filter(F.octet_length("text") >= length)
    texts_df = long_docs_df.select(_text_key(F.col("text")).alias("text_key"), "text")
    with ScratchDirectory(docs.sparkSession, "repeats") as scratch:
        runs_df = scratch.store(_find_candidate_runs(texts_df, length, scratch))
        spans_df = _find_duplicate_spans(runs_df, length, bucket_bytes, scratch)
        text_spans_df = spans_df.groupBy("text_key").agg(
            F.collect_set(F.struct("start", "end"))
        )
        duplicates_df = scratch.keep(text_spans_df.toDF("text_key", "repeats"))

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = slice_by_size(estimate_row_sizes(texts), _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], spans[chunk], min_words) for chunk in chunks]
        )

    joined_df = docs.join(
        duplicates_df, _text_key(docs["text"]) == duplicates_df["text_key"], "left"
    )
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its output.
    result_df = joined_df.withColumn(
        "spans",
        remove_spans_udf.asNondeterministic()(docs["text"], duplicates_df["repeats"]),
    )
    output_columns = {
        name: F.col("spans")[name] for name in ("kept", "kept_text", "spans")
    }
    return result_df.drop(
        duplicates_df["text_key"], duplicates_df["repeats"]
    ).withColumns(output_columns)


def _text_key(text: Column) -> Column:
    """Return a 128-bit content hash, so that identical texts are sorted only once."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _find_candidate_runs(
    texts_df: DataFrame, length: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the runs that need sorting, filtering out those with a unique prefix hash.

    Most text is unique, so this prefilter avoids shuffling its bytes for the sort. Hashes are only
    used to rule runs out; duplicates are confirmed by comparing bytes.
    """
    prefixes_df = scratch.store(
        texts_df.mapInArrow(
            partial(_emit_prefix_hashes, length=length),
            "text_key binary, lead_hash long, n_runs long",
        )
    )
    shared_hashes_df = scratch.store(
        prefixes_df.groupBy("lead_hash")
        .agg(F.sum("n_runs").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates_df = (
        prefixes_df.join(shared_hashes_df, "lead_hash")
        .groupBy("text_key")
        .agg(F.collect_set("lead_hash"))
    )
    distinct_texts_df = texts_df.groupBy("text_key").agg(
        F.first("text"), F.count("*") > 1
    )
    return (
        distinct_texts_df.join(
            scratch.store(candidates_df.toDF("text_key", "lead_hashes")), "text_key"
        )
        .toDF("text_key", "text", "has_copy", "lead_hashes")
        .mapInArrow(partial(_extract_candidate_runs, length=length), _RUN_SCHEMA)
    )


def _find_duplicate_spans(
    df: DataFrame, length: int, bucket_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``(text_key, start, end)`` spans that together cover all duplicate substrings."""
    is_run = F.col("bytes").isNotNull()
    leading_bytes = F.expr(
        f"substring(bytes, int(anchor - start) + 1, {_SPLITTER_BYTES})"
    )
    sort_keys = ["leading_bytes", "lead_hash", "text_key", "start"]
    span_dfs = [df.filter(~is_run)]
    width = max_run_width(length)
    while width:
        sort_fn = partial(
            _sort_buckets, length=length, width=width, bucket_bytes=bucket_bytes
        )
        runs_df = df.filter(is_run).withColumn("leading_bytes", leading_bytes)
        sorted_df = runs_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        df = scratch.store(sorted_df.mapInArrow(sort_fn, _RUN_SCHEMA))
        span_dfs.append(df.filter(~is_run))
        width = _reduce_width(width) if width > 1 else 0

    # Only the first and last suffix of each bucket remain to be compared.
    n_equal = F.count("*").over(Window.partitionBy("bytes"))
    span_dfs.append(
        df.filter(is_run).withColumn("n_equal", n_equal).filter("n_equal > 1")
    )
    return reduce(
        DataFrame.union,
        (span_df.select("text_key", "start", "end") for span_df in span_dfs),
    )


def _reduce_width(width: int) -> int:
    return max(width // _WIDTH_REDUCTION_FACTOR, 1)


def _iter_text_chunks(
    batches: Batches, length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, SuffixRuns]]:
    """Yield ``(batch, text offsets, runs)`` for each bounded-size chunk of text.

    Chunks overlap so that the first ``length`` bytes of each suffix fall entirely within exactly
    one chunk. An added ``start`` column holds the offset in each row's text where the chunk begins.

    Sorting uses about 400 bytes per run, and in padding or horizontal rules every byte starts a
    run. A chunk with many runs is therefore yielded multiple times, with the next slice of runs
    each time.
    """
    for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        data, offsets = to_ragged_bytes(batch["text"])
        for start in range(0, len(data), 2 * _TEXT_BYTES_PER_BATCH):
            chunk = data[start : start + 2 * _TEXT_BYTES_PER_BATCH + length - 1]
            chunk_offsets = np.clip(offsets - start, 0, len(chunk))
            chunk_batch = batch.append_column(
                "start", pa.array(np.maximum(start - offsets[:-1], 0))
            )
            runs = SuffixRuns.of_texts(chunk, chunk_offsets, length)
            for first_run in range(0, len(runs), _RUNS_PER_BATCH):
                yield chunk_batch, chunk_offsets, runs[
                    first_run : first_run + _RUNS_PER_BATCH
                ]


def _hash_run_prefixes(runs: SuffixRuns) -> np.ndarray:
    chunks = slice_by_size(runs.lead_lengths, _TEXT_BYTES_PER_BATCH)
    hashes = [
        hash_slices(runs.data, runs.anchor[chunk], runs[chunk].lead_lengths)
        for chunk in chunks
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)


def _emit_prefix_hashes(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch, offsets, runs in _iter_text_chunks(batches, length):
        text_keys = batch["text_key"].take(find_item_indices(offsets, runs.first))
        prefixes = pa.table(
            {"text_key": text_keys, "lead_hash": _hash_run_prefixes(runs)}
        )
        groups = prefixes.group_by(prefixes.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "n_runs"}).to_batches()


def _extract_candidate_runs(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for batch, offsets, runs in _iter_text_chunks(batches, length):
        has_copy = batch["has_copy"].to_numpy(zero_copy_only=False)
        duplicate_runs = runs[has_copy[find_item_indices(offsets, runs.first)]]
        yield _spans_to_batch(batch, offsets, duplicate_runs.first, duplicate_runs.end)
        is_candidate = np.isin(
            _hash_run_prefixes(runs), batch["lead_hashes"].flatten().to_numpy()
        )
        yield from _runs_to_batches(batch, offsets, runs[is_candidate])


def _sort_buckets(
    batches: Batches, length: int, width: int, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's duplicate spans, then its boundary runs split to a narrower width."""
    for bucket in rebatch_by_size(batches, "bytes", bucket_bytes):
        data, offsets = to_ragged_bytes(bucket["bytes"])
        anchors = (
            offsets[:-1] + bucket["anchor"].to_numpy() - bucket["start"].to_numpy()
        )
        runs = SuffixRuns(
            data, length, width, offsets[:-1], offsets[1:] - length, anchors
        )
        yield _spans_to_batch(bucket, offsets, *runs.repeats())
        prefix_hashes = bucket["lead_hash"].to_numpy()
        boundary_runs = runs[
            (prefix_hashes == prefix_hashes[0]) | (prefix_hashes == prefix_hashes[-1])
        ]
        yield from _runs_to_batches(
            bucket, offsets, boundary_runs.split(_reduce_width(width))
        )


def _spans_to_batch(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge spans and convert their batch-relative byte offsets to text-relative offsets."""
    row_idx, starts, ends = merge_spans(offsets, starts, ends)
    shift = batch["start"].to_numpy()[row_idx] - offsets[row_idx]
    nulls = pa.nulls(len(row_idx), pa.int64())
    return pa.record_batch(
        {
            "text_key": batch["text_key"].take(row_idx),
            "start": starts + shift,
            "end": ends + shift,
            "anchor": nulls,
            "lead_hash": nulls,
            "bytes": pa.nulls(len(row_idx), pa.binary()),
        }
    )


def _runs_to_batches(
    batch: pa.RecordBatch, offsets: np.ndarray, runs: SuffixRuns
) -> Iterator[pa.RecordBatch]:
    """Serialise runs for the shuffle. Identical runs become duplicate spans and are sent once."""
    distinct_runs, duplicate_runs = runs.distinct()
    yield _spans_to_batch(batch, offsets, duplicate_runs.first, duplicate_runs.end)
    data = runs.data.tobytes()
    for chunk in slice_by_size(
        distinct_runs.end - distinct_runs.first, 4 * _TEXT_BYTES_PER_BATCH
    ):
        chunk_runs = distinct_runs[chunk]
        row_idx = find_item_indices(offsets, chunk_runs.first)
        shift = batch["start"].to_numpy()[row_idx] - offsets[row_idx]
        yield pa.record_batch(
            {
                "text_key": batch["text_key"].take(row_idx),
                "start": chunk_runs.first + shift,
                "end": chunk_runs.end + shift,
                "anchor": chunk_runs.anchor + shift,
                "lead_hash": _hash_run_prefixes(chunk_runs),
                "bytes": [
                    data[start:end]
                    for start, end in zip(
                        chunk_runs.first.tolist(), chunk_runs.end.tolist()
                    )
                ],
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    data, offsets = to_ragged_bytes(texts)
    shift = np.repeat(offsets[:-1], estimate_row_sizes(spans) - 1)
    bounds = (
        spans.flatten().field(name).to_numpy() + shift for name in ("start", "end")
    )
    row_idx, starts, ends = merge_spans(offsets, *bounds)
    if min_words:
        word_starts, word_ends = find_word_bounds(data, offsets)
        n_words = np.searchsorted(word_starts, ends) - np.searchsorted(
            word_ends, starts, "right"
        )
        row_idx, starts, ends = (
            values[n_words >= min_words] for values in (row_idx, starts, ends)
        )

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )

    # Expand each removed span to character boundaries so that the remaining text is valid UTF-8.
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    char_starts = starts.copy()
    char_ends = ends.copy()
    for _ in range(3):
        char_starts -= is_continuation[char_starts]
        keep_mask[char_starts] = keep_mask[char_ends[is_continuation[char_ends]]] = (
            False
        )
        char_ends += is_continuation[char_ends]
    text_offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    relative_spans = pa.record_batch(
        {"start": starts - offsets[row_idx], "end": ends - offsets[row_idx]}
    )
    columns = {
        "spans": to_list_array(relative_spans.to_struct_array(), span_offsets),
        "kept": kept_bytes,
        "kept_text": to_binary_array(data[keep_mask], text_offsets).view(pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()
