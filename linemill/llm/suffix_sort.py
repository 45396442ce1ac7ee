"""Sort the suffixes in a bucket to find those whose first ``length`` bytes match.

Adjacent suffixes overlap in all but one byte, so they are grouped into *runs*. Each suffix has an
*anchor* (a minimizer): the position in its first ``width`` bytes where the next eight bytes have
the lowest hash. Anchors depend only on content, so matching suffixes have the same anchor offset.
A run is a sequence of consecutive suffixes that share an anchor. Its *prefix* (``lead`` in column
and property names) is the ``length - width + 1`` bytes starting at the anchor, which every suffix
in the run contains. Suffixes can therefore match only if their runs have the same prefix.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linemill.llm.arrays import (
    find_item_indices,
    concat_ranges,
    mix64,
    sliding_uint64_view,
)

_KEY_BYTES = 64
_WIDTH_REDUCTION_FACTOR = 4


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each slice of ``data`` by the number of slices that sort before it. Ties share a rank.

    Implements Bentley and Sedgewick (1997) with 64-byte keys. Each unsorted partition is split
    three ways around a random pivot, and the slices equal to the pivot advance to the next key.
    Each step is vectorised across all partitions.
    """
    n = len(starts)
    key_windows = sliding_window_view(
        np.append(data, np.zeros(_KEY_BYTES, np.uint8)), _KEY_BYTES
    )
    ranks = np.zeros(n, np.int64)
    pivot_idx = np.zeros(n, np.int64)
    active = np.random.default_rng(n).permutation(n)
    positions, remaining = starts[active].astype(np.int64), lengths[active].astype(
        np.int64
    )
    while len(active):
        keys = key_windows[positions]
        short_idx = np.flatnonzero(remaining < _KEY_BYTES)
        keys[short_idx] *= np.arange(_KEY_BYTES) < remaining[short_idx, None]
        keys = keys.view(f"S{_KEY_BYTES}").ravel()
        key_lengths = np.minimum(remaining, _KEY_BYTES + 1)

        partition = ranks[active]
        pivot_idx[partition] = np.arange(len(active))
        pivot_keys = keys[pivot_idx[partition]]
        pivot_lengths = key_lengths[pivot_idx[partition]]
        is_same_key = keys == pivot_keys
        is_equal = is_same_key & (key_lengths == pivot_lengths)
        is_less = np.where(is_same_key, key_lengths < pivot_lengths, keys < pivot_keys)
        n_less, n_equal = (
            np.bincount(partition[mask], minlength=n)[partition]
            for mask in (is_less, is_equal)
        )
        partition += np.where(is_less, 0, np.where(is_equal, n_less, n_less + n_equal))
        ranks[active] = partition

        is_unsorted = (np.bincount(partition)[partition] > 1) & ~(
            is_equal & (remaining <= _KEY_BYTES)
        )
        step = _KEY_BYTES * is_equal
        active, positions, remaining = (
            values[is_unsorted]
            for values in (active, positions + step, remaining - step)
        )
    return ranks


def max_run_width(length: int) -> int:
    """Return the largest power of two that leaves a prefix longer than a third of ``length``."""
    return 1 << max((2 * length // 3).bit_length() - 1, 0)


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of suffixes in ``data``, from ``first`` to ``last``, within ``width`` of ``anchor``."""

    data: np.ndarray
    length: int
    width: int
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of_texts(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> SuffixRuns:
        """Build runs from all suffixes with at least ``length`` bytes remaining in their text."""
        width = max_run_width(length)
        anchors = _compute_anchors(data, length, width)
        is_long_enough = np.diff(offsets) >= length
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1][is_long_enough]] = is_boundary[
            offsets[1:][is_long_enough] - length + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        first, last = boundaries[:-1], boundaries[1:] - 1
        runs = cls(data, length, width, first, last, anchors[first].astype(np.int64))
        return runs[last + length <= offsets[find_item_indices(offsets, first) + 1]]

    def __len__(self) -> int:
        return len(self.first)

    def __getitem__(self, rows: np.ndarray) -> SuffixRuns:
        return replace(
            self, first=self.first[rows], last=self.last[rows], anchor=self.anchor[rows]
        )

    @property
    def end(self) -> np.ndarray:
        """The exclusive end offset of each run's bytes."""
        return self.last + self.length

    @property
    def lead_lengths(self) -> np.ndarray:
        """The length of each run's prefix."""
        return np.full(len(self), self.length - self.width + 1)

    def split(self, width: int) -> SuffixRuns:
        """Split the runs by distance from the anchor into narrower runs with longer prefixes."""
        nearest_part = (self.anchor - self.last) // width
        n_parts = (self.anchor - self.first) // width - nearest_part + 1
        parents = self[np.repeat(np.arange(len(self)), n_parts)]
        anchor = parents.anchor - width * concat_ranges(nearest_part, n_parts)
        first = np.maximum(parents.first, anchor - width + 1)
        last = np.minimum(parents.last, anchor)
        return replace(self, width=width, first=first, last=last, anchor=anchor)

    def distinct(self) -> tuple[SuffixRuns, SuffixRuns]:
        """Return the runs deduplicated by content, and all runs that have a duplicate."""
        ranks = multikey_quicksort(self.data, self.first, self.end - self.first)
        _, unique_idx = np.unique(ranks, return_index=True)
        return self[np.sort(unique_idx)], self[np.bincount(ranks)[ranks] > 1]

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of spans that cover exactly the matching suffixes.

        Identical runs are recorded as duplicates immediately, and runs with a unique prefix are
        dropped. The rest are partial matches, which are split and sorted again until each run is a
        single suffix.
        """
        runs, starts, ends = self, [], []
        while True:
            runs, duplicate_runs = runs.distinct()
            starts.append(duplicate_runs.first)
            ends.append(duplicate_runs.end)
            if runs.width == 1 or not len(runs):
                return np.concatenate(starts), np.concatenate(ends)
            ranks = multikey_quicksort(runs.data, runs.anchor, runs.lead_lengths)
            runs = runs[np.bincount(ranks)[ranks] > 1].split(
                max(runs.width // _WIDTH_REDUCTION_FACTOR, 1)
            )


def _compute_anchors(
    data: np.ndarray, length: int, width: int, tile_size: int = 1 << 15
) -> np.ndarray:
    """Compute the anchor of each suffix of at least ``length`` bytes, in CPU cache-sized tiles."""
    windows = sliding_uint64_view(data)
    unused_bits = 8 * max(8 - (length - width + 1), 0)
    anchors = np.empty(max(len(data) - length + 1, 0), np.uint32)
    for start in range(0, len(anchors), tile_size):
        end = min(start + tile_size, len(anchors)) + width - 1
        minimizers = mix64(windows[start:end] << unused_bits) << 32
        minimizers |= np.arange(start, end, dtype=np.uint64)
        for power in range(width.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << power)], minimizers[1 << power :]
            )
        anchors[start : start + len(minimizers)] = minimizers
    return anchors


def merge_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per ragged array item, as ``(item, start, end)``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    item_idx = find_item_indices(offsets, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (item_idx[1:] != item_idx[:-1])
    return (
        item_idx[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )
