"""Vectorised parsing of messages into original and quoted text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.arrays import (
    hash_slices,
    is_ascii_space,
    find_item_indices,
    to_list_array,
    lengths_to_offsets,
    to_ragged_bytes,
    mix64,
)

PARSED_MESSAGE_SCHEMA = (
    "text string, sentences array<struct<level: int, hash: long, n_bytes: int>>"
)

# Matches the end of an attribution line such as "On Monday, Ann wrote:".
_ATTRIBUTION_PATTERN = r"\b(?:wrote|writes|said|schrieb\b.*|a écrit|escribió) ?:[ \t]*$"
_FULLWIDTH_TERMINATOR_PATTERN = "[。！？]"
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pN]"


def parse_messages(texts: pa.Array) -> pa.Array:
    """Return each message's unquoted ``text`` and its distinct ``sentences`` at every quote level.

    A line's quote level is the number of leading ``>`` markers. Null text is treated as empty.
    """
    texts = pc.replace_substring_regex(
        texts.cast(pa.string()).fill_null(""), r"\r\n?", "\n"
    )
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    message_idx = pc.list_parent_indices(line_lists).to_numpy()
    quote_prefixes = pc.extract_regex(lines, r"^(?P<marks>[ \t>]*)").field("marks")
    levels = pc.count_substring(quote_prefixes, ">").to_numpy()

    keep_mask = ~_is_attribution_line(lines, message_idx, levels)
    lines = lines.filter(keep_mask)
    message_idx = message_idx[keep_mask]
    levels = levels[keep_mask]
    unquoted = _group_by_message(
        lines.filter(levels == 0), message_idx[levels == 0], len(texts)
    )
    unquoted = pc.replace_substring_regex(
        pc.binary_join(unquoted, "\n"), r"\n{3,}", "\n\n"
    )
    columns = {
        "text": pc.ascii_trim(unquoted, " \t\n"),
        "sentences": _group_by_message(
            *_hash_sentences(lines, message_idx, levels), len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _group_by_message(
    values: pa.Array, message_idx: np.ndarray, n_messages: int
) -> pa.Array:
    return to_list_array(
        values, np.searchsorted(message_idx, np.arange(n_messages + 1))
    )


def _is_attribution_line(
    lines: pa.Array, message_idx: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Flag lines that match the attribution pattern and whose next non-blank line is quoted."""
    non_blank = np.flatnonzero(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy()
    )
    line_idx, next_idx = non_blank[:-1], non_blank[1:]
    candidates = line_idx[
        (message_idx[line_idx] == message_idx[next_idx]) & (levels[next_idx] > 0)
    ]
    matches_pattern = pc.match_substring_regex(
        lines.take(candidates), _ATTRIBUTION_PATTERN
    )
    is_attribution = np.zeros(len(lines), bool)
    is_attribution[candidates] = matches_pattern.to_numpy(zero_copy_only=False)
    return is_attribution


def _hash_sentences(
    lines: pa.Array, message_idx: np.ndarray, levels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the hashed sentences and the message index of each.

    Sentences are normalised to lowercase letters and digits before hashing. A sentence can span
    multiple lines and ends at terminal punctuation, a blank line or a change of quote level.
    """
    normalised = pc.utf8_lower(pc.ascii_ltrim(lines, " \t>"))
    normalised = pc.replace_substring_regex(
        normalised, _FULLWIDTH_TERMINATOR_PATTERN, ". "
    )
    data, offsets = to_ragged_bytes(
        pc.replace_substring_regex(normalised, _NON_ASCII_SYMBOL_PATTERN, "-")
    )

    is_boundary = np.append(is_ascii_space(data), True)
    is_boundary[offsets] = True
    is_boundary[1:] &= (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_new_block = (np.diff(message_idx, prepend=-1) != 0) | (
        np.diff(levels, prepend=-1) != 0
    )
    is_boundary[offsets[:-1][is_new_block | (np.diff(offsets) == 0)]] = True
    starts = np.flatnonzero(is_boundary[:-1])

    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    is_alnum = is_letter | ((data >= ord("0")) & (data <= ord("9")))
    lengths = np.add.reduceat(is_alnum, starts, dtype=np.int32)
    line_idx = find_item_indices(offsets, starts[lengths > 0])
    lengths = lengths[lengths > 0]
    hashes = hash_slices(data[is_alnum], lengths_to_offsets(lengths)[:-1], lengths)

    group_hashes = mix64(
        ((message_idx[line_idx] << 32) + levels[line_idx]).astype(np.uint64)
    )
    unique_idx = np.sort(np.unique(hashes + group_hashes, return_index=True)[1])
    columns = {
        "level": levels[line_idx],
        "hash": hashes.view(np.int64),
        "n_bytes": lengths,
    }
    return (
        pa.record_batch(columns).to_struct_array().take(unique_idx),
        message_idx[line_idx[unique_idx]],
    )
