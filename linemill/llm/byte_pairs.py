"""Byte-level BPE with vectorized merging of short fragments.

If two bytes are never adjacent in any token, no merge can join them. Such a pair is a forced
boundary: the fragments on either side can be encoded independently and their IDs concatenated.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from linemill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_ragged_bytes,
    to_ragged_values,
    concat_ranges,
)

# Fragments up to this length are merged in vectorized passes, one pair per fragment per pass.
# Longer fragments are merged individually using a heap.
_SHORT_FRAGMENT_LENGTH = 64
_NO_MERGE_RANK = np.iinfo(np.int32).max
# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def parse_vocabulary(tokenizer_json: str) -> dict:
    """Parse a byte-level BPE tokenizer's JSON into :class:`BytePairEncoder` keyword arguments."""
    config = json.loads(tokenizer_json)
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        **{
            i: t.translate(byte_decoder).encode("latin-1")
            for t, i in vocab.items()
            if t not in special
        },
        **{i: token.encode() for token, i in special.items()},
    }
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return {
        "tokens": pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        ),
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "special": special,
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without a normaliser or word affixes is supported."
        )


class BytePairEncoder:
    """BPE encoder built from token bytes indexed by ID, ``(left, right, merged)`` merge rules in
    rank order, and a map of special tokens to IDs. Special tokens match anywhere in a text.
    """

    def __init__(
        self, tokens: pa.Array, merges: np.ndarray, special: dict[str, int]
    ) -> None:
        self._n_ids = len(tokens)
        pair_keys = merges[:, 0] * self._n_ids + merges[:, 1]
        sort_order = np.argsort(pair_keys)
        self._keys = np.append(pair_keys[sort_order], self._n_ids**2)
        self._ranks = np.append(sort_order, _NO_MERGE_RANK)
        self._rank_of = dict(zip(pair_keys.tolist(), range(len(pair_keys))))
        self._joined = merges[:, 2]

        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = pc.index_in(single_bytes, tokens).to_numpy().astype(np.int64)
        data, offsets = to_ragged_bytes(tokens.take(self._joined))
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[data[inner_positions - 1], data[inner_positions]] = True

        self._special = special
        longest_first = sorted(special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. ``texts`` must not contain nulls."""
        data, offsets = to_ragged_bytes(texts)
        boundaries = self.fragment_offsets(texts)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        ids, id_offsets = to_ragged_values(encoded)
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def fragment_offsets(self, texts: pa.Array) -> np.ndarray:
        """Return fragment byte offsets, splitting at forced and pre-tokenizer boundaries."""
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True

        non_alpha_rows = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(texts, "^ ?[A-Za-z]*$"))
        )
        for position, text in zip(
            offsets[non_alpha_rows.to_numpy()].tolist(),
            texts.take(non_alpha_rows).tolist(),
        ):
            for part in self._special_pattern.split(text):
                if part in self._special:
                    lengths = [len(part.encode())]
                    is_boundary[position + 1 : position + lengths[0]] = False
                else:
                    lengths = [
                        len(pre_token)
                        for pre_token, _ in self._splitter.pre_tokenize_str(part)
                    ]
                for length in lengths:
                    position += length
                    is_boundary[position] = True
        return np.flatnonzero(is_boundary)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments. While merging, a token's first byte holds its ID and the rest -1."""
        data, offsets = to_ragged_bytes(fragments)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        for token, special_id in self._special.items():
            if (index := fragments.index(token.encode()).as_py()) >= 0:
                ids[offsets[index] : offsets[index + 1]] = -1
                ids[offsets[index]], lengths[index] = special_id, 1

        is_short = lengths <= _SHORT_FRAGMENT_LENGTH
        self._merge_together(ids, offsets[:-1][is_short], lengths[is_short])
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            ids[start:end] = self._merge_alone(ids[start:end].tolist())
        token_starts = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[token_starts].astype(np.int32), np.searchsorted(token_starts, offsets)
        )

    def _merge_together(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place. Each pass merges every unfinished fragment's leftmost min-rank pair."""
        positions = concat_ranges(starts, lengths)
        ranks = self._pair_ranks(ids[positions], ids[np.roll(positions, -1)])
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE_RANK
            left = best_pairs[has_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._joined[ranks[left]],
                -1,
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[has_merge] - 1
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            stale_pairs = np.concatenate([left - 1, left])
            next_positions = (
                positions.take(stale_pairs + 1, mode="wrap")
                if len(positions)
                else positions
            )
            ranks[stale_pairs] = self._pair_ranks(
                ids[positions[stale_pairs]], ids[next_positions]
            )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._n_ids + right
        indices = np.searchsorted(self._keys, pair_keys)
        return np.where(
            self._keys[indices] == pair_keys, self._ranks[indices], _NO_MERGE_RANK
        )

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Merge one fragment in ``O(n log n)`` using a min-heap and a doubly linked token list."""
        n = len(ids)
        prev_pos = list(range(-1, n))
        next_pos = list(range(1, n + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == n:
                return None
            return self._rank_of.get(ids[pos] * self._n_ids + ids[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(n) if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self._joined[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return ids


def decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each ID list to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    data, token_offsets = to_ragged_bytes(tokens.take(pc.if_else(in_vocab, ids, None)))
    n_ids = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = to_binary_array(data, token_offsets[lengths_to_offsets(n_ids)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
