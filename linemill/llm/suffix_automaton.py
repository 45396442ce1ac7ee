"""Byte-level suffix automata and vectorised cross-parsing of texts against them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from linemill.llm.arrays import concat_ranges

STRIP_BYTES = 512
"""Size of the chunks that are parsed in lockstep. A phrase never crosses a chunk boundary."""


def build_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton of ``text`` and return its ``(state, byte, next state)`` edges.

    State 0 is the initial state. A text of ``n`` bytes needs under ``2n`` states and ``3n`` edges.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last_state = last_state, add_state({}, 0, max_lengths[last_state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last_state] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[target] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text against each automaton.

    A byte outside the automaton's alphabet counts as one phrase. Only one automaton is expanded
    into a dense transition table at a time, so memory does not grow with the number of automata.
    """
    n_chunks = -(-np.diff(offsets) // STRIP_BYTES)
    text_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = offsets[text_idx] + STRIP_BYTES * concat_ranges(0, n_chunks)
    lengths = np.minimum(offsets[text_idx + 1] - starts, STRIP_BYTES)
    longest_first = np.argsort(-lengths, kind="stable")
    text_idx, starts, lengths = (
        text_idx[longest_first],
        starts[longest_first],
        lengths[longest_first],
    )
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    bytes_by_position = [
        data[starts[:n] + position] for position, n in enumerate(n_active)
    ]

    counts = np.zeros((len(n_chunks), len(automata)), np.int64)
    for automaton_idx, edges in enumerate(automata):
        table, byte_to_column, start_offset = _build_transition_table(edges)
        row_offsets = np.full(len(text_idx), start_offset, np.int32)
        phrase_counts = np.zeros(len(text_idx), np.int32)
        for input_bytes in bytes_by_position:
            transitions = table.take(
                row_offsets[: len(input_bytes)] + byte_to_column.take(input_bytes)
            )
            phrase_counts[: len(input_bytes)] += transitions & 1
            row_offsets = transitions >> 1
        counts[:, automaton_idx] = np.bincount(text_idx, phrase_counts, len(n_chunks))
    return counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the flat transition table, the byte-to-column mapping and the start row's offset.

    Each entry is twice the offset of the next row, plus one if the match failed and the byte starts
    a new phrase. The last row is a state with no matches: parsing starts there, and bytes outside
    the alphabet transition to it.
    """
    sources, labels, targets = edges.T
    alphabet = np.unique(labels)
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[alphabet] = np.arange(1, len(alphabet) + 1)
    n_columns = len(alphabet) + 1
    no_match_state = int(targets.max(initial=0)) + 1

    restart_states = np.full(n_columns, no_match_state, np.int32)
    restart_states[byte_to_column[labels[sources == 0]]] = targets[sources == 0]
    table = np.tile(2 * n_columns * restart_states + 1, no_match_state + 1)
    table[sources * n_columns + byte_to_column[labels]] = 2 * n_columns * targets
    return table, byte_to_column, no_match_state * n_columns
