import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.arrays import to_ragged_bytes
from linemill.llm.queries import repeated_passages
from linemill.llm.substring_dedup import (
    _extract_candidate_runs,
    _emit_prefix_hashes,
    remove_duplicate_substrings,
)
from linemill.llm.suffix_sort import SuffixRuns, merge_spans, multikey_quicksort
from linemill.llm.tables import read_corpus_table
from linemill.sources.inline import create_local_dataframe
from tests.compare import get_query_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    make_text_df,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 63])


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and remaining bytes for each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def corpus(rng: Random, length: int) -> list[str | None]:
    """Generate texts that exercise substring deduplication.

    Includes exact duplicates, slices of one very frequent passage, periodic texts and
    repeated substrings whose size is close to the ``length`` threshold.
    """
    passage = generate_sentence(rng, length // 2, "ol")
    duplicate = generate_sentence(rng, length)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
        "x" * length,
        "y" * (length + 1),
        "häh " * length,
    ]
    for _ in range(150):
        start = rng.choice([0, rng.randrange(len(passage))])
        substring = passage[start : start + rng.randrange(3 * length)]
        texts.append(
            generate_sentence(rng, rng.randrange(40))
            + substring
            + generate_sentence(rng, rng.randrange(40))
        )
    for size in (length - 1, length, length + 1):
        for _ in range(8):
            repeat = generate_sentence(rng, length)[:size]
            texts += [
                f"{generate_sentence(rng, 30)}<{repeat}>",
                f"[{repeat}]{generate_sentence(rng, 30)}",
            ]
        repeat = generate_sentence(rng, length)[:size]
        texts.append(f"{repeat}é{generate_sentence(rng, 5)}{repeat}è")
    text_to_split = generate_sentence(rng, length)[: length + 8]
    return [
        *texts,
        text_to_split,
        text_to_split[: length // 2],
        text_to_split[length // 2 :],
    ]


@settings(deadline=None)
@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=5).map(b"".join)))
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    data, offsets = to_ragged_bytes(pa.array(strings, pa.binary()))
    ranks = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=70), min_size=1, max_size=6), st.integers(1, 26))
def test_single_bucket_repeats_match_brute_force(texts, length):
    data, offsets = to_ragged_bytes(pa.array(texts))
    text_indices, starts, ends = merge_spans(
        offsets, *SuffixRuns.of_texts(data, offsets, length).repeats()
    )
    expected = [
        (i, *span)
        for i, (spans, _) in enumerate(brute_force_dedup(texts, length))
        for span in spans
    ]
    assert (
        list(
            zip(
                text_indices,
                starts - offsets[text_indices],
                ends - offsets[text_indices],
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 4 << 20), (400, 4000), (30, 300)]
)
def test_spans_match_brute_force_regardless_of_bucket_boundaries(
    spark, many_tasks, length, bucket_bytes
):
    texts = corpus(Random(length), length)
    deduped_df = remove_duplicate_substrings(
        make_text_df(spark, texts), length, bucket_bytes=bucket_bytes
    )
    assert rows(deduped_df, "doc_id", "spans", "kept", "kept_text") == [
        (doc_id, spans, kept_bytes, kept_bytes.decode(errors="ignore"))
        for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, length))
    ]


def test_finds_duplicates_throughout_very_long_text(spark):
    body = "".join(Random(1).choices("abcdefghij", k=5_000_000))
    expected_spans = [(0, 400), (2_097_000, 2_097_500), (4_999_500, 5_000_000)]
    docs_df = make_text_df(
        spark, [body, "|".join(body[start:end] for start, end in expected_spans)]
    )
    assert rows(remove_duplicate_substrings(docs_df).filter("doc_id = 0"), "spans") == [
        (expected_spans,)
    ]


def test_task_memory_is_bounded_for_single_repeated_character():
    # Synthetic text in which every suffix forms a separate run.
    text_columns = {"text_key": [b"key"], "text": ["=" * 1_000_000]}
    prefix_hashes = pa.Table.from_batches(
        _emit_prefix_hashes([pa.record_batch(text_columns)], 400)
    )
    assert sum(prefix_hashes["n_runs"].to_pylist()) == 1_000_000 - 399
    candidate_columns = {
        "has_copy": [False],
        "lead_hashes": [prefix_hashes["lead_hash"].unique().to_pylist()],
    }
    tracemalloc.start()
    try:
        runs = pa.Table.from_batches(
            _extract_candidate_runs(
                [pa.record_batch(text_columns | candidate_columns)], 400
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 << 20
    spans = runs.filter(runs["bytes"].is_null())
    bounds = (spans[name].to_numpy() for name in ("start", "end"))
    assert list(zip(*merge_spans(np.array([0, 1_000_000]), *bounds))) == [
        (0, 0, 1_000_000)
    ]


def test_finds_duplicates_separated_by_long_padding(spark):
    # Synthetic texts whose padding contains more runs than a task processes in one batch.
    rng = Random(2)
    repeated = generate_sentence(rng, 100)
    shared = generate_sentence(rng, 100)
    texts = [
        f"{repeated}<{'=' * 150_000}>{repeated}|{shared}{generate_sentence(rng, 100)}",
        f"[{shared}]",
    ]
    assert rows(
        remove_duplicate_substrings(make_text_df(spark, texts)),
        "doc_id",
        "spans",
        "kept",
    ) == [
        (doc_id, spans, kept_bytes)
        for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, 400))
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = [(1, "long enough"), (1, "long enough"), (None, "short"), (None, "short")]
    docs_df = create_local_dataframe(spark, docs, "doc_id long, text string")
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(
            docs_df, "text_key", "repeats", "spans", "kept", "start"
        ),
        8,
    )
    assert get_query_plan(deduped_df.filter("size(spans) = 0")).count("cut(") == 1
    assert rows(deduped_df, "doc_id", "kept_text", "text_key", "repeats") == [
        *[(None, "short", "extra", "extra")] * 2,
        *[(1, "", "extra", "extra")] * 2,
    ]


def test_keeps_duplicate_spans_below_min_words(spark):
    docs_df = make_text_df(
        spark,
        ["1one two three2", "3one two three4", "5two longwords6", "7two longwords8"],
    )
    deduped_rows = rows(
        remove_duplicate_substrings(docs_df, 10, min_words=3), "doc_id", "kept_text"
    )
    assert [text for _, text in deduped_rows] == [
        "12",
        "34",
        "5two longwords6",
        "7two longwords8",
    ]


def test_digests_match_brute_force_on_sample_data(spark, small_data):
    docs = rows(read_corpus_table(spark, small_data, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, brute_force_dedup([text for _, text in docs], 400)
        )
    ]
    assert rows(repeated_passages(spark, small_data)) == expected
