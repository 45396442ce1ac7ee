import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.jaccard_join import JaccardJoin
from linemill.llm.shingles import intersection_sizes, build_shingle_sets
from linemill.operators import joins
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    make_text_df,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def brute_force_clusters(
    texts: list[str | None], n_words: int, threshold: Fraction
) -> list[tuple]:
    sets = [shingles(text, n_words) for text in texts]
    component_ids, degrees = list(range(len(sets))), [0] * len(sets)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= threshold * (len(a) + len(b) - overlap):
            degrees[i] += 1
            degrees[j] += 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [(i, len(sets[i]), component_ids[i], degrees[i]) for i in range(len(sets))]


def generate_near_duplicates(rng: Random) -> list[str | None]:
    """Generate duplicates, suffixed copies, edit chains, shared passages and unrelated texts."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "É", "é"]
    passage = generate_sentence(rng, 60)
    for size in (4, 12, 20, 21, 22, 30, 40, 60, 100, 300):
        original = edited = words(rng, size)
        texts += [" ".join([*original, f"stamp{size}-{n}"]) for n in range(5)]
        texts += [
            f"{passage} {generate_sentence(rng, size)}",
            generate_sentence(rng, size),
        ]
        for _ in range(25):
            edited = list(rng.choice([edited, edited, original]))
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(1, 2)
            )
            texts += [" ".join(edited)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ\x00 \n ", max_size=30), max_size=6),
    st.integers(1, 4),
)
def test_hashed_shingle_intersection_sizes_match_reference(texts, n_words):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), n_words)
    sets = pa.array([hashes[a:b] for a, b in pairwise(offsets)], pa.list_(pa.int64()))
    expected = [
        [len(shingles(a, n_words) & shingles(b, n_words)) for b in texts] for a in texts
    ]
    assert intersection_sizes(sets, sets).tolist() == expected


@pytest.mark.parametrize(
    ("n_words", "threshold", "block_shingles"),
    [(3, "0.9", 1 << 18), (5, "0.8", 400), (1, "0.5", 2000)],
)
def test_components_and_degrees_match_brute_force(
    spark, many_tasks, n_words, threshold, block_shingles
):
    texts = generate_near_duplicates(Random(n_words))
    docs = with_conflicting_columns(
        make_text_df(spark, texts), "shingles", "n_shingles", "variant", "count"
    )
    result = JaccardJoin(n_words, float(threshold), block_shingles).components(docs)
    assert rows(result) == brute_force_clusters(texts, n_words, Fraction(threshold))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def range_text(start: int, end: int) -> str:
        return " ".join(map(str, range(start, end)))

    at_threshold = [range_text(0, 9), range_text(0, 10)]
    below_threshold = [range_text(20, 28), range_text(20, 29)]
    long_pair = [range_text(100, 90_100), range_text(100, 100_100)]
    same_prefix = f"{range_text(100, 80_000)} {range_text(200_000, 220_000)}"
    docs = make_text_df(
        spark, [*at_threshold, *below_threshold, *long_pair, same_prefix]
    )
    result = rows(JaccardJoin(1, 0.9).components(docs), "doc_id", "component_id")
    assert [component for _, component in result] == [0, 0, 2, 3, 4, 4, 6]


def test_salted_join_handles_large_duplicate_group(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rng = Random(4)
    original = generate_sentence(rng, 80)
    texts = [original] * 100 + [f"{original} Edited."] * 2 + [None] * 30
    texts += [generate_sentence(rng, 30) for _ in range(100)]
    rng.shuffle(texts)
    result = JaccardJoin().components(make_text_df(spark, texts))
    assert rows(result) == brute_force_clusters(texts, 5, Fraction("0.8"))


def test_deduplicate_keeps_one_row_per_component(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "a b"),
        (3, "z"),
        (4, None),
        (5, None),
        (None, "x"),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, docs, "doc_id long, text string"),
        "component_id",
        "row",
    )
    deduplicated_df = JaccardJoin().deduplicate(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (3, "z"),
        (4, None),
        (5, None),
    ]


@pytest.mark.parametrize(
    "options", [{"n_words": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        JaccardJoin(**options)
