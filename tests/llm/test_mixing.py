from collections import Counter
from random import Random

import pytest

from linemill.llm.mixing import apply_mix, count_words, plan_mix, prose_ratio
from linemill.llm.queries import source_mix
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import make_text_df, with_conflicting_columns, write_corpus

DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_word_count_and_prose_ratio_on_edge_case_texts(spark):
    docs = make_text_df(spark, [None, "", " \n", "a\x0bb c", "ab#1", "word " * 300_000])
    metrics = rows(docs.select("doc_id", count_words("text"), prose_ratio("text")))
    assert [row[1:] for row in metrics] == [
        (0, 0),
        (0, 0),
        (0, 1),
        (2, 1),
        (1, 0.5),
        (300_000, 1),
    ]


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, many_tasks, tmp_path
):
    rng = Random(1)
    counts = {"B": 30, "a": 900, "b": 120, "empty": 0, "z": 200, "é": 300, None: 400}
    docs = [
        (source, "w " * rng.randint(0, 60))
        for source, n in counts.items()
        for _ in range(n)
    ]
    records = [
        (i, text, None, source, None)
        for i, (source, text) in enumerate([*docs, ("empty", None)])
    ]
    mix = source_mix(spark, write_corpus(spark, tmp_path, documents=records)).collect()
    assert sorted(row.doc_id for row in mix) == list(range(len(records)))

    sizes = {
        source: sum(len(text) // 2 for s, text in docs if s == source)
        for source in counts
    }
    targets = reference_targets(sizes, dict(zip(counts, [3, 1, 2] * 3)), 1.5, 2)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 30
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}


def test_sampling_is_quality_weighted_and_deterministic_per_seed(spark, many_tasks):
    qualities = [4.0, 1.0, 0.0, None, float("nan")]
    docs = create_local_dataframe(
        spark, [(i, "s", 1, qualities[i % 5]) for i in range(20_000)], DOCUMENT_SCHEMA
    )
    weights = create_local_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA)

    def sample(df, seed):
        return rows(plan_mix(df, weights, 0.05, 1, seed).filter("copies = 1"), "doc_id")

    sampled = sample(docs, 0)
    quality_counts = Counter(doc_id % 5 for (doc_id,) in sampled)
    assert len(sampled) == 1000 and set(quality_counts) == {0, 1}
    assert 3 < quality_counts[0] / quality_counts[1] < 4.6
    assert sample(docs.repartition(3), 0) == sampled != sample(docs, 1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    duplicates = [(1, "a", 10, 1.0)] * 2
    docs = [
        *duplicates,
        (None, "a", None, None),
        (2, "a", -5, 1.0),
        (3, "unlisted", 20, 1.0),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, docs, DOCUMENT_SCHEMA),
        "key",
        "weight",
        "target",
        "copies",
    )
    weights = create_local_dataframe(
        spark, [("a", 1.0), ("a", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(df, weights, budget=0.75, max_epochs=3)
    assert rows(plan.filter("size > 0"), "doc_id", "target", "copies") == [
        (1, 30.0, 1),
        (1, 30.0, 2),
        (3, 0.0, 0),
    ]
    assert plan.count() == 5
    mixed_df = apply_mix(df.filter("size > 0").distinct(), plan)
    assert (
        mixed_df.columns == df.columns
        and rows(mixed_df, "doc_id", "copies") == [(1, "extra")] * 2
    )
