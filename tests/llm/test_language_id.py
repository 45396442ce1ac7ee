import zlib
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm import language_id
from linemill.llm.arrays import to_ragged_bytes
from linemill.llm.language_id import LanguageIdentifier
from linemill.llm.queries import document_languages
from linemill.llm.suffix_automaton import STRIP_BYTES, build_automaton, count_phrases
from linemill.llm.tables import read_corpus_table
from linemill.sources.inline import create_local_dataframe
from tests.compare import get_query_plan, rows, values
from tests.llm.corpus import (
    SYLLABLES,
    generate_sentence,
    make_text_df,
    with_conflicting_columns,
    write_corpus,
)

LABELLED_SCHEMA = "text string, lang string"


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    n_phrases = 0
    for offset in range(0, len(text), STRIP_BYTES):
        chunk = text[offset : offset + STRIP_BYTES]
        start = 0
        while start < len(chunk):
            end = start + 1
            while end < len(chunk) and chunk[start : end + 1] in sample:
                end += 1
            n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", max_size=40), max_size=5),
)
def test_phrase_counts_equal_greedy_longest_match_reference(sample, texts):
    texts = [*texts, "".join(texts) * 30]
    counts = count_phrases(
        *to_ragged_bytes(pa.array(texts)), [build_automaton(sample.encode())]
    )
    assert counts[:, 0].tolist() == [
        count_greedy_phrases(t.encode(), sample.encode()) for t in texts
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    sizes = {"ka": 400, "ol": 300, "ul": 20}
    labelled = [
        (generate_sentence(rng, 60, lang), lang)
        for lang, n in sizes.items()
        for _ in range(n)
    ]
    mislabelled = [(generate_sentence(rng, 60, "ol"), "ka")] * 400
    invalid = [
        (None, "xx"),
        ("", "xx"),
        ("12 34", "xx"),
        (generate_sentence(rng, 9), None),
    ]
    train_df = create_local_dataframe(
        spark, [*labelled, *mislabelled, *invalid, ("q", "zz")], LABELLED_SCHEMA
    )
    return LanguageIdentifier.fit(
        with_conflicting_columns(train_df, "draw", "passage", "position", "col")
    )


def test_classifies_unseen_texts_despite_class_imbalance_and_mislabelled_duplicates(
    spark, identifier
):
    assert identifier.languages == ["ka", "ol", "ul", "zz"]
    rng, expected = Random(2), list(SYLLABLES) * 50
    predictions = identifier.predict(
        make_text_df(spark, [generate_sentence(rng, 25, lang) for lang in expected])
    )
    assert values(predictions, "lang_pred", "doc_id") == expected
    assert all(0 < score < 1 for score in values(predictions, "score", "doc_id"))


def test_classifies_long_text_without_truncation(spark, identifier):
    rng = Random(3)
    text = generate_sentence(rng, 5_000, "ka") + generate_sentence(rng, 200_000, "ol")
    assert rows(identifier.predict(make_text_df(spark, [text])), "lang_pred") == [
        ("ol",)
    ]


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = make_text_df(spark, [None, "", " \n", "12 + 3 🙂"])
    predictions = identifier.predict(
        with_conflicting_columns(docs.union(docs), "lang_pred", "score", "other")
    )
    assert (
        rows(predictions, "lang_pred", "score", "bits_per_byte", "other")
        == [("und", 0.0, None, "extra")] * 8
    )


def test_filtering_predictions_evaluates_udf_once_without_shuffle(spark, identifier):
    plan = get_query_plan(
        identifier.predict(make_text_df(spark, ["ka"])).filter("score > 0")
    )
    assert plan.count("identify(") == 1 and "Exchange" not in plan


def test_breaks_ties_alphabetically(spark):
    tied_df = create_local_dataframe(
        spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    predictions = LanguageIdentifier.fit(tied_df).predict(tied_df)
    assert rows(predictions, "lang_pred", "score") == [("a", 0.0)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    predictions = untrained.predict(make_text_df(spark, ["ka"]))
    assert rows(predictions, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageIdentifier.fit(
            create_local_dataframe(
                spark, [("a", lang) for lang in "xyz"], LABELLED_SCHEMA
            )
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = Random(4)
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(40)]
    docs = [
        (i, generate_sentence(rng, 30), "ol" if is_held_out else "ka", "web", 0)
        for i, is_held_out in enumerate(held_out)
    ]
    predictions = document_languages(
        spark, write_corpus(spark, tmp_path, documents=docs)
    )
    assert rows(predictions, "doc_id", "held_out", "lang_pred") == [
        (doc_id, is_held_out, "ka") for doc_id, is_held_out in enumerate(held_out)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    predictions = document_languages(spark, sample_data).filter("held_out")
    pairs = rows(
        predictions.join(read_corpus_table(spark, sample_data, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(lang == predicted for lang, predicted in pairs) >= 0.98 * len(pairs) > 100
    )
