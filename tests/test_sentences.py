"""Tests for the sentence model, trained on a synthetic corpus and evaluated on held-out texts."""

from random import Random

import pytest
from pyspark.sql import functions as F

from linemill.functions.text import split_sentences
from linemill.models.sentences import ABBREVIATION, SentenceModel
from linemill.operators import word_map
from linemill.plans.comments.cleaning import comment_sentences_by_model
from linemill.plans.comments.records import comment_records
from linemill.sources.inline import create_local_dataframe
from linemill.workspace import checkpoint
from tests.compare import get_query_plan, rows, values

SENTENCE_STARTERS = "the we this it they".split()
WORDS = (
    SENTENCE_STARTERS
    + "saw a cat go to town garden letter morning river slowly painted window".split()
)
PHRASES = [
    "Dr. Alder",
    "Mrs. Birch",
    "e.g. bread",
    "etc. and",
    "J. Cedar",
    "well... maybe",
    "3.5",
]


def generate_texts(seed, n):
    rng = Random(seed)

    def generate_sentence():
        words = rng.choices(WORDS, k=rng.randint(4, 12))
        if rng.random() < 0.5:
            words.insert(rng.randrange(len(words)), rng.choice(PHRASES))
        ending = rng.choice([".", ".", ".", "!", "?", '."', " etc.", "..."])
        return " ".join([rng.choice(SENTENCE_STARTERS).capitalize(), *words]) + ending

    return [[generate_sentence() for _ in range(rng.randint(1, 5))] for _ in range(n)]


def frame(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


@pytest.fixture(scope="module")
def model(spark):
    return SentenceModel.fit(frame(spark, map(" ".join, generate_texts(0, 500))))


def test_abbreviations_are_exactly_the_words_always_followed_by_period(model):
    abbreviations = rows(model.table.filter(F.col("role") == ABBREVIATION), "word")
    assert abbreviations == [("dr",), ("e.g",), ("etc",), ("j",), ("mrs",)]


def test_model_outperforms_punctuation_baseline_on_held_out_texts(spark, model):
    expected = generate_texts(1, 300)
    texts_df = frame(spark, map(" ".join, expected))

    def accuracy(split_df):
        return (
            sum(a == b for a, b in zip(values(split_df, "sentences", "id"), expected))
            / 300
        )

    assert accuracy(model.split(texts_df, "id")) >= 0.98
    assert accuracy(texts_df.withColumn("sentences", split_sentences("text"))) < 0.5


def test_inner_whitespace_is_preserved_and_blank_texts_have_no_sentences(spark, model):
    texts = [" We\tsaw Dr.\u00a0Alder.\n\nIt rained ", "unheard. words", " ", None]
    assert values(model.split(frame(spark, texts), "id"), "sentences", "id") == [
        ["We\tsaw Dr.\u00a0Alder.", "It rained"],
        ["unheard.", "words"],
        [],
        None,
    ]


def test_lowercase_initial_does_not_end_sentence(spark, model):
    split_df = model.split(frame(spark, ["i met k. smith today. We left."]), "id")
    assert values(split_df, "sentences", "id") == [
        ["i met k. smith today.", "We left."]
    ]


def test_rare_sentence_starter_is_learned_from_large_corpus(spark):
    corpus_df = frame(
        spark, ["Zorb went home."] * 6 + ["unrelated words " * 500] * 1000
    )
    split_df = SentenceModel.fit(corpus_df).split(
        frame(spark, ["we waited... Zorb went home."]), "id"
    )
    assert values(split_df, "sentences", "id") == [["we waited...", "Zorb went home."]]


@pytest.mark.parametrize(("limit", "joined"), [(8, False), (2, True)])
def test_split_joins_only_when_required_starters_exceed_inline_limit(
    spark, model, monkeypatch, limit, joined
):
    texts_df = checkpoint(
        frame(spark, [*map(" ".join, generate_texts(2, 100)), " ", None])
    )
    monkeypatch.setattr(word_map, "INLINE_ROWS", limit)
    assert model.table.filter(F.col("role") != ABBREVIATION).count() > limit
    split_df = SentenceModel(model.table).split(texts_df, "id")
    assert ("Exchange" in get_query_plan(split_df)) == joined
    assert values(split_df, "sentences", "id") == values(
        model.split(texts_df, "id"), "sentences", "id"
    )


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_sentence_splitting_preserves_comment_words(spark, request, data):
    data_dir = request.getfixturevalue(data)
    words_by_line = {}
    for line_id, _, sentence, n_words in rows(
        comment_sentences_by_model(spark, data_dir)
    ):
        assert sentence == sentence.strip() and n_words == len(sentence.split()) > 0
        words_by_line.setdefault(line_id, []).extend(sentence.split())
    texts = rows(comment_records(spark, data_dir), "line_id", "text")
    assert words_by_line == {
        line_id: text.split() for line_id, text in texts if text.strip()
    }
