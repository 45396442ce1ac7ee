import sys

import pytest

from linemill.operators import joins, word_map
from linemill.operators.cleaning import TextCleaner
from linemill.operators.lemmas import build_lemma_table
from linemill.sources.inline import create_local_dataframe
from linemill.sources.lexicon import read_lexicon
from linemill.workspace import checkpoint
from tests.compare import get_query_plan, rows, values

CLEANING_CASES = {
    "the the, x-ray -- x-ray": "the xray xray",
    "Cars GEESE zzzs": "car goose zzzs",
    "Don't dont I": "dont i",
    "leaves flies men glasses": "leaf fly man glass",
    "carss boxes axes": "carss boxes ax",
    "the of": "",
    None: "",
}


def clean(spark, data_dir):
    texts_df = checkpoint(
        create_local_dataframe(spark, enumerate(CLEANING_CASES), "id int, text string")
    )
    return TextCleaner(*read_lexicon(spark, data_dir)).clean(texts_df, "id")


def test_small_lexicon_avoids_shuffle(spark, odd_data):
    cleaned_df = clean(spark, odd_data)
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert values(cleaned_df, "lemmas", "id") == [
        text.split() for text in CLEANING_CASES.values()
    ]


@pytest.mark.parametrize("limit", ["INLINE_ROWS", "INLINE_BYTES"])
def test_large_lexicon_uses_sort_merge_join_with_same_result(
    spark, odd_data, monkeypatch, limit
):
    monkeypatch.setattr(word_map, limit, 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    cleaned_df = clean(spark, odd_data)
    assert "SortMergeJoin" in get_query_plan(cleaned_df)
    assert values(cleaned_df, "lemmas", "id") == [
        text.split() for text in CLEANING_CASES.values()
    ]


@pytest.mark.parametrize("inline_rows", [2, word_map.INLINE_ROWS])
def test_batched_cleaning_supports_any_lexicon_size(
    spark, odd_data, monkeypatch, inline_rows
):
    monkeypatch.setattr(word_map, "INLINE_ROWS", inline_rows)
    texts_df = checkpoint(
        create_local_dataframe(spark, enumerate(CLEANING_CASES), "id int, text string")
    )
    cleaned_df = TextCleaner(*read_lexicon(spark, odd_data)).clean(
        texts_df, "id", in_batches=True
    )
    assert values(cleaned_df, "lemmas", "id") == [
        text.split() for text in CLEANING_CASES.values()
    ]


def test_batched_cleaning_matches_row_wise_cleaning_for_all_characters(spark, odd_data):
    # Synthetic input: every character inside a word, and every whitespace character at both ends.
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        " ".join(f"a{c}s" for c in chars[i : i + 5000])
        for i in range(0, len(chars), 5000)
    ]
    texts += [f"{c}The{c}{c}Cars{c}ΟΔΟΣ{c}" for c in chars if c.isspace()] + [
        "",
        " ",
        None,
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "id int, text string")
    cleaner = TextCleaner(*read_lexicon(spark, odd_data))
    batched_df = cleaner.clean(texts_df, "id", in_batches=True)
    assert "regexp_extract_all" not in get_query_plan(batched_df)
    assert rows(batched_df) == rows(cleaner.clean(texts_df, "id"))


def test_lemma_table_records_origin_of_each_lemma(spark, odd_data):
    lemma_rows = rows(build_lemma_table(read_lexicon(spark, odd_data).noun_forms))
    lemmas = {form: (lemma, origin) for form, lemma, origin in lemma_rows}
    assert len(lemmas) == len(lemma_rows)
    assert lemmas["fly"] == ("fly", "noun")
    assert lemmas["axes"] == ("ax", "irregular")
    assert lemmas["glasses"] == ("glass", "ending")
    assert "boxes" not in lemmas
