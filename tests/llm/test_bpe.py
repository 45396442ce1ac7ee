from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm import word_cache
from linemill.llm.bpe import BytePairCodec
from linemill.llm.byte_pairs import BytePairEncoder, decode, parse_vocabulary
from linemill.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    resolve_tokenizer_path,
)
from linemill.llm.tables import read_corpus_table
from linemill.llm.word_cache import WordCache
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text_df, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"ab1 .,'\n\t=é中 ́🙂",
    " the",
    "'s",
    "'ll",
    "ing",
    "  ",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return parse_vocabulary(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BytePairEncoder(**vocabulary)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(TEXTS)
@example(["\n\n", "0"])
@example(["\n\n<|endoftext|>"])
def test_encode_matches_reference_with_and_without_word_cache(library, encoder, texts):
    expected = [reference_token_ids(library, text) for text in texts]
    batch = pa.array(texts, pa.string())
    assert encoder.encode(batch).to_pylist() == expected
    assert WordCache(encoder.encode).encode(batch).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_for_arbitrary_ids(library, vocabulary, ids):
    decoded = decode(vocabulary["tokens"], pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_splits_words_only_at_byte_pairs_absent_from_vocabulary(vocabulary, encoder):
    word = "thejqxzthing日本語".encode()
    tokens = vocabulary["tokens"].to_pylist()
    split_points = [
        i
        for i in range(1, len(word))
        if not any(word[i - 1 : i + 1] in t for t in tokens)
    ]
    assert split_points
    assert encoder.fragment_offsets(pa.array([word.decode()])).tolist() == [
        0,
        *split_points,
        len(word),
    ]


def test_encode_is_correct_after_cache_eviction(library, encoder, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100)
    cache = WordCache(encoder.encode)
    for text in EDGE_CASE_TEXTS * 2:
        assert cache.encode(pa.array([text], pa.string())).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library):
    texts = [*EDGE_CASE_TEXTS, "".join(Random(1).choices("etaoin", k=200_000))]
    docs = with_conflicting_columns(make_text_df(spark, texts), "ids")
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded = docs.union(docs).withColumn("ids", codec.encode("text"))
    expected = [
        (i, reference_token_ids(library, text), text or "")
        for i, text in enumerate(texts)
    ]
    assert rows(encoded.select("doc_id", "ids", codec.decode("ids"))) == sorted(
        expected * 2
    )

    invalid_ids_df = create_local_dataframe(
        spark, [(None,), ([None, -1, 64, 99_999],)], "ids array<int>"
    )
    assert rows(invalid_ids_df.select(codec.decode("ids"))) == [("",), ("a",)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_digests_match_reference_on_sample_data(spark, library, small_data):
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = np.array(reference_token_ids(library, text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert rows(bpe_round_trip(spark, small_data)) == expected
