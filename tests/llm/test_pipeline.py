from collections import Counter
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linemill.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from linemill.llm.tables import SCHEMAS
from linemill.sinks.outputs import write_table
from linemill.sources.inline import create_local_dataframe
from tests.llm.corpus import generate_sentence, with_conflicting_columns, write_corpus

RANDOM = Random(1)
CLEAN_DOCS = {
    i: generate_sentence(RANDOM, 150, "ka" if i % 2 else "ol") for i in range(60)
}
CLEAN_DOCS[59] = generate_sentence(RANDOM, 30_000)
PASSAGE = generate_sentence(RANDOM, 52)
BEFORE = generate_sentence(RANDOM, 90)
AFTER = generate_sentence(RANDOM, 90)
REJECTED_DOCS = {100: None, 101: "", 102: "12 34 !!", 103: "qqq xxx zzz"}
DUPLICATE_DOCS = {
    110: CLEAN_DOCS[1],
    111: CLEAN_DOCS[3].upper(),
    112: CLEAN_DOCS[5] + " Mone.",
}
SHARED_PASSAGE_DOCS = {
    120: f"{BEFORE}\n{PASSAGE}",
    121: f"{PASSAGE} {AFTER}",
    122: PASSAGE,
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs = [
        (i, text, "ka" if i % 2 else "ol", f"s{i % 3}", len(text))
        for i, text in CLEAN_DOCS.items()
    ]
    docs += [
        (i, text, None, None, None)
        for i, text in (REJECTED_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items()
    ]
    df = create_local_dataframe(spark, [*docs, docs[0]], SCHEMAS["documents"])
    schema = df.dtypes
    output_dir = tmp_path_factory.mktemp("stages")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == schema
        input_df = with_conflicting_columns(
            df, "score", "component_id", "spans", "size", "copies", "ids"
        )
        df = write_table(
            stage(spark, input_df, str(output_dir)), str(output_dir / name)
        )
        results[name] = df.collect()
    return results


def test_language_id_rejects_only_documents_without_a_known_language(stages):
    languages = {row.doc_id: row.lang for row in stages["language_id"]}
    assert set(languages) == {*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS}
    assert languages[120] == "ka"


def test_jaccard_join_keeps_one_document_per_duplicate_group(stages):
    assert sorted(row.doc_id for row in stages["jaccard_join"]) == [
        *CLEAN_DOCS,
        *SHARED_PASSAGE_DOCS,
    ]


def test_suffix_dedup_removes_repeated_passages_and_preserves_clean_documents(stages):
    texts = {row.doc_id: row.text for row in stages["suffix_dedup"]}
    assert texts == CLEAN_DOCS | {120: f"{BEFORE}\n", 121: f" {AFTER}"}
    assert all(row.n_chars == len(row.text) for row in stages["suffix_dedup"])


def test_source_mix_samples_whole_documents_at_most_twice(stages):
    row_counts = Counter(stages["source_mix"])
    assert set(row_counts) <= set(stages["suffix_dedup"]) and set(
        row_counts.values()
    ) == {1, 2}


def test_token_ids_decode_to_source_mix_documents(stages):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = [
        (row.doc_id, tokenizer.decode(row.ids)) for row in stages["bpe_encoding"]
    ]
    assert sorted(decoded) == sorted(
        (row.doc_id, row.text) for row in stages["source_mix"]
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = [(1, "word", None, None, None), (2, "42", None, None, None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_local_dataframe(spark, docs, SCHEMAS["documents"]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, documents=[]))
    assert (
        result.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and result.isEmpty()
    )
