"""Pipeline from raw documents to training token IDs: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.bpe import BytePairCodec
from linemill.llm.jaccard_join import JaccardJoin
from linemill.llm.language_id import LanguageIdentifier
from linemill.llm.mixing import apply_mix
from linemill.llm.queries import (
    BYTE_TOKENIZER,
    plan_standard_mix,
    resolve_tokenizer_path,
)
from linemill.llm.scratch import ScratchDirectory
from linemill.llm.substring_dedup import remove_duplicate_substrings
from linemill.llm.tables import read_corpus_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.01
MIN_PASSAGE_WORDS = 50
PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or a language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own labels, and its predictions fill in missing labels.
    If there are no labels to train on, only documents with no letters are dropped.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    accepted_df = identifier.predict(docs).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(n_words=5, threshold=0.8).deduplicate(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 50 words and 200 bytes; drop documents left blank."""
    deduped_df = remove_duplicate_substrings(
        docs.select(*COLUMNS), PASSAGE_BYTES, MIN_PASSAGE_WORDS
    )
    is_unchanged = F.size("spans") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    filtered_df = deduped_df.filter(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return filtered_df.withColumns(updated_columns).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target in the mix."""
    return apply_mix(docs.select(*COLUMNS), plan_standard_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's text as BPE token IDs."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = docs.select(
        "doc_id", "lang", "source", codec.encode("text").alias("ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    with ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(last_stage(spark, docs, sf_dir))
