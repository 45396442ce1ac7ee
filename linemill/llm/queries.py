"""Queries that run the operators on the tables in a data directory, with production settings."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.arrays import to_ragged_values
from linemill.llm.bpe import BytePairCodec
from linemill.llm.html_extraction import extract_main_text
from linemill.llm.jaccard_join import JaccardJoin
from linemill.llm.kd_search import quantize, top_inner_products
from linemill.llm.language_id import LanguageIdentifier
from linemill.llm.mixing import count_words, plan_mix, prose_ratio
from linemill.llm.nearest_neighbours import NeighbourIndex
from linemill.llm.substring_dedup import remove_duplicate_substrings
from linemill.llm.tables import read_corpus_table
from linemill.llm.token_files import read_token_files, write_token_files
from linemill.operators.ordering import with_row_number
from linemill.workspace import new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    identifier = LanguageIdentifier.fit(docs.filter("not held_out"))
    predictions = identifier.predict(docs.select("doc_id", "held_out", "text"))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edges in the near-duplicate graph.

    An edge joins documents whose 3-word shingles have a Jaccard similarity of at least 0.9.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(n_words=3, threshold=0.9).components(docs)


def packed_token_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token files and read back each one's offset, length and checksum."""
    directory = output_dir or new_temp_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, directory, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    return read_token_files(spark, directory, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with at most two copies of any document.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by name with nulls last.
    """
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "n"
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("n") % len(SOURCE_WEIGHTS)).cast("int")]
    scored_docs = docs.withColumns(
        {"size": count_words("text"), "quality": prose_ratio("text")}
    )
    return plan_mix(
        scored_docs, sources.withColumn("weight", weight), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under :func:`plan_standard_mix`."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by inner product for every 50th vector, quantizing inputs to 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize("embedding", 256))
    return top_inner_products(vectors, _sample_query_vectors(vectors, 50), k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors, k=10).search(
        _sample_query_vectors(vectors, 100)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document stats and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=400
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _sample_query_vectors(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.filter(F.col("vec_id") % n == 0).withColumnRenamed(
        "vec_id", "query_id"
    )


def _sha256_of_ids(id_lists: pa.Array) -> pa.Array:
    ids, offsets = to_ragged_values(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets.tolist())]
    )
