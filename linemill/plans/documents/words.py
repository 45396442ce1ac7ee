"""Word, line and sentence tokenization of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import join_tokens, split_lines, split_sentences, tokenize
from linemill.operators.words import explode_sentences, explode_words, word_counts
from linemill.sinks.outputs import write_table
from linemill.sources.files import read_text
from linemill.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents, preserving case and punctuation."""
    return word_counts(read_table(spark, data_dir, "documents"), "text")


def count_words_from_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Count the words in a directory of text files."""
    counts = word_counts(read_text(spark, input_dir), "text")
    return write_table(counts, f"{output_dir}/word_counts")


def document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index with one row per word occurrence in each document."""
    return explode_words(read_table(spark, data_dir, "documents"), "text")


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document line and join its tokens with single spaces. Blank lines are kept."""
    lines = read_table(spark, data_dir, "documents").select(
        "doc_id", F.posexplode(split_lines("text")).alias("index", "line")
    )
    return lines.withColumn("words", tokenize("line")).select(
        "doc_id",
        (F.col("index") + 1).alias("line_no"),
        join_tokens("words").alias("tokens"),
        F.size("words").alias("n_tokens"),
    )


def document_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sentences on terminal punctuation."""
    documents = read_table(spark, data_dir, "documents")
    return explode_sentences(documents, "doc_id", split_sentences("text"))
