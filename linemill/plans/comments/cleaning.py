"""Text cleaning for labelled comments, with diagnostics for the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import (
    join_tokens,
    flatten_sentence_words,
    split_sentences,
    strip_punctuation,
)
from linemill.models.sentences import SentenceModel
from linemill.operators.cleaning import TextCleaner, clean_text_columns
from linemill.operators.lemmas import build_lemma_table
from linemill.operators.projection import explode_once
from linemill.operators.words import explode_sentences
from linemill.plans.comments.records import check_comments, comment_records
from linemill.sinks.outputs import write_outputs, write_table
from linemill.sources.files import read_lines
from linemill.sources.lexicon import read_lexicon
from linemill.sources.tables import read_table
from linemill.workspace import new_temp_path


def cleaned_comments(
    spark: SparkSession, data_dir: str, in_batches: bool = False
) -> DataFrame:
    """Return the stored records with their text replaced by a ``lemmas`` array."""
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    return cleaner.clean(
        comment_records(spark, data_dir), "line_id", in_batches=in_batches
    )


def clean_comments(
    lines: DataFrame, cleaner: TextCleaner, output_dir: str
) -> DataFrame:
    """Return the cleaned text of every valid record, even if empty, and write ``quarantine``."""
    validated = check_comments(lines).stored()
    write_outputs(output_dir, quarantine=validated.rejects)
    return cleaner.clean(validated.records, "line_id").select(
        "line_id", *clean_text_columns()
    )


def comment_text_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Lowercase the stored comments, remove stop words and punctuation, and lemmatize nouns."""
    return clean_comments(
        read_table(spark, data_dir, "comment_lines"),
        TextCleaner(*read_lexicon(spark, data_dir)),
        output_dir or new_temp_path(spark, "comment-cleaning"),
    )


def clean_comments_from_files(
    spark: SparkSession, input_dir: str, lexicon_dir: str, output_dir: str
) -> DataFrame:
    """Clean the text in a directory of labelled comment files."""
    cleaner = TextCleaner(*read_lexicon(spark, lexicon_dir))
    cleaned = clean_comments(read_lines(spark, input_dir), cleaner, output_dir)
    return write_table(cleaned, f"{output_dir}/clean_comments")


def comment_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's text after every cleaning step, to debug dropped or changed words."""
    cleaner = TextCleaner(*read_lexicon(spark, data_dir))
    joined_words = join_tokens("words")
    return (
        comment_records(spark, data_dir)
        .select("line_id", split_sentences(F.lower("text")).alias("sentences"))
        .withColumn("n_sentences", F.size("sentences"))
        .withColumn("words", flatten_sentence_words("sentences"))
        .withColumn("lower_case", joined_words)
        .transform(cleaner.remove_stop_words, "line_id")
        .withColumn("without_stop_words", joined_words)
        .withColumn("words", strip_punctuation("words"))
        .withColumn("without_punctuation", joined_words)
        .transform(cleaner.lemmatize, "line_id")
        .withColumn("lemmatized", joined_words)
        .drop("sentences", "words")
    )


def comment_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word form in the comments with its count, lemma and lemma origin.

    The proportion with origin ``unknown`` shows how much of the text the dictionary does not cover.
    """
    lexicon = read_lexicon(spark, data_dir)
    forms = TextCleaner(lexicon.stop_words).word_forms(
        comment_records(spark, data_dir), "line_id"
    )
    counts = explode_once(forms, "words", "form").groupBy("form").count()
    return counts.join(build_lemma_table(lexicon.noun_forms), "form", "left").select(
        "form",
        F.coalesce("lemma", "form").alias("lemma"),
        F.coalesce("origin", F.lit("unknown")).alias("origin"),
        F.col("count").alias("n"),
    )


def comment_sentences_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each comment into sentences using a sentence boundary model fitted on the comments."""
    texts = comment_records(spark, data_dir).select("line_id", "text")
    segmented = SentenceModel.fit(texts).split(texts, "line_id")
    return explode_sentences(segmented, "line_id", F.col("sentences"))
