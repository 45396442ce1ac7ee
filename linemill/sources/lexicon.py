"""The stop word list and noun dictionary used for text cleaning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import first_word, tokenize
from linemill.sinks.outputs import write_table
from linemill.sources.files import read_text
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import SCHEMAS, scan_table, table_path


class Lexicon(NamedTuple):
    """Stop words ``(word)`` and a dictionary ``(word, base)`` of nouns and irregular forms."""

    stop_words: DataFrame
    noun_forms: DataFrame


def read_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Read the ``stop_words`` and ``noun_forms`` tables from a directory."""
    return Lexicon(*(scan_table(spark, folder, name) for name in Lexicon._fields))


def import_lexicon(
    spark: SparkSession,
    nouns_path: str,
    irregular_path: str,
    output_dir: str,
    stop_words_path: str | None = None,
) -> DataFrame:
    """Build the lexicon tables from plain-text word lists.

    Nouns and stop words are read from the first word of each line; blank and indented lines are
    treated as comments. Irregular forms are lines of ``form base [base ...]``. This is the format
    of WordNet's ``index.noun`` and ``noun.exc``. Stop words default to Spark's English list.
    """
    if stop_words_path is None:
        default_stop_words = [
            (word,) for word in StopWordsRemover.loadDefaultStopWords("english")
        ]
        stop_words = create_local_dataframe(
            spark, default_stop_words, SCHEMAS["stop_words"]
        )
    else:
        stop_words = _read_word_list(spark, stop_words_path)
    write_table(stop_words, table_path(output_dir, "stop_words"))

    tokens = tokenize("text")
    irregular_forms = read_text(spark, irregular_path).select(
        F.get(tokens, 0).alias("word"),
        F.explode(F.slice(tokens, 2, F.size(tokens))).alias("base"),
    )
    noun_forms = _read_word_list(spark, nouns_path).unionByName(
        irregular_forms, allowMissingColumns=True
    )
    return write_table(noun_forms, table_path(output_dir, "noun_forms"))


def _read_word_list(spark: SparkSession, path: str) -> DataFrame:
    entries = read_text(spark, path).filter(F.col("text").rlike(r"\A\S"))
    return entries.select(first_word("text").alias("word"))
