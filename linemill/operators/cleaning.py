"""Text preprocessing: lowercasing, stop word and punctuation removal, and noun lemmatization."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.concurrency import run_concurrently
from linemill.functions.text import (
    join_tokens,
    null_to_empty,
    strip_punctuation,
    tokenize,
)
from linemill.operators.lemmas import build_lemma_table
from linemill.operators.word_map import WordMap


class TextCleaner:
    """Cleans text using a stop word list ``(word)`` and a noun dictionary ``(word, base)``.

    The steps operate on the array column ``words``. Each preserves all rows, word order and
    duplicate words. ``key`` names a column that uniquely identifies a row.
    """

    def __init__(
        self, stop_words: DataFrame, noun_forms: DataFrame | None = None
    ) -> None:
        stop_word_table = stop_words.select(
            "word", F.lit("").alias("replacement")
        ).distinct()
        tables = {"stop_words": stop_word_table}
        if noun_forms is not None:
            inflected = build_lemma_table(noun_forms).filter(
                F.col("form") != F.col("lemma")
            )
            tables["lemmas"] = inflected.select("form", "lemma").toDF(
                "word", "replacement"
            )
        loaders = {name: partial(WordMap, table) for name, table in tables.items()}
        word_maps = run_concurrently(stop_words.sparkSession, loaders)
        self._stop_words = word_maps["stop_words"]
        self._lemmas = word_maps.get("lemmas")

    def remove_stop_words(self, df: DataFrame, key: str) -> DataFrame:
        """Remove the words that exactly match a stop word."""
        blanked = self._stop_words.replace(df, "words", key)
        return blanked.withColumn("words", F.array_remove("words", ""))

    def lemmatize(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each word with its noun lemma. Words not in the dictionary are left unchanged."""
        return self._lemmas.replace(df, "words", key) if self._lemmas else df

    def word_forms(self, df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
        """Replace ``text_col`` with lowercase ``words``, removing stop words and punctuation.

        Stop words are removed first, while they still contain their apostrophes. A stop word with
        punctuation attached, such as ``the.``, is therefore not removed.
        """
        tokenized = df.withColumn("words", tokenize(F.lower(text_col))).drop(text_col)
        return self.remove_stop_words(tokenized, key).withColumn(
            "words", strip_punctuation("words")
        )

    def clean(
        self, df: DataFrame, key: str, text_col: str = "text", in_batches: bool = False
    ) -> DataFrame:
        """Run all steps, replacing ``text_col`` with the array ``lemmas``. Null text has no lemmas.

        ``in_batches`` gives the same result faster on large tables by processing each distinct word
        once per Arrow batch. It requires Python workers, and has no effect if a word list is
        missing or too large to serialize with the tasks.
        """
        local_tables = [self._stop_words.local, self._lemmas and self._lemmas.local]
        if in_batches and all(table is not None for table in local_tables):
            return df.withColumn(
                "lemmas", _lemmatize_in_batches(text_col, *local_tables)
            ).drop(text_col)
        lemmatized = self.lemmatize(self.word_forms(df, key, text_col), key)
        return lemmatized.withColumnRenamed("words", "lemmas")


def _lemmatize_in_batches(
    text_col: str, stop_words: pa.Table, lemmas: pa.Table
) -> Column:
    stop_list = stop_words["word"].combine_chunks()
    forms, base_forms = (
        lemmas[name].combine_chunks() for name in ("word", "replacement")
    )

    @F.arrow_udf("array<string>")
    def clean_batch(texts: pa.Array) -> pa.Array:
        token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        words = token_lists.flatten().dictionary_encode()
        stripped = pc.replace_substring_regex(words.dictionary, "[[:punct:]]", "")
        keep_mask = pc.and_not(
            pc.not_equal(stripped, ""), pc.is_in(words.dictionary, stop_list)
        )
        lemmatized = pc.coalesce(
            base_forms.take(pc.index_in(stripped, forms)), stripped
        )
        keep_indices = np.flatnonzero(
            keep_mask.take(words.indices).to_numpy(zero_copy_only=False)
        )
        offsets = pa.array(
            np.searchsorted(keep_indices, token_lists.offsets.to_numpy()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, lemmatized.take(words.indices.take(keep_indices))
        )

    return clean_batch(F.lower(null_to_empty(text_col)))


def clean_text_columns() -> list[Column]:
    """Return ``clean_text``, the joined ``lemmas`` array, and ``n_tokens``, the array's length."""
    return [
        join_tokens("lemmas").alias("clean_text"),
        F.size("lemmas").alias("n_tokens"),
    ]
