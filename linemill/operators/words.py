"""Word and term counts. Map-side aggregation keeps frequent words from causing skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import count_words, tokenize

# Sketches are merged in two stages so that no task receives one from every partition.
_SKETCH_GROUPS = 256


def explode_words(df: DataFrame, text_col: str) -> DataFrame:
    """Replace the text column with one row per word and its 1-based ``position``."""
    other_cols = [name for name in df.columns if name != text_col]
    words = df.select(
        *other_cols, F.posexplode(tokenize(text_col)).alias("position", "word")
    )
    return words.withColumn("position", F.col("position") + 1)


def explode_sentences(df: DataFrame, key: str, sentences: Column) -> DataFrame:
    """Return one row per sentence, with its 1-based ``position`` and word count."""
    rows = df.select(key, F.posexplode(sentences).alias("position", "sentence"))
    return rows.withColumns(
        {"position": F.col("position") + 1, "n_words": count_words("sentence")}
    )


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Return ``(word, n)`` for every distinct word, preserving case and punctuation."""
    words = df.select(F.explode(tokenize(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def find_frequent_words(
    df: DataFrame, text_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Return ``(word, approx_n, total_words)`` for words with at least ``min_share`` of the total.

    Only fixed-size sketches are shuffled, not the vocabulary. Each count is accurate to within
    ``max_error`` times the total word count, so words up to ``2 * max_error`` below ``min_share``
    may also be returned.
    """
    # A frequent-items sketch that tracks k items has an error below 3.5 / k of the total.
    sketch_size = int(3.5 / max_error) + 1
    share_threshold = min_share - max_error
    sketches = (
        df.select(F.explode(tokenize(text_col)).alias("word"))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), F.lit(sketch_size)
            ).alias("part"),
            F.count("*").alias("n"),
        )
    )
    # Without a grouping key Spark would also combine empty partitions, and fail on them.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("part"), F.lit(sketch_size)
        ).alias("sketch"),
        F.sum("n").alias("total_words"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(sketch_size)
    )
    words = merged.select(F.inline(estimates).alias("word", "approx_n"), "total_words")
    return words.filter(F.col("approx_n") >= F.col("total_words") * share_threshold)


def count_terms(
    df: DataFrame,
    terms_col: str,
    group_by: Sequence[str] = (),
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute term frequency (``n``) and document frequency (``n_records``) for an array column.

    Each 0/1 column in ``flags`` becomes the number of flagged rows that contain the term. Every
    group has an extra row with a null term that counts all of the group's rows, so totals do not
    require a second pass over the data.
    """
    sorted_terms = F.col("_ordered")
    position = F.col("_position")
    term = F.col("term")
    is_first = (position == 0) | ~term.eqNullSafe(F.get(sorted_terms, position - 1))
    occurrences = (
        df.withColumn(
            "_ordered",
            F.sort_array(F.array_append(terms_col, F.lit(None).cast("string"))),
        )
        .select("*", F.posexplode_outer(sorted_terms).alias("_position", "term"))
        .select(*group_by, *flags, term, is_first.cast("int").alias("_first"))
    )
    return occurrences.groupBy(*group_by, "term").agg(
        F.count(term).alias("n"),
        F.sum("_first").alias("n_records"),
        *(F.sum(F.col("_first") * F.col(flag)).alias(flag) for flag in flags),
    )
