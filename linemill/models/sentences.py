"""Unsupervised sentence boundary detection, based on Punkt (Kiss and Strunk, 2006).

A period is ambiguous after an abbreviation, an initial or an ellipsis. The model learns from word
counts which words are abbreviations and which tend to open a sentence, and splits at an ambiguous
terminator only if the next word is such an opener.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import (
    NON_SPACE,
    SPACE,
    first_word,
    tokenize,
    trim_whitespace,
)
from linemill.operators.projection import with_columns_once
from linemill.operators.word_map import WordMap
from linemill.workspace import checkpoint

# Role values contain a space, so they cannot collide with a token.
ABBREVIATION = "an abbreviation"
OPENER = "a sentence opener"

# Closing quotes and brackets may follow a sentence terminator.
_CLOSING_PUNCTUATION = r"""["')\]”’]{0,3}"""
_AFTER_TERMINATOR = f"(?={SPACE})(?<=[.!?…]{_CLOSING_PUNCTUATION})"
_ENDS_IN_TERMINATOR = rf"[.!?]{_CLOSING_PUNCTUATION}\z"
_ENDS_IN_PERIOD = rf"(?<!\.)\.{_CLOSING_PUNCTUATION}[,;:]?\z"
# A word of five or more letters is rarely an abbreviation, so its period counts as a sentence end.
_UNAMBIGUOUS_SENTENCE_END = r"(?:[!?]|\p{L}{5}\.)" + rf"{_CLOSING_PUNCTUATION}\z"
_INITIAL = r"(?<![\p{L}\p{N}'’])\p{L}\."
_ELLIPSIS_OR_INITIAL = rf"(?:\.\.|…|{_INITIAL}){_CLOSING_PUNCTUATION}\z"
_STEM = r"[\p{L}\p{N}](?:.*[\p{L}\p{N}\p{M}])?"
_LAST_WORD = rf"(?<!{NON_SPACE}){NON_SPACE}++\z"

# Assumed probability that an abbreviation is followed by a period.
_ABBREVIATION_PERIOD_RATE = 0.99
_MIN_ABBREVIATION_SCORE = 0.3
_MIN_OPENER_COUNT = 5


class SentenceModel:
    """A ``(word, role)`` table of lowercase abbreviations and case-sensitive sentence openers."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        role = F.col("role")
        roles = table.withColumn("replacement", role)
        with_period = roles.withColumn("word", F.concat("word", F.lit(".")))
        self._abbreviations = WordMap(with_period.filter(role == ABBREVIATION))
        self._openers = WordMap(roles.filter(role == OPENER))

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str = "text", count_cap: int = 20
    ) -> SentenceModel:
        """Fit the model in one pass over the texts; later steps use only the word counts.

        ``count_cap`` is the number of occurrences at which a word's period rate gets full weight.
        A higher value allows longer words to be classified as abbreviations.
        """
        counts = checkpoint(_word_statistics(df, text_col))
        n_words, n_periods = counts.agg(F.sum("n"), F.sum("n_stops")).fillna(0).first()
        abbreviations = _abbreviations(
            counts, (n_periods + 1) / (n_words + 2), count_cap
        )
        return cls(abbreviations.unionByName(_openers(counts)))

    def split(self, df: DataFrame, key: str, text_col: str = "text") -> DataFrame:
        """Replace ``text_col`` with an array of trimmed ``sentences``, keeping every word intact.

        The text is split into pieces at every terminator. The model looks up the last word of each
        piece and, if that is ambiguous, the first word of the next. Pieces are rejoined where there
        is no boundary. The opener table grows with the vocabulary, but few entries are looked up.
        """
        pieces = F.col("_pieces")
        last_words = F.col("_tails")
        ends = F.col("_ends")
        other_cols = [name for name in df.columns if name != text_col]

        def next_word_if_ambiguous(piece: Column, index: Column) -> Column:
            ambiguous = (piece["role"] == ABBREVIATION) | piece["tail"].rlike(
                _ELLIPSIS_OR_INITIAL
            )
            return F.when(ambiguous, _stem(first_word(F.get(pieces, index + 1))))

        def boundary_index(next_role: Column, index: Column) -> Column:
            return F.when(next_role.isNull() | (next_role == OPENER), index + 1)

        def build_sentence(end: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(ends, index - 1))
            return trim_whitespace(
                F.array_join(F.slice(pieces, start + 1, end - start), "")
            )

        table = with_columns_once(
            df,
            {
                "_pieces": F.array_remove(
                    F.split(trim_whitespace(text_col), _AFTER_TERMINATOR), ""
                )
            },
        )
        table = table.withColumn("_tails", F.transform(pieces, _last_word))
        table = table.withColumn("_closes", F.transform(last_words, _abbreviation_key))
        tagged_words = F.arrays_zip(
            last_words.alias("tail"), F.col("_closes").alias("role")
        )
        table = self._abbreviations.replace(table, "_closes", key).select(
            *other_cols,
            pieces,
            F.transform(tagged_words, next_word_if_ambiguous).alias("_opens"),
        )
        table = self._openers.replace(table, "_opens", key)
        boundaries = F.array_compact(F.transform("_opens", boundary_index))
        table = with_columns_once(table, {"_ends": boundaries})
        return table.select(
            *other_cols, F.transform(ends, build_sentence).alias("sentences")
        )


def _last_word(piece: Column) -> Column:
    return F.regexp_extract(piece, _LAST_WORD, 0)


def _stem(word: Column) -> Column:
    """Strip leading and trailing punctuation from a word."""
    return F.regexp_extract(word, _STEM, 0)


def _abbreviation_key(word: Column) -> Column:
    """Return the word's abbreviation lookup key, or an empty string if it has no final period."""
    key = F.concat(F.lower(_stem(word)), F.lit("."))
    return F.when(word.rlike(_ENDS_IN_PERIOD), key).otherwise("")


def _word_statistics(df: DataFrame, text_col: str) -> DataFrame:
    """Count each case-sensitive word in total, with a final period, and by sentence position."""
    token = F.col("token")
    prev_token = F.col("before")
    after_terminator = prev_token.rlike(_ENDS_IN_TERMINATOR)
    after_boundary = prev_token.rlike(_UNAMBIGUOUS_SENTENCE_END)
    position = (
        F.when(prev_token.isNull(), "opening")
        .when(~after_terminator, "inside")
        .when(after_boundary, "opening")
    )
    token_counts = (
        df.select(tokenize(text_col).alias("tokens"))
        .select("tokens", F.posexplode_outer("tokens").alias("index", "token"))
        .filter(token.isNotNull())
        .select(token, F.get("tokens", F.col("index") - 1).alias("before"))
        .groupBy(token, position.alias("place"))
        .count()
    )

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return token_counts.groupBy(_stem(token).alias("word")).agg(
        F.sum("count").alias("n"),
        sum_if(token.rlike(_ENDS_IN_PERIOD)).alias("n_stops"),
        sum_if(F.col("place") == "opening").alias("n_opening"),
        sum_if(F.col("place") == "inside").alias("n_inside"),
    )


def _abbreviations(counts: DataFrame, base_rate: float, count_cap: int) -> DataFrame:
    """Find short words whose period rate fits an abbreviation better than the corpus ``base_rate``.

    The score is the log-likelihood ratio of the two hypotheses, scaled down for long words and up
    for internal periods. The ratio is averaged over all occurrences and weighted by their count,
    capped at ``count_cap``, so that the threshold is independent of corpus size.
    """
    word = F.col("word")
    n = F.col("n")
    n_periods = F.col("n_stops")
    words = counts.groupBy(F.lower(word).alias("word")).agg(
        F.sum(n).alias("n"), F.sum(n_periods).alias("n_stops")
    )
    period_llr = n_periods * F.ln(F.lit(_ABBREVIATION_PERIOD_RATE / base_rate))
    no_period_llr = (n - n_periods) * F.ln(
        F.lit((1 - _ABBREVIATION_PERIOD_RATE) / (1 - base_rate))
    )
    llr = 2 * (period_llr + no_period_llr) / n * F.least(n, F.lit(count_cap))
    internal_periods = F.regexp_count(word, F.lit(r"\."))
    score = llr * (internal_periods + 1) * F.exp(internal_periods - F.length(word))
    matches = words.filter(
        word.rlike(r"\A[\p{L}.]+\z") & (n > 1) & (score >= _MIN_ABBREVIATION_SCORE)
    )
    return matches.select(word, F.lit(ABBREVIATION).alias("role"))


def _openers(counts: DataFrame) -> DataFrame:
    """Find case-sensitive word forms that indicate the start of a sentence.

    These are forms that mostly occur sentence-initially, plus the capitalised form of every word
    that is mostly lowercase mid-sentence and therefore unlikely to be a proper noun.
    """
    word = F.col("word")
    opening = F.col("n_opening")
    inside = F.col("n_inside")
    frequent = counts.filter(
        (opening >= _MIN_OPENER_COUNT) & (opening > 4 * inside)
    ).select(word)
    lowercase_margin = F.sum(F.when(word.rlike(r"\A\p{Ll}"), inside).otherwise(-inside))
    capitalised = (
        counts.groupBy(F.initcap(word).alias("word"))
        .agg(lowercase_margin.alias("lead"))
        .filter(F.col("lead") > 1)
        .select(word)
    )
    return frequent.union(capitalised).distinct().withColumn("role", F.lit(OPENER))
