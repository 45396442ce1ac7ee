"""Split text into lines, sentences and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the four ASCII separators: the characters that str.split() splits on.
_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

SPACE = f"[{_SPACE_CLASS}]"
NON_SPACE = f"[^{_SPACE_CLASS}]"
WORD = f"{NON_SPACE}+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def list_items(text: Column | str) -> Column:
    """Split a comma-separated list into distinct non-empty items. Null yields an empty array."""
    return F.array_distinct(F.array_remove(F.split(null_to_empty(text), ","), ""))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def tokenize(text: Column | str) -> Column:
    """Split text into whitespace-delimited tokens. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def count_words(text: Column | str) -> Column:
    """Count the tokens produced by :func:`tokenize`."""
    return F.size(tokenize(text))


def first_word(text: Column | str) -> Column:
    """Return the first word, or null if there is none."""
    return F.regexp_substr(text, F.lit(WORD))


def join_tokens(tokens: Column | str) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(tokens, " ")


def strip_punctuation(tokens: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters from each token and drop empty tokens.

    Tokens contain no spaces, so a single replacement on the joined string handles all of them.
    """
    stripped = F.regexp_replace(join_tokens(tokens), r"\p{Punct}", "")
    return F.array_remove(F.split(stripped, " "), "")


def flatten_sentence_words(sentences: Column | str) -> Column:
    """Tokenize an array of sentences into a flat array of words, preserving order."""
    return F.flatten(F.transform(sentences, tokenize))


def split_lines(text: Column | str) -> Column:
    """Split text into lines on CRLF, LF or CR. Null or empty text yields an empty array.

    A trailing line terminator does not produce an extra empty line.
    """
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(r"(?!\z)([^\r\n]*)(?:\r\n|\n|\r|\z)"), 1
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into trimmed sentences wherever whitespace follows ``.``, ``!`` or ``?``.

    This also splits after abbreviations; :mod:`linemill.models.sentences` is trained to avoid that.
    """
    return F.array_remove(
        F.split(trim_whitespace(text), f"{SPACE}(?<=[.!?]{SPACE}){SPACE}*"), ""
    )
