"""Synthetic texts and small tables for testing the training-data operators."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.tables import SCHEMAS
from linemill.sources.inline import create_local_dataframe
from linemill.sources.tables import table_path

# Syllables for three synthetic languages; the last two are closely related.
SYLLABLES = {
    "ka": "ka ki ru mo ne shi ta yo".split(),
    "ol": "ol be str an ge ich wer dü".split(),
    "ul": "ol be str an ge ech war da".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  THEIR dog's, they'll've 'quoted' l'été... 3.14, a.b,c",
    "tabs\tand\r\nlines\n\n\n  indented \x0b\x0c end  ",
    "no break    em 　wide \x85next \x1cfile\x00nul",
    "é ́accent ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ﬁ ½ ²",
    "日本語のテキスト。한국어 текст 🙂👍🏽 \U00011de0՘ �",
    "<|endoftext|> a<|endoftext|>b  <|startoftext|>\n<|endoftext|><|endoftext|> <|endof",
    "a" * 3001 + " " * 700 + "ab" * 900 + "=" * 1000,
]


def words(rng: Random, n: int, language: str = "ka") -> list[str]:
    """Generate ``n`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def generate_sentence(rng: Random, n_words: int, language: str = "ka") -> str:
    """Generate a random sentence in a synthetic language."""
    return " ".join(words(rng, n_words, language)).capitalize() + "."


def make_text_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("extra") for name in names})


def write_corpus(spark: SparkSession, folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)
