"""Noun lemmatization based on a dictionary of nouns and irregular forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.literals import nested_literal

# Suffix rules for regular English plurals, as (plural suffix, singular suffix).
PLURAL_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def build_lemma_table(noun_forms: DataFrame) -> DataFrame:
    """Build a ``(form, lemma, origin)`` lookup table of every form the dictionary can resolve.

    A dictionary row ``(word, base)`` is a noun if ``base`` is null and an irregular form otherwise.
    A form's candidate lemmas are the form itself (origin ``noun``) and its bases (``irregular``)
    or, if it has none, the results of applying one suffix rule (``ending``). The shortest candidate
    that is a dictionary noun is selected, with ties broken by code point order.

    The suffix rules are applied in reverse to the dictionary nouns, so the table size depends only
    on the dictionary and not on the corpus being lemmatized.
    """
    nouns = noun_forms.filter(F.isnull("base")).select(F.col("word").alias("lemma"))
    irregular = noun_forms.filter(F.isnotnull("base")).select(
        F.col("word").alias("form"), F.col("base").alias("lemma")
    )
    plurals = _generate_regular_plurals(nouns)
    candidates = (
        nouns.select(
            F.col("lemma").alias("form"), "lemma", F.lit("noun").alias("origin")
        )
        .unionByName(
            irregular.filter(F.col("form") != F.col("lemma"))
            .join(nouns, "lemma", "left_semi")
            .withColumn("origin", F.lit("irregular"))
        )
        .unionByName(
            plurals.join(irregular, "form", "left_anti").withColumn(
                "origin", F.lit("ending")
            )
        )
    )
    shortest = F.min(F.struct(F.length("lemma"), "lemma", "origin")).alias("best")
    return (
        candidates.groupBy("form")
        .agg(shortest)
        .select("form", "best.lemma", "best.origin")
    )


def _generate_regular_plurals(nouns: DataFrame) -> DataFrame:
    """Return ``(form, lemma)`` for every form that a single suffix rule maps to a noun."""
    suffix_rules = nested_literal(PLURAL_ENDINGS, "array<array<string>>")
    lemma = F.col("lemma")
    plural_suffix = F.col("ending")[0]
    singular_suffix = F.col("ending")[1]
    stem = F.left(lemma, F.length(lemma) - F.length(singular_suffix))
    return (
        nouns.withColumn("ending", F.explode(suffix_rules))
        .filter(lemma.endswith(singular_suffix))
        .select(F.concat(stem, plural_suffix).alias("form"), lemma)
    )
