"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training sample. Fewer
phrases mean that the language predicts the text better. Larger samples produce longer matches by
chance, so each phrase's cost includes the bits needed to encode an offset into its sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    limit_arrow_batch_size,
    slice_by_size,
    is_ascii_space,
    to_ragged_bytes,
    estimate_row_sizes,
)
from linemill.llm.suffix_automaton import build_automaton, count_phrases
from linemill.operators.ordering import top_per_group
from linemill.sources.inline import create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_BYTES_PER_BATCH = 8 << 20
# Cost of a phrase on top of its offset: its length, or the literal byte if that byte is unseen.
_BITS_PER_PHRASE = 8
# This byte never occurs in UTF-8, so a match cannot span two sampled passages.
_PASSAGE_TERMINATOR = b"\xff"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one suffix automaton per language, sorted by language."""

    languages: list[str]
    sample_bytes: list[int]
    automata: list[np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, passages_per_language: int = 256
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Each language's sample has at most ``passages_per_language`` distinct passages of up to
        ``PASSAGE_CHARS`` characters. They are sampled by hash from as many texts as possible, so
        duplicates count once and a mislabelled text has little influence. With the defaults, each
        automaton takes about 2 MB. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
        """
        passages = _sample_passages(docs, passages_per_language)
        models = passages.groupBy("lang").applyInArrow(
            _fit_language_model, "lang string, sample_bytes long, edges binary"
        )
        rows = sorted(models.collect())
        return cls(
            [row.lang for row in rows],
            [row.sample_bytes for row in rows],
            [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each full ``text``, adding or overwriting three columns.

        - ``lang_pred``: the language with the lowest cross-entropy; ties go to the first.
        - ``score``: the fraction of bits saved relative to the runner-up, from 0 (a tie) towards 1.
          A no-match baseline is also a candidate, so a text that matches no language scores 0.
        - ``bits_per_byte``: the cross-entropy of the predicted language.

        A text that is null or has no letters gives ``und``, 0 and null, as does every text if the
        model has no languages. Rows are scored independently, with no deduplication or shuffle.
        """
        limit_arrow_batch_size(docs.sparkSession)
        sc = docs.sparkSession.sparkContext
        model = sc.broadcast((self.languages, self.sample_bytes, self.automata))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            batches = slice_by_size(estimate_row_sizes(texts), _BYTES_PER_BATCH)
            return pa.concat_arrays(
                [_predict_languages(texts[batch], *model.value) for batch in batches]
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        prediction = identify.asNondeterministic()("text")
        fields = ("score", "bits_per_byte", "lang_pred")
        predictions = docs.withColumn("lang_pred", prediction)
        return predictions.withColumns(
            {name: F.col("lang_pred")[name] for name in fields}
        )


def _sample_passages(docs: DataFrame, n: int) -> DataFrame:
    """Sample up to ``n`` passages per language as ``(lang, passage, position)``.

    About ``2n`` texts per language are selected by hash range, then passages are taken from them
    round-robin.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
    fraction = 2 * n / F.approx_count_distinct("draw")
    fractions = labelled.groupBy("lang").agg(fraction).take(MAX_LANGUAGES + 1)
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    cutoffs = create_local_dataframe(
        docs.sparkSession, fractions, "lang string, last_draw double"
    )
    sampled = labelled.join(F.broadcast(cutoffs), "lang").filter("draw <= last_draw")

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    longest_first = F.array_sort(
        F.transform(
            chunks, lambda p: F.struct(-F.length(p), F.xxhash64(p), p.alias("passage"))
        )
    )
    passages = (
        sampled.select("lang", F.posexplode(F.slice(longest_first["passage"], 1, n)))
        .groupBy("lang", F.col("col").alias("passage"))
        .agg(F.min("pos").alias("turn"))
    )
    return top_per_group(
        passages, n, ["lang"], ["turn", F.xxhash64("passage"), "passage"]
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes and offsets, with line breaks and tabs replaced by spaces."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    return np.where(is_ascii_space(data), np.uint8(0x20), data), offsets


def _fit_language_model(passages: pa.Table) -> pa.Table:
    data, offsets = _normalize_texts(
        passages.sort_by("position")["passage"].combine_chunks()
    )
    sample = _PASSAGE_TERMINATOR.join(
        part.tobytes() for part in np.split(data, offsets[1:-1])
    )
    edges = build_automaton(sample).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "sample_bytes": [len(sample)], "edges": [edges]}
    )


def _predict_languages(
    texts: pa.Array,
    languages: list[str],
    sample_bytes: list[int],
    automata: list[np.ndarray],
) -> pa.Array:
    data, offsets = _normalize_texts(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    phrase_bits = np.log2(sample_bytes) + _BITS_PER_PHRASE
    entropy = count_phrases(data, offsets, automata) / n_bytes[:, None] * phrase_bits
    baseline = np.full((len(texts), 2), min(phrase_bits, default=_BITS_PER_PHRASE))
    entropy = np.hstack([entropy, baseline])
    best, runner_up = np.sort(entropy, axis=1)[:, :2].T

    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    lang_index = np.where(is_scorable, entropy.argmin(axis=1), len(languages))
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_index),
        "score": 1
        - np.divide(best, runner_up, out=np.ones(len(texts)), where=is_scorable),
        "bits_per_byte": pa.array(best, mask=~is_scorable),
    }
    return pa.record_batch(columns).to_struct_array()
