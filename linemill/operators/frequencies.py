"""Document frequency lookups for vocabularies of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators import joins


class DocumentFrequencies:
    """A ``(term, doc_freq)`` lookup table with one row for every term in a corpus.

    The most common terms are broadcast, up to ``BROADCAST_BYTES``, and cover most of any text.
    Terms that occur in a single record, often half the vocabulary, are omitted and default to 1. A
    shuffle is needed only if other terms remain, and only for rows unmatched by the broadcast join.
    Those terms are rare, so they cannot cause skew.

    The table and the counts may be read more than once, so checkpoint them if they are expensive.
    """

    def __init__(self, table: DataFrame) -> None:
        doc_freq, max_rare_freq = F.col("doc_freq"), 1
        while (
            joins.estimate_size_bytes(table.filter(doc_freq > max_rare_freq))
            > joins.BROADCAST_BYTES
        ):
            max_rare_freq *= 2
        self._common = table.filter(doc_freq > max_rare_freq)
        self._rare = (
            table.filter(doc_freq.between(2, max_rare_freq))
            if max_rare_freq > 1
            else None
        )

    def attach(self, counts: DataFrame) -> DataFrame:
        """Add ``doc_freq`` to counts from the same corpus, joining on the non-null ``term``."""
        joined = joins.join_lookup(counts, self._common, ["term"], "left")
        if self._rare is not None:
            unmatched = joined.filter(F.isnull("doc_freq")).drop("doc_freq")
            rare = unmatched.join(self._rare.hint("merge"), "term", "left")
            joined = joined.dropna(subset="doc_freq").unionByName(rare)
        return joined.fillna({"doc_freq": 1})
