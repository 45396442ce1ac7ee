"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

With shingles ordered globally by ascending document frequency, two sets can only be similar if
their prefixes overlap. Documents with the same prefix and set size form a *group* that is filtered
as a unit. Members of the candidate group pairs are then verified against their full sets.

Document pairs are never materialised as rows. Exact duplicates are collapsed into one set with a
count, and same-size sets that differ only in shingles unique to one document form one *variant*.
Groups that are likely to match are partitioned into *blocks* of bounded size. A task compares two
blocks and emits only a count and one edge per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    Batches,
    limit_arrow_batch_size,
    find_item_indices,
    to_list_array,
    rebatch_by_size,
)
from linemill.llm.scratch import ScratchDirectory
from linemill.llm.shingles import intersection_sizes, build_shingle_sets
from linemill.operators.components import connected_components, label_components
from linemill.operators.joins import join_lookup

_TEXT_BYTES_PER_BATCH = 1 << 20
_MEMBERS_PER_BLOCK = 1024
# Fraction of shingles the prefilter samples on top of the fraction a match may lack (1 - threshold).
_PREFILTER_MARGIN = 0.2


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``n_words``-shingle sets have Jaccard similarity >= ``threshold``.

    Shingles are compared by 64-bit hash, and the threshold is applied as an exact fraction.
    ``block_shingles`` is the approximate number of shingles per block. It bounds task memory and
    does not affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Cluster documents by ``text``, returning ``(doc_id, n_shingles, component_id, n_links)``.

        ``component_id`` is the smallest ``doc_id`` in the document's connected component, and
        ``n_links`` is the number of other documents it is similar to. Text that is null or has no
        words yields an empty set and no matches. Rows with the same id are treated as one document
        with the maximum ``text``, and rows with a null id are dropped. Other columns are ignored,
        and an empty input gives an empty result.
        """
        limit_arrow_batch_size(docs.sparkSession)
        docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id is not null"
        )
        with ScratchDirectory(docs.sparkSession, "jaccard-join") as scratch:
            shingle_sets = scratch.store(self._screened_sets(docs, scratch))
            distinct_sets = scratch.store(_deduplicate_sets(shingle_sets))
            candidate_sets = scratch.store(self._shared_sets(distinct_sets, scratch))
            variants = scratch.store(self._variants(candidate_sets))
            matches = scratch.store(self._match(variants, scratch))

            edges = matches.select(
                F.col("variant").alias("a"), F.col("linked").alias("b")
            )
            labels = connected_components(edges).withColumnRenamed("node", "variant")
            link_counts = matches.groupBy("variant").agg(
                F.sum("n_links").alias("n_links")
            )
            labelled_variants = variants.select("content", "variant").join(
                labels, "variant"
            )
            matched_sets = candidate_sets.join(
                labelled_variants.join(link_counts, "variant"), "content"
            )
            component_lookup = scratch.store(
                matched_sets.select("set_key", "component", "n_links")
            )
            result = join_lookup(
                shingle_sets.drop("shingles"), component_lookup, ["set_key"], "left"
            )
            return scratch.keep(
                result.select(
                    "doc_id",
                    "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"),
                    F.zeroifnull("n_links").alias("n_links"),
                )
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping one row per component: that with the smallest id."""
        representatives = self.components(docs).filter("doc_id = component_id")
        retained_docs = docs.join(
            representatives.select("doc_id"), "doc_id", "left_semi"
        )
        max_text_row = F.max_by(F.struct(docs["*"]), F.struct("text")).alias("row")
        return retained_docs.groupBy("doc_id").agg(max_text_row).select("row.*")

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _spare(self) -> Column:
        """Return the maximum number of a document's ``n_shingles`` that a match may lack."""
        max_distance = 1 - self._fraction
        return F.expr(
            f"n_shingles * {max_distance.numerator} div {max_distance.denominator}"
        )

    def _screened_sets(self, docs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return ``(doc_id, n_shingles, shingles, set_key)``, with a null set if it cannot match.

        A document with more unique shingles than a match may lack is not similar to any other.
        Counting a sample of the hash range rules out most of these with a much smaller shuffle.
        """
        sample_fraction = min(1 - self.threshold + _PREFILTER_MARGIN, 1)
        sampled_shingles = docs.mapInArrow(
            partial(_sample_shingles, n_words=self.n_words, share=sample_fraction),
            "shingle long, doc_id long",
        )
        doc_frequencies = sampled_shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders")
        )
        unique_counts = (
            doc_frequencies.filter("n_holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_own"))
        )

        texts = docs.groupBy("doc_id").agg(
            F.max("text").alias("text"), F.count("*").alias("n_rows")
        )
        unique_lower_bound = (
            F.when(F.col("n_rows") == 1, F.zeroifnull("n_own"))
            .otherwise(0)
            .alias("n_own")
        )
        shingle_sets = (
            texts.join(scratch.store(unique_counts), "doc_id", "left")
            .select("doc_id", unique_lower_bound, "text")
            .mapInArrow(
                partial(_compute_shingle_sets, n_words=self.n_words),
                "doc_id long, n_own long, n_shingles long, shingles array<long>",
            )
        )
        shingles = F.when(F.col("n_own") <= self._spare(), F.col("shingles"))
        prefiltered = shingle_sets.select(
            "doc_id", "n_shingles", shingles.alias("shingles")
        )
        return prefiltered.withColumn(
            "set_key", F.when(F.isnotnull("shingles"), _hash128("shingles"))
        )

    def _shared_sets(
        self, distinct_sets: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Return the distinct sets that can still match, with ``shared`` shingles rarest first.

        A shingle unique to one document is in no intersection, so it only counts towards set size.
        """
        postings = distinct_sets.select(
            "doc_id", "n_docs", F.explode("shingles").alias("shingle")
        )
        doc_frequencies = postings.groupBy("shingle").agg(
            F.sum("n_docs").alias("n_holders")
        )
        sorted_shingles = F.sort_array(
            F.collect_list(F.struct("n_holders", "shingle"))
        )["shingle"]
        shared_shingles = (
            postings.join(
                scratch.store(doc_frequencies.filter("n_holders > 1")), "shingle"
            )
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(sorted_shingles.alias("shared"))
        )
        return (
            shared_shingles.join(distinct_sets.drop("shingles"), "doc_id")
            .filter(F.col("n_shingles") - F.size("shared") <= self._spare())
            .withColumn("content", _hash128("n_shingles", "shared"))
        )

    def _variants(self, candidate_sets: DataFrame) -> DataFrame:
        """Return one row per variant, keyed by its smallest id, with its prefix and group key."""
        n_unique = F.col("n_shingles") - F.size("shared")
        prefix = F.slice("shared", 1, (self._spare() + 1 - n_unique).cast("int"))
        return (
            candidate_sets.groupBy("content", "n_shingles")
            .agg(
                F.min("doc_id").alias("variant"),
                F.sum("n_docs").alias("n_docs"),
                F.first("shared").alias("shared"),
            )
            .withColumn("prefix", prefix)
            .withColumn("group", _hash128("n_shingles", "prefix"))
        )

    def _match(self, variants: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Return ``(variant, linked, n_links)`` for each variant and block it has matches in."""
        blocked_variants = scratch.store(self._placed_in_blocks(variants, scratch))
        postings = (
            blocked_variants.select("block", "group", "n_shingles", "prefix")
            .dropDuplicates(["block", "group"])
            .select("block", "n_shingles", F.explode("prefix").alias("shingle"))
            .groupBy("shingle", "block")
            .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
        )
        numerator, denominator = self._fraction.as_integer_ratio()
        cross_block_pairs = (
            postings.alias("a")
            .join(postings.alias("b"), "shingle")
            .filter("a.block < b.block")
            .filter(
                f"a.most * {denominator} >= b.least * {numerator} and b.most * {denominator} >= a.least * {numerator}"
            )
            .select(F.col("a.block").alias("left"), F.col("b.block").alias("right"))
        )
        block_pairs = cross_block_pairs.union(
            blocked_variants.select("block", "block")
        ).distinct()
        exploded_pairs = block_pairs.withColumn(
            "block", F.explode(F.array_distinct(F.array("left", "right")))
        )
        verify = partial(_verify_block_pairs, top=numerator, bottom=denominator)
        return (
            blocked_variants.join(exploded_pairs, "block")
            .repartition("left", "right")
            .sortWithinPartitions("left", "right", "block", "group")
            .mapInArrow(verify, "variant long, linked long, n_links long")
        )

    def _placed_in_blocks(
        self, variants: DataFrame, scratch: ScratchDirectory
    ) -> DataFrame:
        """Assign each variant to a ``block``.

        A group's blocking key is its prefix shingle that occurs in the most group prefixes, which
        co-locates near-duplicates. Skewed keys are salted across multiple blocks.
        """
        groups = variants.select("group", "prefix").dropDuplicates(["group"])
        postings = groups.select("group", F.explode("prefix").alias("shingle"))
        shingle_counts = scratch.store(postings.groupBy("shingle").count())
        blocking_keys = (
            postings.join(shingle_counts, "shingle")
            .groupBy("group")
            .agg(F.max(F.struct("count", "shingle"))["shingle"].alias("home"))
        )
        keyed_variants = variants.join(scratch.store(blocking_keys), "group")
        weight = F.greatest(
            "n_shingles", F.lit(self.block_shingles // _MEMBERS_PER_BLOCK)
        )
        n_blocks = F.ceil(F.sum(weight) / self.block_shingles).alias("n_blocks")
        salt_counts = scratch.store(keyed_variants.groupBy("home").agg(n_blocks))
        block = F.xxhash64("home", F.pmod(F.xxhash64("variant"), "n_blocks")).alias(
            "block"
        )
        return keyed_variants.join(salt_counts, "home").select(
            block, "group", "variant", "n_docs", "n_shingles", "prefix", "shared"
        )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Deduplicate shingle sets, keeping the smallest ``doc_id`` and the count as ``n_docs``."""
    return (
        shingle_sets.filter("set_key is not null")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_docs"),
            F.first("shingles").alias("shingles"),
        )
    )


def _hash128(*columns: str) -> Column:
    """Return a 128-bit hash of the given columns."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def _sample_shingles(
    batches: Batches, n_words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        shingles, offsets = build_shingle_sets(batch["text"], n_words)
        sample_indices = np.flatnonzero((shingles & 0xFFFF) < share * 0x10000)
        doc_ids = batch["doc_id"].take(find_item_indices(offsets, sample_indices))
        yield pa.record_batch({"shingle": shingles[sample_indices], "doc_id": doc_ids})


def _compute_shingle_sets(batches: Batches, n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        shingles, offsets = build_shingle_sets(batch["text"], n_words)
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("shingles", to_list_array(shingles, offsets))


def _verify_block_pairs(
    batches: Batches, top: int, bottom: int
) -> Iterator[pa.RecordBatch]:
    for pair in _iter_block_pairs(batches):
        n_left = int((pair["block"].to_numpy() == pair["left"][0].as_py()).sum())
        right_offset = n_left % pair.num_rows
        left, right = _find_similar_pairs(
            pair[:n_left], pair[right_offset:], top, bottom
        )
        if len(left):
            right += right_offset
            if right_offset:
                left, right = np.concatenate([left, right]), np.concatenate(
                    [right, left]
                )
            yield _summarise_links(pair, left, right)


def _iter_block_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block pair. The input must be sorted by ``(left, right)``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        left = rows["left"].to_numpy()
        right = rows["right"].to_numpy()
        starts = [
            0,
            *np.flatnonzero((left[1:] != left[:-1]) | (right[1:] != right[:-1])) + 1,
        ]
        yield from (rows[start:end] for start, end in zip(starts, starts[1:]))
        pending = [rows[starts[-1] :]]
    yield from pending


def _find_similar_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, top: int, bottom: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs from two blocks with Jaccard similarity >= ``top / bottom``.

    Group pairs are pruned by length and prefix filters, then expanded to member pairs and verified.
    """
    (left_starts, left_group), (right_starts, right_group) = _index_groups(
        left
    ), _index_groups(right)
    left_size = left["n_shingles"].to_numpy()
    right_size = right["n_shingles"].to_numpy()
    sizes = left_size[left_starts, None], right_size[None, right_starts]
    group_mask = bottom * np.minimum(*sizes) >= top * np.maximum(*sizes)
    group_mask &= (
        intersection_sizes(
            left["prefix"].take(left_starts), right["prefix"].take(right_starts)
        )
        > 0
    )

    candidates = group_mask[np.ix_(left_group, right_group)]
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    intersection = intersection_sizes(
        left["shared"].take(rows), right["shared"].take(columns)
    )
    union = left_size[rows, None] + right_size[None, columns] - intersection
    row_idx, column_idx = np.nonzero(
        candidates[np.ix_(rows, columns)] & (bottom * intersection >= top * union)
    )
    return rows[row_idx], columns[column_idx]


def _index_groups(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each group in a block, and the group index of each row."""
    group_indices = block["group"].dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(group_indices, prepend=-1)), group_indices


def _summarise_links(
    members: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Return each matched member's count of similar documents and one edge to its component label.

    ``src`` and ``dst`` list every edge in both directions. A self-loop on a variant represents the
    matches among its own documents.
    """
    edge_weights = members["n_docs"].to_numpy()[dst] - (src == dst)
    n_links = np.bincount(src, edge_weights, members.num_rows).astype(np.int64)
    labels = members["variant"].take(label_components(src, dst, members.num_rows))
    summary = pa.record_batch(
        {"variant": members["variant"], "linked": labels, "n_links": n_links}
    )
    return summary.filter(n_links > 0)
