"""Mix sources to target weights, using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponential random key
divided by its quality weight, and the smallest keys are selected. This is equivalent to sequential
weighted sampling without replacement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.scratch import ScratchDirectory
from linemill.operators.joins import join_lookup
from linemill.operators.ordering import with_running_totals

_UNIFORM_BITS = 52


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def prose_ratio(text: Column | str) -> Column:
    """Return the fraction of characters that are not digits or symbols, as a quality weight."""
    n_symbols = F.regexp_count(text, F.lit(r"[0-9#$%&*+/<=>@\[\\\]^_`{|}~]"))
    return F.zeroifnull(1 - F.try_divide(n_symbols, F.length(text)))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a mix.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``quality``; ``weights`` has ``source`` and
    ``weight``. A total of ``budget`` times the corpus size is allocated to the sources by weight.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources.

    Every document is included once per full epoch of its source. To fill the remainder, whole
    documents are added in sampling key order as long as that brings the total closer to the target,
    so a source misses its target by at most half a document. Running totals are range-partitioned
    by key, so they scale to any source size. The result is deterministic for an input and seed.

    Returns one row per input row, including duplicates: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``. A null source is treated as its own source. A null
    or negative size counts as 0. A source without a positive weight is allocated nothing, and
    multiple weights for the same source are summed. Documents without a positive quality sort last,
    by their random draw. Other columns are ignored, and empty input gives an empty plan.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs cannot be negative.")
    draw = -F.log(_hash_to_uniform(seed, "doc_id"))
    has_quality = (F.col("quality") > 0) & ~F.isnan("quality")
    keyed = docs.select(
        "doc_id",
        _null_safe_source_key(),
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.when(has_quality, draw / F.col("quality"))
        .otherwise(float("inf"))
        .alias("key"),
        draw.alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    with ScratchDirectory(docs.sparkSession, "mix") as scratch:
        keyed = scratch.store(keyed)
        source_sizes = keyed.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(_null_safe_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = scratch.store(source_sizes.join(source_weights, "source_key", "left"))
        targets = scratch.store(_allocate_source_budgets(sources, budget, max_epochs))

        order_by = ["key", "draw", "size", "row"]
        cumulative = with_running_totals(
            keyed, ["source_key"], order_by, {"size": F.col("size")}
        )
        epochs = F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
        remainder = F.col("target") - epochs * F.col("source_size")
        is_sampled = F.col("size_before") + F.col("size") / 2 < remainder
        copies = (epochs + is_sampled.cast("long")).alias("copies")
        plan = join_lookup(cumulative, targets, ["source_key"])
        return scratch.keep(
            plan.select(
                "doc_id", "source_key.source", "size", "source_size", "target", copies
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by the number of ``copies`` planned for its ``doc_id``.

    Rows with a duplicate id each use the maximum count for that id. Null ids are dropped.
    """
    copies = plan.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    repeated_ids = copies.select(
        F.explode(F.array_repeat("doc_id", "copies")).alias("doc_id")
    )
    return docs.join(repeated_ids, "doc_id").select(docs["*"])


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join and grouping key."""
    return F.struct("source").alias("source_key")


def _hash_to_uniform(seed: int, column: str) -> Column:
    """Hash the seed and column to a deterministic uniform value in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 64 - _UNIFORM_BITS)
    return (bits + 0.5) / float(1 << _UNIFORM_BITS)


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, weight * level)``.

    Sources reach their caps in ascending order of ``cap / weight``. For each source, assuming that
    all earlier ones are capped gives a lower bound on the shared level. The bound is exact for one
    source, so the level is the maximum of these bounds.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    total = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cumulative = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source_key"],
        {"cap": cap, "weight": weight},
    )
    uncapped_weight = F.greatest(F.col("weight_total") - F.col("weight_before"), weight)
    level = (
        cumulative.agg(F.max((total - F.col("cap_before")) / uncapped_weight)).first()[
            0
        ]
        or 0.0
    )
    target = F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    return sources.select("source_key", "source_size", target.alias("target"))
