"""Reconstruct chat conversations from messages that quote each other, such as email or forum posts.

Reply relationships are inferred from quotations alone. Each message is split into sentences tagged
with their quote level. A quoted sentence is attributed to the most recent earlier message that
wrote it, and a reply's parent is chosen by a weighted vote over those attributions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    limit_arrow_batch_size,
    slice_by_size,
    estimate_row_sizes,
)
from linemill.llm.quoted_text import PARSED_MESSAGE_SCHEMA, parse_messages
from linemill.llm.scratch import ScratchDirectory
from linemill.operators.joins import join_lookup
from linemill.operators.ordering import with_running_totals

CHAT_ML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_TEXT_BYTES_PER_BATCH = 1 << 20


def build_conversations(
    messages: DataFrame, template: str = CHAT_ML_TEMPLATE
) -> DataFrame:
    """Thread ``(message_id, sent_at, role, text)`` into conversations, with one row per message.

    - ``conversation_id``: the id of the conversation's root message.
    - ``position``: zero-based, ordered by ``depth`` and then time, so a reply follows its parent.
    - ``message_id``, ``parent_id`` (null for the root message), ``depth`` and ``role``.
    - ``text``: the message with its quotations and their attribution lines removed.
    - ``chat``: role and text rendered with ``template``. Concatenate by position for a transcript.

    Quotations are lines prefixed with ``>``. Matching ignores case, punctuation and line breaks,
    and a quotation may cover only some of the original sentences. Only earlier messages can be
    quoted; timestamp ties are broken by id and null timestamps sort first. If less than half of the
    outermost quotation can be attributed, the next quote level is used. A message with no match
    starts a new conversation.

    A null text is treated as empty and a null role is rendered as ``user``. Rows are deduplicated
    by id, keeping the earliest, and rows with a null id are dropped. Other columns are ignored, and
    empty input gives an empty result. Large conversations and frequent sentences are never
    collected into a single task.
    """
    limit_arrow_batch_size(messages.sparkSession)
    with ScratchDirectory(messages.sparkSession, "conversations") as scratch:
        parsed = _deduplicate_messages(
            scratch.store(_parse_message_rows(messages)), scratch
        )
        replies = _resolve_roots(scratch.store(_find_parents(parsed, scratch)), scratch)
        threaded = scratch.store(
            parsed.join(replies, "message_id", "left").select(
                F.coalesce("ancestor", "message_id").alias("conversation_id"),
                "message_id",
                "parent_id",
                F.zeroifnull("depth").alias("depth"),
                "sent_at",
            )
        )
        order_by = ["depth", "sent_at", "message_id"]
        ordered = with_running_totals(
            threaded, ["conversation_id"], order_by, {"n": F.lit(1)}
        )
        turns = ordered.join(parsed, "message_id").select(
            "conversation_id",
            F.col("n_before").alias("position"),
            *("message_id", "parent_id", "depth", "role", "text"),
        )
        chat = F.format_string(template, F.coalesce("role", F.lit("user")), "text")
        return scratch.keep(turns).withColumn("chat", chat)


def _parse_message_rows(messages: DataFrame) -> DataFrame:
    """Parse each row into its unquoted text and sentence hashes, to avoid shuffling quoted text."""

    @F.arrow_udf(PARSED_MESSAGE_SCHEMA)
    def parse(texts: pa.Array) -> pa.Array:
        batches = slice_by_size(estimate_row_sizes(texts), _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays([parse_messages(texts[batch]) for batch in batches])

    header_cols = ("message_id", "sent_at", "role")
    return (
        messages.filter("message_id is not null")
        .select(
            *header_cols,
            F.xxhash64("text").alias("digest"),
            parse("text").alias("parsed"),
        )
        .select(
            *header_cols,
            "digest",
            "parsed.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _deduplicate_messages(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Keep the earliest materialized row per id. The lookup table holds only duplicated ids."""
    earliest = F.min_by("row", F.struct("sent_at", "role", "digest")).alias("earliest")
    id_counts = df.groupBy("message_id").agg(earliest, F.count("*").alias("n"))
    joined = join_lookup(
        df, scratch.store(id_counts.filter("n > 1").drop("n")), ["message_id"], "left"
    )
    return joined.filter("earliest is null or earliest = row").drop(
        "earliest", "digest", "row"
    )


def _attribute_quotations(parsed: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add each quoted sentence's latest earlier ``author`` and its number of authors so far.

    Most sentences have a single author and need only a lookup. For the rest, authors are numbered
    chronologically and each quotation joins to the preceding one, so the join never fans out.
    """
    message = F.col("message")
    is_original = F.col("level") == 0
    sentences = parsed.select(
        F.struct("sent_at", "message_id").alias("message"), F.inline("sentences")
    )
    author_stats = scratch.store(
        sentences.filter(is_original)
        .groupBy("hash")
        .agg(F.count("*").alias("authors_before"), F.min(message).alias("author"))
    )
    rare_quotes = (
        sentences.filter(~is_original)
        .join(author_stats, "hash", "left")
        .filter(F.zeroifnull("authors_before") <= 1)
        .withColumn("author", F.when(F.col("author") < message, F.col("author")))
    )

    common_hashes = author_stats.filter("authors_before > 1").select("hash")
    common_sentences = scratch.store(
        join_lookup(sentences, common_hashes, ["hash"], "left_semi")
    )
    order_by = [message, F.desc("level")]
    sum_exprs = {"authors": is_original.cast("long")}
    numbered = scratch.store(
        with_running_totals(common_sentences, ["hash"], order_by, sum_exprs)
    )
    originals = numbered.filter(is_original).select(
        "hash",
        (F.col("authors_before") + 1).alias("authors_before"),
        message.alias("author"),
    )
    common_quotes = numbered.filter(~is_original).join(
        originals, ["hash", "authors_before"], "left"
    )
    return rare_quotes.union(common_quotes.select(rare_quotes.columns))


def _find_parents(parsed: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return ``(message_id, parent_id)`` for each message whose quotations can be attributed.

    Each quoted sentence votes for its author, weighted by its length divided by its author count.
    """
    weight = F.floor(
        F.try_divide(1000 * F.col("n_bytes").cast("long"), "authors_before")
    )
    votes = (
        _attribute_quotations(parsed, scratch)
        .groupBy("message.message_id", "level", "author")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum(weight).alias("weight"))
    )
    has_author = F.col("author").isNotNull()
    net_matched_bytes = F.sum(
        F.when(has_author, F.col("n_bytes")).otherwise(-F.col("n_bytes"))
    )
    best_parent = F.max_by(
        "author.message_id", F.struct(-F.col("level"), "weight", "author")
    )
    return (
        votes.repartition("message_id")
        .withColumn(
            "balance", net_matched_bytes.over(Window.partitionBy("message_id", "level"))
        )
        .filter(has_author & (F.col("balance") >= 0))
        .groupBy("message_id")
        .agg(best_parent.alias("parent_id"))
    )


def _resolve_roots(parents: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add each reply's root ``ancestor`` and its ``depth`` below that root.

    Uses pointer jumping, so a chain of ``n`` replies takes ``O(log n)`` iterations.
    """
    replies = parents.withColumns(
        {
            "ancestor": F.col("parent_id"),
            "depth": F.lit(1).cast("long"),
            "at_root": F.lit(False),
        }
    )
    while not replies.filter("not at_root").isEmpty():
        ancestors = replies.select(
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "depth", "at_root").alias("above"),
        )
        joined = replies.filter("not at_root").join(ancestors, "ancestor", "left")
        updated = joined.select(
            "message_id",
            "parent_id",
            F.coalesce("above.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
            F.coalesce("above.at_root", F.lit(True)).alias("at_root"),
        )
        replies = scratch.store(replies.filter("at_root").unionByName(updated))
    return replies
