"""Tests for rebuilding conversations from quoted text. All messages are synthetic."""

import re
from itertools import groupby
from random import Random
from textwrap import fill, indent

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.quotations import build_conversations
from linemill.llm.quoted_text import parse_messages
from linemill.sources.inline import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import generate_sentence, with_conflicting_columns

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"
QUESTION = "How do I bleed a radiator? It stays cold at the top."

NESTED_REPLY = (
    f"It hisses.\r\n\r\n> Ann wrote:\r\n> > {QUESTION}\r\n>\r\n> Open the valve slowly."
)
INLINE_REPLY = "> IT STAYS COLD\n> at the top\nThat is air.\n\n> it stays cold at the top!\n\nSurely."

ARCHIVE = [
    (1, 10, "user", QUESTION),
    (
        2,
        20,
        "assistant",
        f"On Monday, Ann wrote:\n> {QUESTION}\n\nOpen the valve slowly.",
    ),
    (
        2,
        20,
        "assistant",
        f"On Monday, Ann wrote:\n> {QUESTION}\n\nOpen the valve slowly.",
    ),
    (3, 35, "user", "A later delivery under the same id."),
    (3, 30, "user", NESTED_REPLY),
    (4, 40, None, INLINE_REPLY),
    (5, 50, "user", f">> {QUESTION}\n> This answer was never archived.\nI doubt it."),
    (6, 5, "user", f"> {QUESTION}\nSent before the question."),
    (
        7,
        60,
        "user",
        "> Surely. But nobody here wrote all the rest of this.\nWho said that?",
    ),
    (8, None, "user", None),
    (9, 70, "user", ""),
    (10, 80, "user", "Hello there."),
    (11, 80, "user", "Hello there."),
    (12, 80, "assistant", "> Hello there."),
    (13, 80, "user", "Hello there."),
    (None, 1, "user", "Open the valve slowly."),
]


@pytest.fixture(scope="module")
def linked(spark):
    messages_df = with_conflicting_columns(
        create_local_dataframe(spark, ARCHIVE, MESSAGE_SCHEMA),
        "hash",
        "depth",
        "row",
        "parsed",
        "message",
    )
    result = build_conversations(messages_df).collect()
    assert len(result) == 13
    return {row.message_id: row for row in result}


def test_replies_are_linked_to_and_ordered_after_their_parents(linked):
    thread = sorted(
        (row for row in linked.values() if row.conversation_id == 1),
        key=lambda r: r.position,
    )
    assert [
        (row.position, row.message_id, row.parent_id, row.depth) for row in thread
    ] == [
        (0, 1, None, 0),
        (1, 2, 1, 1),
        (2, 4, 1, 1),
        (3, 5, 1, 1),
        (4, 3, 2, 2),
    ]


def test_removes_quoted_text_and_attribution_lines(linked):
    texts = [linked[message_id].text for message_id in (2, 3, 4, 8, 12)]
    assert texts == [
        "Open the valve slowly.",
        "It hisses.",
        "That is air.\n\nSurely.",
        "",
        "",
    ]
    assert linked[2].chat == "<|im_start|>assistant\nOpen the valve slowly.<|im_end|>\n"
    assert linked[4].chat.startswith("<|im_start|>user\n")


def test_messages_without_an_earlier_match_are_conversation_roots(linked):
    assert all(
        linked[i].conversation_id == i and linked[i].parent_id is None
        for i in (6, 7, 8, 9)
    )


def test_parent_ties_resolve_to_latest_preceding_message(linked):
    assert linked[12].parent_id == 11


def test_rebuilds_threads_with_deep_chain_high_fanout_and_long_message(
    spark, many_tasks
):
    rng = Random(1)
    parents = [None, *range(70), *[0] * 150, None]
    parents += [rng.randrange(message_id) for message_id in range(len(parents), 400)]
    bodies = [
        f"{generate_sentence(rng, 12)} {generate_sentence(rng, 20)} Thanks."
        for _ in parents
    ]
    bodies[30] = "\n".join(generate_sentence(rng, 10) for _ in range(20_000))
    messages, expected = [], []
    for message_id, parent in enumerate(parents):
        quoted = "" if parent is None else indent(fill(bodies[parent], 40), "> ")
        messages.append(
            (message_id, message_id, "user", f"{quoted}\n{bodies[message_id]}")
        )
        root, depth = (message_id, -1) if parent is None else expected[parent][2:4]
        expected.append((message_id, parent, root, depth + 1, bodies[message_id]))
    result = build_conversations(
        create_local_dataframe(spark, messages, MESSAGE_SCHEMA)
    )
    assert (
        rows(result, "message_id", "parent_id", "conversation_id", "depth", "text")
        == expected
    )


def reference_sentences(text: str) -> list[tuple[int, str]]:
    """Parse line by line into distinct ``(quote level, normalized sentence)`` pairs.

    Assumes the text has no attribution lines.
    """

    def get_quote_level(line: str) -> int | None:
        content = line.lstrip(" \t>")
        return line.removesuffix(content).count(">") if content else None

    sentences = []
    for level, lines in groupby(re.split(r"\r\n?|\n", text.lower()), get_quote_level):
        segments = re.split(r"(?<=[.!?])[ \t\n]|。", "\n".join(lines))
        sentences += [
            (level, "".join(filter(str.isalnum, segment))) for segment in segments
        ]
    return [sentence for sentence in dict.fromkeys(sentences) if sentence[1]]


TEXT_FRAGMENTS = st.sampled_from([*"aBé7日🙂.?。,> \t\n\r", "\n> ", "\n>> ", ". "])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_parsing_matches_per_message_reference(texts):
    hashes = {}
    for text, parsed in zip(
        texts, parse_messages(pa.array(texts, pa.string())).to_pylist()
    ):
        expected = reference_sentences(text or "")
        for (level, normalized), actual in zip(
            expected, parsed["sentences"], strict=True
        ):
            assert (actual["level"], actual["n_bytes"]) == (
                level,
                len(normalized.encode()),
            )
            assert hashes.setdefault(normalized, actual["hash"]) == actual["hash"]
    assert len(set(hashes.values())) == len(hashes)


def test_attribution_is_removed_only_before_quote_in_same_message():
    texts = [
        "Ann wrote:\n\n> Hello.\nHi.",
        "Ann wrote:\na poem",
        "Ann wrote:",
        "> Hello.",
    ]
    parsed = parse_messages(pa.array(texts))
    assert parsed.field("text").to_pylist() == ["Hi.", *texts[1:3], ""]


def test_empty_archive_returns_no_conversations(spark):
    assert (
        rows(build_conversations(create_local_dataframe(spark, [], MESSAGE_SCHEMA)))
        == []
    )
