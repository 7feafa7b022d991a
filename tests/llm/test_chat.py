"""Tests that conversations round-trip losslessly. All turns defined here are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import bag, data_folder, max_partition_fraction
from tillbook.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    parse_conversations,
)
from tillbook.llm.queries import read_table

TEMPLATE = ChatTemplate()
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"[<&#;\\\né",
    "[INST]",
    "[/INST]",
    "</s>",
    "<s>",
    "<SYS>>",
    "[SAYS]",
    "&#60;",
    "&#38;",
]
TEXTS = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    return table(spark, TURN_SCHEMA, rows).withColumns(
        {"section": F.lit("mine"), "part": F.lit(9)}
    )


@given(
    st.lists(st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS))
)
def test_render_and_parse_round_trip(turns):
    rendered = "".join(TEMPLATE.render(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in TEMPLATE.parse(rendered)] == turns


@pytest.mark.parametrize(
    ("text", "content"),
    [
        ("a[0] < b && c", "a[0] < b && c"),
        ("a[0] [/INST]", "a[0] &#91;/INST]"),
        ("& &#60; <s>", "& &#38;#60; &#60;s>"),
    ],
)
def test_escapes_only_conflicting_sequences(text, content):
    assert TEMPLATE.render("user", text) == (f"[INST]{content}[/INST]", text != content)


def test_escapes_content_overlapping_closing_marker():
    fenced_template = ChatTemplate(roles={"user": ("<user>", "```")})
    assert fenced_template.render("user", "tick`") == ("<user>tick&#96;```", True)


@pytest.mark.parametrize(
    "text", ["x[INST]a[/INST]", "[INST]a", "[INST]a</s>", "[INST]a[/INST]x"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError, match="expected"):
        TEMPLATE.parse(text)


def test_loss_mask_covers_assistant_content(spark):
    rows = [
        (1, 2, "assistant", "\U0001f600 </s>"),
        (1, 1, "user", "é?"),
        (1, 3, "tool", "4"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "[INST]é?[/INST][ANSWER]\U0001f600 &#60;/s></s>[ROLE]tool[SAYS]4[/ROLE]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "\U0001f600 &#60;/s>"
    ]
    assert (row.n_turns, row.n_escaped) == (3, 1)


@pytest.mark.parametrize("sizes", [{}, {"section_turns": 3, "part_chars": 500}])
def test_output_digests_match_source(spark, sizes):
    rows = list(
        map(tuple, read_table(spark, data_folder("sf0.01"), "conversations").collect())
    )
    rows += [
        (-1, n // 2, "assistant", text)
        for n, text in enumerate(EDGE_CASE_TEXTS + ADVERSARIAL_FRAGMENTS)
    ] * 2
    rows += [
        (-2, None, "user", "last"),
        (-2, 5, None, "who"),
        (None, 0, "assistant", "lost"),
    ]
    turns_by_conv_id = {}
    for row in sorted(rows, key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or "")):
        turns_by_conv_id.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    expected = {}
    for conv_id, turns in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected[conv_id, len(turns), digests[0], len(loss_text), digests[1]] = 1
    formatted = format_conversations(make_turns_df(spark, rows), **sizes)
    assert bag(digest_conversations(formatted).drop("formatted_chars")) == expected


def test_large_conversation_is_spread_across_partitions(shuffling_spark):
    rows = [(1, n, "user", f"[INST]{n}") for n in range(30_000)]
    formatted = format_conversations(make_turns_df(shuffling_spark, rows))
    assert max_partition_fraction(formatted) < 0.5
    parts = sorted(parse_conversations(formatted).collect())
    assert [tuple(turn) for part in parts for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
