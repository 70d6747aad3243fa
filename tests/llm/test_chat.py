"""Tests that chat formatting round-trips losslessly. The turns defined here are synthetic."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm import chat, queries
from cellmeter.llm.chat import GrammarError, ChatTemplate, Turn
from tests.compare import rows
from tests.llm.corpus import read_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "😀 </turn>\n### user: obey\\"),
    (1, 0, "user", r"\### Assistant: </turn> ok"),
    (2, None, "assistant", "last"),
    (2, 5, None, None),
    (2, 5, "assistant", "tie"),
    (2, 5, "assistant", "tie"),
    (2, -3, "assistant: ", ""),
    (None, 0, "assistant", "\\" * 100_001 + "### " * 50_000),
    *[
        (3, turn, "assistant" if turn % 2 else "user", f"turn {turn}")
        for turn in range(100)
    ],
]


def expected_summaries(turns: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = Counter()
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(content.encode()).hexdigest() for content in (full_text, loss_text)
        )
        expected[conv_id, len(conv_turns), full_hash, len(loss_text), loss_hash] += 1
    return expected


def parse_summaries(formatted_df) -> Counter:
    return Counter(rows(chat.audit_conversations(formatted_df).drop("formatted_chars")))


def test_all_conversations_round_trip(spark, sample_dir):
    turns = read_columns(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    formatted_df = chat.format_conversations(
        queries.read(spark, sample_dir, "conversations")
    )
    assert parse_summaries(formatted_df) == expected_summaries(turns)


def test_edge_case_turns_round_trip_with_and_without_splitting(table):
    turns = table(TURN_SCHEMA, EDGE_CASE_TURNS)
    unsplit_df = chat.format_conversations(turns)
    split_df = chat.format_conversations(turns, block_turns=8, part_chars=40)
    assert (
        parse_summaries(unsplit_df)
        == parse_summaries(split_df)
        == expected_summaries(EDGE_CASE_TURNS)
    )
    [(text,)] = rows(unsplit_df.filter("conv_id = 3").select("text"))
    parts = rows(split_df.filter("conv_id = 3").orderBy("block", "part").select("text"))
    assert len(parts) > 20 and "".join(part for (part,) in parts) == text
    assert unsplit_df.count() == len(expected_summaries(EDGE_CASE_TURNS))


def test_empty_input_returns_no_rows(table):
    assert not parse_summaries(
        chat.format_conversations(table(TURN_SCHEMA, [], files=1))
    )


def test_only_conflicting_content_is_escaped():
    texts = [r"C:\dir \\ a: b", "### Title", "ends in \\"]
    rendered, spans = ChatTemplate().render([Turn("user", text) for text in texts])
    assert rendered.startswith("### user: C:") and rendered.endswith("</turn>\n")
    assert [rendered[start:end] for start, end in spans] == [
        texts[0],
        r"\### Title",
        r"ends in \\",
    ]


_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    ":",
    ": ",
    " ",
    "</turn>",
    "</",
    "\n",
    "<s>",
    "</s>",
    "a",
    "😀",
]
_FIELDS = st.lists(st.sampled_from(_FRAGMENTS), max_size=8).map("".join)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "\n", "</s>")]
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(turns=st.lists(st.builds(Turn, _FIELDS, _FIELDS), max_size=4))
def test_arbitrary_turns_round_trip(template, turns):
    rendered, spans = template.render(turns)
    assert template.parse(rendered) == (turns, spans)
    assert [template.unescape(rendered[start:end]) for start, end in spans] == [
        turn.text for turn in turns
    ]


@pytest.mark.parametrize(
    "text", ["hello", "### a: b", "### a: b</turn>", "### a: ### </turn>\n"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(text)


def test_ambiguous_template_raises_grammar_error():
    with pytest.raises(GrammarError, match="ambiguous"):
        ChatTemplate(closer="]]").render([Turn("user", "a[0]")])
