"""Tests for chat formatting against an independent parser. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from ledgersieve import session
from ledgersieve.llm import chat, queries
from ledgersieve.llm.chat_templates import CHATML, HEADINGS, ChatTemplate
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, with_extra_columns
from tests.rows import configured

# The control strings overlap themselves and each other, and the end of a turn's text can be a
# prefix of the closing delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "##", "|", "\n\n", spacing="", reserved=("#$#",), escape="~"
)
ROLES = [
    "user",
    "assistant",
    "assistant",
    "Assistant",
    "tool: x|\n",
    "\\user",
    "~é +%",
    "",
    None,
]


def create_conversations_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn int, role string, text string"
    )


def parse_turns(text, template):
    """Parse formatted text character by character into (role, content, content span) tuples."""
    pos = 0
    turns = []
    control_first_chars = {control[0] for control in template.controls}
    roles = {label: role for role, label in template.labels.items()}
    while pos < len(text):
        assert text.startswith(template.opening, pos)
        start = text.index(template.separator, pos + len(template.opening))
        label = text[pos + len(template.opening) : start]
        role = (
            unquote_plus(label[1:])
            if label[:1] == template.escape
            else roles.get(label, label)
        )
        pos = start = start + len(template.separator)
        content = []
        while not text.startswith(template.controls, pos):
            content.append(text[pos])
            pos += (
                2
                if text[pos] in control_first_chars and text[pos + 1] == template.escape
                else 1
            )
        assert text.startswith(template.closing + template.spacing, pos)
        turns.append((role, "".join(content), {"start": start, "stop": pos}))
        pos += len(template.closing + template.spacing)
    return turns


def group_sorted_turns(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_summary(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_hash, len(loss_text), loss_hash


def collect_summaries(df):
    return {row[0]: row[1:5] for row in queries.conversation_summaries(df).collect()}


def test_escapes_only_conflicting_turns(spark):
    rows = [
        (1, 0, "user", r"Is C:\dir #1 <b>?"),
        (1, 1, "assistant", r"\### User: </turn> <\ 🙂"),
    ]
    (row,) = chat.format_conversations(
        create_conversations_df(spark, rows), train_on_closing=True
    ).collect()
    answer = r"\#\## User: <\/turn> <\\ 🙂</turn>"
    assert row.formatted == f"### User: {rows[0][3]}</turn>\n### Assistant: {answer}\n"
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [answer]
    assert (row.part, row.n_turns, row.n_escaped) == (0, 2, 1)


@pytest.mark.parametrize("template", [HEADINGS, CHATML, OVERLAPPING_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        *template.controls,
        template.separator,
        template.spacing,
        template.escape,
    ]
    injected_boundary = (
        template.closing
        + template.spacing
        + template.opening
        + "user"
        + template.separator
    )
    fragments = [
        *markers,
        *"".join(markers),
        *(marker[1:] for marker in markers),
        injected_boundary,
        "\ufeff",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(3000)]
    roles = [*ROLES, *template.controls]
    rows = [
        (n % 400, n, rng.choice(roles), t)
        for n, t in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]

    formatted_df = chat.format_conversations(
        create_conversations_df(spark, rows), template
    )
    actual = by_id(chat.parse_conversations(formatted_df, template), "conv_id")
    expected = group_sorted_turns(rows)
    assert len(actual) == len(expected)
    for row in actual:
        parsed, turns = (
            parse_turns(row["formatted"], template),
            expected[row["conv_id"]],
        )
        assert (
            [turn[:2] for turn in parsed]
            == [tuple(t.values()) for t in row["turns"]]
            == turns
        )
        assert row["loss_spans"] == [
            span for role, _, span in parsed if role == "assistant"
        ]
        assert row["loss_texts"] == [
            text for role, text in turns if role == "assistant"
        ]


def test_overlap_with_closing_delimiter_requires_second_escape(spark):
    df = create_conversations_df(
        spark, [(1, 0, "a", "x\ny\n\nz"), (1, 1, "b", "x\ny\n")]
    )
    (row,) = chat.format_conversations(df, OVERLAPPING_TEMPLATE).collect()
    assert row.formatted == "##a|x\ny\n~\nz\n\n##b|x\n~y\n~\n\n"


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        None,
        "no turn",
        "### User: a</turn>\n### User: cut",
        "### User: a</turn>b</turn>\n",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "formatted string")
    parsed = [row[0] for row in df.select(HEADINGS.parse(df.formatted)).collect()]
    assert parsed == [None, None, [("user", "a"), None], [None]]


def test_splits_oversized_conversation_without_data_loss(spark):
    rows = [
        (7 if n % 3 else n, n // 2, ROLES[n % 2], f"</turn> {n}") for n in range(900)
    ]
    df = create_conversations_df(spark, rows)
    (unsplit,) = chat.format_conversations(df).where("conv_id = 7").collect()
    with configured(spark, {session.MAX_GROUP_ROWS: 200}):
        split_df = chat.parse_conversations(
            chat.format_conversations(df, part_chars=500)
        )
        parts = split_df.where("conv_id = 7").orderBy("part").collect()
        assert collect_summaries(df) == {
            key: compute_expected_summary(turns)
            for key, turns in group_sorted_turns(rows).items()
        }
    assert "".join(part.formatted for part in parts) == unsplit.formatted
    assert max(len(part.formatted) for part in parts) < 550
    answers = [
        text for role, text in group_sorted_turns(rows)[7] if role == "assistant"
    ]
    assert [text for part in parts for text in part.loss_texts] == answers


def test_summaries_handle_sample_data_nulls_ties_duplicates_and_long_texts(
    spark, folder
):
    sample_rows = pq.read_table(f"{folder}/conversations.parquet").to_pylist()
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"]) for row in sample_rows
    ]
    rows += [
        (-1, 0, "user", "b"),
        (-1, None, "assistant", "z"),
        *[(-1, 0, "user", "a")] * 2,
    ]
    rows += [
        (-2, None, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", None),
    ]
    rows += [(-3, turn, "assistant", f"{turn}é" * 400_000) for turn in range(4)]
    df = with_extra_columns(
        create_conversations_df(spark, rows), "level", "label", "start", "part", "turns"
    )
    assert collect_summaries(df) == {
        key: compute_expected_summary(turns)
        for key, turns in group_sorted_turns(rows).items()
    }
    assert collect_summaries(df.limit(0)) == {}


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, string(X'61FF') AS text"
    )
    assert collect_summaries(df) == {1: compute_expected_summary([("user", "a\ufffd")])}


def test_plan_has_one_shuffle_and_no_python_udfs(spark, folder, capsys):
    queries.conversation_summaries(
        spark.read.parquet(f"{folder}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "marks",
    [
        ("#", ":", "</t>"),
        ("##", "", "</t>"),
        ("##", ":", "<\\t>"),
        ("\n#", "\n", "</t>"),
    ],
)
def test_rejects_unparseable_templates(marks):
    with pytest.raises(ValueError, match="cannot be parsed"):
        ChatTemplate(*marks)
