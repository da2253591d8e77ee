"""Tests that formatted conversations round-trip exactly. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from taskloom.llm import chat
from taskloom.llm.chat import ChatTemplate, format_turns, validate_conversations
from taskloom.llm.jobs import audit_chat_format
from taskloom.sources.tables import create_small_table
from tests.llm.corpus import generate_prose, with_conflicting_columns

CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", (), "\\", loss_on_turn_end=True
)


def make_turns_df(spark, rows):
    df = create_small_table(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return with_conflicting_columns(df).repartition(3)


def sha256(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_escaping_prevents_marker_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    markers = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        template.escape,
        *"0123\n 😀",
    ]
    rows = [
        (1, n, *("".join(rng.choices(fragments, k=k)) for k in (2, 9)))
        for n in range(300)
    ]
    segments = [
        s.text
        for row in sorted(format_turns(make_turns_df(spark, rows), template).collect())
        for s in row.segments
    ]
    assert not any(marker in body for body in segments[1::3] for marker in markers)
    parsed = spark.range(1).select(template.parse(F.lit("".join(segments)))).first()[0]
    assert [tuple(turn) for turn in parsed] == [row[2:] for row in rows]


def test_format_turns_emits_segments_with_loss_flags(spark):
    formatted_df = format_turns(
        make_turns_df(spark, [(1, 7, "assistant", "Hello"), (1, 3, "user", "Hi")]),
        CUSTOM_TEMPLATE,
    )
    assert [
        tuple(segment)
        for row in sorted(formatted_df.collect())
        for segment in row.segments
    ] == [
        *[("<|im_start|>user<|im_sep|>", False), ("Hi", False), ("<|im_end|>", False)],
        *[
            ("<|im_start|>assistant<|im_sep|>", False),
            ("Hello", True),
            ("<|im_end|>", True),
        ],
    ]


def test_validation_detects_invalid_role_sequences_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 2)
    cases = {
        "system user assistant tool assistant user assistant": (None, True),
        "user assistant user": (None, False),
        "assistant user assistant": (1, False),
        "user assistant assistant user assistant": (3, False),
        "user assistant user narrator assistant": (4, False),
    }
    rows = [
        (n, turn, role, "x")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split(), -2)
    ]
    results = sorted(
        validate_conversations(format_turns(make_turns_df(spark, rows))).collect()
    )
    assert [(row.first_fault, row.is_valid) for row in results] == list(cases.values())


def test_audit_hashes_edge_case_conversations(spark):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>[INST] ok [/INST]"),
        ],
        2: [(0, None, "who"), (1, "assistant", None), (None, "user", "z")],
        3: [(2, "assistant", "é"), (2, "assistant", "é"), (2, "user", "")],
        None: [(0, "assistant", generate_prose(1, 50_000))],
        4: [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(5000)],
    }
    audit_df = audit_chat_format(
        make_turns_df(
            spark,
            [
                (conv_id, *row)
                for conv_id, rows in conversations.items()
                for row in rows
            ],
        )
    )
    actual = {
        row.conv_id: (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256)
        for row in audit_df.collect()
    }
    for conv_id, rows in conversations.items():
        loss_text = "".join(text or "" for _, role, text in rows if role == "assistant")
        transcript_hash = sha256(
            f"{role or ''}\n{text or ''}\n" for _, role, text in rows
        )
        assert actual[conv_id] == (
            len(rows),
            transcript_hash,
            len(loss_text),
            sha256(loss_text),
        )


def test_audit_of_empty_input_returns_no_rows(spark):
    assert audit_chat_format(make_turns_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "settings",
    [{"escape": "/"}, {"escape": "~~"}, {"reserved": ("1st",)}, {"turn_end": ""}],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
