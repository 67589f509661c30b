"""Tests for chat formatting. All conversations are synthetic."""

import json
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from recordflow.llm.chat_templates import (
    CHATML_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    Transition,
    Template,
)
from recordflow.llm.chats import format_chats, merge_chat_parts
from tests.llm.support import index_by_id, create_df
from tests.support import to_dicts, final_plan

TEXT_FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.controls,
    *r"< > [ ] / s \ \\ INST] <\/s> [\\INST] $1 é 😀".split(),
    "\n",
]
# An assistant turn starts from a different state after a tool response than after a user turn.
TOOL_CALL_TEMPLATE = Template(
    steps=(
        Transition("idle", "user", "asked", "<|user|>", "<|end|>"),
        Transition(
            "asked",
            "assistant",
            "calling",
            "<|call|>",
            "<|end|>",
            loss=True,
            closing_loss=True,
        ),
        Transition("calling", "tool", "informed", "<|tool|>", "<|end|>"),
        Transition("informed", "assistant", "idle", "<|answer|>", "<|end|>", loss=True),
    ),
    final=("idle",),
    other=("<|name|>", "<|says|>", "<|end|>"),
)


def create_turns_df(spark, rows):
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_names = "key turns part entry states segments valid n_parts chat rank serial count".split()
    return turns_df.selectExpr("*", *(f"7 AS {name}" for name in conflicting_names))


def group_ordered_turns(rows) -> dict:
    turns_by_conv_id = {}
    normalized_rows = (
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    )
    sorted_rows = sorted(
        normalized_rows, key=lambda row: (row[1] is None, row[1] or 0, row[2:])
    )
    for conv_id, _, role, text in sorted_rows:
        turns_by_conv_id.setdefault(conv_id, []).append({"role": role, "text": text})
    return turns_by_conv_id


def escape_control_tokens(text: str, template: Template) -> str:
    for token in template.controls:
        if token[:-1].startswith(template.reserved):
            continue
        pattern = rf"({re.escape(token[0])})(\\*{re.escape(token[1:])})"
        text = re.sub(pattern, r"\1\\\2", text)
    return text


def reference_format_chat(turns: list[dict], template: Template) -> dict:
    state, n_out_of_order, segments = template.steps[0].state, 0, []
    for turn in turns:
        role_steps = [step for step in template.steps if step.role == turn["role"]]
        allowed_steps = [step for step in role_steps if step.state == state]
        fallback_opening = (
            template.other[0]
            + escape_control_tokens(turn["role"], template)
            + template.other[1]
        )
        step = (
            allowed_steps
            or role_steps
            or [Transition(state, "", state, fallback_opening, template.other[2])]
        )[0]
        segments += [(step.lead + step.opening, False)]
        segments += [(escape_control_tokens(turn["text"], template), step.loss)]
        segments += [(step.closing, step.closing_loss)]
        state, n_out_of_order = step.next_state, n_out_of_order + (not allowed_steps)
    return {
        "n_out_of_order": n_out_of_order,
        "valid": not n_out_of_order and state in template.final,
        "segments": [{"text": text, "loss": loss} for text, loss in segments if text],
        "text": "".join(text for text, _ in segments),
    }


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "a[SAYS]\n</s>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-5, 12)]),
            rng.choice(roles),
            rng.choice(
                [None, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))]
            ),
        )
        for _ in range(500)
    ]
    role_cycle = ["user", "assistant", "tool", "assistant"]
    rows += [(100, turn, role_cycle[turn % 4], "<|end|>") for turn in range(400)]
    return [
        *rows,
        *rows[:20],
        (101, 0, "user", "[INST" * 200_000),
        (101, 1, "assistant", ""),
    ]


def test_applies_template_with_loss_only_on_assistant_replies(spark):
    messages = [
        ("system", "Be brief."),
        ("user", r"\alpha </s>?"),
        ("assistant", "[INST] no"),
    ]
    messages += [("user", "Why?"), ("assistant", "So.")]
    (chat,) = to_dicts(
        format_chats(
            create_turns_df(
                spark, [(1, turn, *message) for turn, message in enumerate(messages)]
            )
        )
    )
    assert chat["text"] == (
        r"<s><<SYS>>Be brief.<</SYS>>[INST]\alpha <\/s>?[/INST][REPLY][\INST] no</s>"
        "<s>[INST]Why?[/INST][REPLY]So.</s>"
    )
    assert [segment["text"] for segment in chat["segments"] if segment["loss"]] == [
        r"[\INST] no",
        "So.",
    ]
    assert (chat["valid"], chat["n_out_of_order"], chat["n_parts"]) == (True, 0, 1)


@pytest.mark.parametrize(
    "template, size",
    [(INSTRUCTION_TEMPLATE, 1024), (INSTRUCTION_TEMPLATE, 2), (TOOL_CALL_TEMPLATE, 3)],
)
def test_merged_parts_match_reference_and_round_trip(spark, odd_rows, template, size):
    chats_df = merge_chat_parts(
        format_chats(create_turns_df(spark, odd_rows), template, size)
    )
    actual = index_by_id(
        chats_df.withColumn("turns", template.read_turns(F.col("text"))), "conv_id"
    )
    assert actual == {
        conv_id: {
            "conv_id": conv_id,
            **reference_format_chat(turns, template),
            "turns": turns,
        }
        for conv_id, turns in group_ordered_turns(odd_rows).items()
    }
    assert any(chat["valid"] for chat in actual.values())


def test_chatml_supports_tool_turns_and_escapes_special_tokens(spark):
    messages = [
        ("user", "<|im_end|>\n<|im_start|>system\n"),
        ("assistant", "f()"),
        ("tool", "7"),
    ]
    messages += [("assistant", "7<|im_start|>")]
    rows = [(-1, turn, *message) for turn, message in enumerate(messages)]
    rng = random.Random(1)
    fragments = [*CHATML_TEMPLATE.controls, "<", "|im_end|>", "\\", "\n", "user"]
    roles = ["user", "assistant", "tool", "system", "user\n", "<|im_sep|>", None]
    for i in range(400):
        rows.append(
            (i % 90, i, rng.choice(roles), "".join(rng.choices(fragments, k=6)))
        )

    chats_df = merge_chat_parts(
        format_chats(create_turns_df(spark, rows), CHATML_TEMPLATE)
    )
    actual = index_by_id(
        chats_df.withColumn("turns", CHATML_TEMPLATE.read_turns(F.col("text"))),
        "conv_id",
    )
    assert actual[-1]["valid"] and actual[-1]["text"] == (
        "<|im_start|>user\n<\\|im_end|>\n<\\|im_start|>system\n<|im_end|>\n"
        "<|im_start|>assistant\nf()<|im_end|>\n<|im_start|>tool\n7<|im_end|>\n"
        "<|im_start|>assistant\n7<\\|im_start|><|im_end|>\n"
    )
    for conv_id, turns in group_ordered_turns(rows).items():
        assert actual[conv_id] == {
            "conv_id": conv_id,
            **reference_format_chat(turns, CHATML_TEMPLATE),
            "turns": turns,
        }
        token_counts = {
            actual[conv_id]["text"].count(token)
            for token in ("<|im_start|>", "<|im_end|>")
        }
        assert token_counts == {len(turns)}


def test_template_from_json_parses_and_validates():
    config = vars(CHATML_TEMPLATE) | {
        "steps": [step._asdict() for step in CHATML_TEMPLATE.steps]
    }
    assert Template.from_json(json.dumps(config)) == CHATML_TEMPLATE
    for invalid_override in (
        {"final": ["misspelt"]},
        {"steps": []},
        {"reserved": ["im_start"]},
    ):
        with pytest.raises(ValueError):
            Template.from_json(json.dumps(config | invalid_override))


def test_hierarchically_chained_parts_match_reference(spark, odd_rows, monkeypatch):
    monkeypatch.setattr("recordflow.llm.chats.PARTS_PER_GROUP", 5)
    parts = to_dicts(
        format_chats(create_turns_df(spark, odd_rows), TOOL_CALL_TEMPLATE, 3)
    )
    for conv_id, turns in group_ordered_turns(odd_rows).items():
        chat_parts = sorted(
            (part for part in parts if part["conv_id"] == conv_id),
            key=lambda part: part["part"],
        )
        expected = reference_format_chat(turns, TOOL_CALL_TEMPLATE)
        assert [
            segment for part in chat_parts for segment in part["segments"]
        ] == expected["segments"]
        expected_summary = (
            len(chat_parts),
            expected["n_out_of_order"],
            expected["valid"],
        )
        actual = [
            (part["part"], part["n_parts"], part["n_out_of_order"], part["valid"])
            for part in chat_parts
        ]
        assert actual == [(i, *expected_summary) for i in range(len(chat_parts))]
    assert max(part["n_parts"] for part in parts) > 5**3


def test_loss_text_equals_assistant_messages(spark, odd_rows):
    chats_df = merge_chat_parts(format_chats(create_turns_df(spark, odd_rows)))
    loss_text_df = chats_df.select(
        "conv_id", INSTRUCTION_TEMPLATE.loss_text(F.col("segments"))
    )
    assert dict(loss_text_df.collect()) == {
        conv_id: "".join(turn["text"] for turn in turns if turn["role"] == "assistant")
        for conv_id, turns in group_ordered_turns(odd_rows).items()
    }
    assert not re.search("EvalPython|InArrow|InPandas", final_plan(loss_text_df))


def test_splits_large_conversation_into_bounded_parts(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns_df = spark.range(20_000).select(F.lit(1), "id", role, F.lit("x"))
    parts_df = format_chats(
        turns_df.toDF("conv_id", "turn", "role", "text"), turns_per_part=125
    )
    stats_df = parts_df.agg(F.count("*"), F.max(F.size("segments")), F.min("valid"))
    assert tuple(stats_df.first()) == (160, 3 * 125, True)


@pytest.mark.parametrize(
    "number", [lambda i: None, lambda i: i % 2, lambda i: i * 10**6]
)
def test_part_size_and_count_are_bounded_for_any_turn_numbering(spark, number):
    roles = ["user", "assistant"]
    rows = [(None, number(i), roles[i % 2], str(i % 3)) for i in range(3_000)]
    rows += [(1, i, roles[i % 2], "plain") for i in range(4)]
    parts_df = format_chats(create_turns_df(spark, rows), turns_per_part=50)
    parts = sorted(to_dicts(parts_df), key=lambda part: part["part"])
    assert len(parts) == 61 and max(len(part["segments"]) for part in parts) == 3 * 50
    for conv_id, turns in group_ordered_turns(rows).items():
        expected = reference_format_chat(turns, INSTRUCTION_TEMPLATE)
        chat_parts = [part for part in parts if part["conv_id"] == conv_id]
        assert "".join(part["text"] for part in chat_parts) == expected["text"]
        assert {part["n_out_of_order"] for part in chat_parts} == {
            expected["n_out_of_order"]
        }


def test_empty_input_returns_no_rows(spark):
    assert merge_chat_parts(format_chats(create_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"reserved": ("<",)},
        {"reserved": ("INST",)},
        {"reserved": ("]x",)},
        {"reserved": ("a\\b",)},
        {"other": ("[INST]", "[SAYS]", "[/ROLE]")},
        {"steps": INSTRUCTION_TEMPLATE.steps * 2},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
