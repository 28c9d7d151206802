"""All chat turns in these tests are synthetic, including those that mimic template markers."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from keepline.llm import chat, queries, tables
from keepline.llm.chat_templates import (
    LLAMA2_TEMPLATE,
    CHATML_TEMPLATE,
    Transition,
    ChatTemplate,
)
from keepline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, uses_python_udf
from tests.support import data_folder, explain_plan, stored_plans

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# Only every third turn has an opening marker, so a turn's markers depend on all preceding turns.
THREE_STATE_TEMPLATE = ChatTemplate(
    moves=(
        Transition("0", "user", "1", "", "<e>"),
        Transition("1", "user", "2", "", "<e>"),
        Transition("2", "user", "0", "<b>", "<e>"),
    ),
    final=("0",),
    controls=("<b>", "<e>", "<r>", "<t>", "]]"),
    misplaced=("<r>", "<t>", "<e>"),
    escape="\\",
)


def reference_format(
    turns: list[tuple[str, str]], template: ChatTemplate
) -> tuple[str, list[int], str]:
    """Format turns sequentially and return the text, the positions of misplaced turns and the verdict."""

    def escape_text(text: str) -> str:
        text = text.replace(template.escape, template.escape + ";")
        return "".join(
            char + template.escape * text.startswith(template.controls, i)
            for i, char in enumerate(text)
        )

    state, output, misplaced = template.moves[0].state, "", []
    for position, (role, text) in enumerate(turns):
        if transition := next(
            (t for t in template.moves if (t.state, t.role) == (state, role)), None
        ):
            state, output = (
                transition.then,
                output + transition.opening + escape_text(text) + transition.closing,
            )
        else:
            opening, separator, closing = template.misplaced
            output += (
                opening + escape_text(role) + separator + escape_text(text) + closing
            )
            misplaced.append(position)
    return (
        output,
        misplaced,
        (
            "out_of_order"
            if misplaced
            else "valid" if state in template.final else "unfinished"
        ),
    )


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return create_local_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA
    )


def collect_parts(formatted_df, template: ChatTemplate) -> dict:
    text = chat.formatted_text(col("segments"))
    derived_columns = {"text": text, "turns": chat.parse_turns(text, template)}
    derived_columns["learned"] = chat.loss_target_text(col("segments"), template)
    parts = defaultdict(list)
    for row in sorted(
        formatted_df.withColumns(derived_columns).collect(),
        key=lambda row: row.first_turn,
    ):
        parts[row.conv_id].append(row)
    return parts


def generate_adversarial_conversations(
    template: ChatTemplate, count: int, max_turns: int
) -> dict:
    """Generate conversations that mostly follow the template, with texts built from whole and partial markers."""
    rng = random.Random(5)
    markers = [
        *template.controls,
        *(marker for form in template.forms for marker in form[:2]),
    ]
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[2:] for m in markers),
        template.escape,
        ";",
        "1",
        " ",
        "\n",
        "🙂",
    ]
    conversations = {}
    for conv_id in range(count):
        state, turns = template.states[0], []
        for _ in range(rng.randint(1, max_turns)):
            transition = rng.choice([t for t in template.moves if t.state == state])
            state, role = transition.then, transition.role
            if rng.random() < 0.5 / max_turns:
                role = rng.choice(
                    [*template.roles, "", "narrator", *template.misplaced]
                )
            turns.append((role, "".join(rng.choices(fragments, k=rng.randint(0, 5)))))
        conversations[conv_id] = turns
    return conversations


def assert_matches_reference(
    parts: dict, conversations: dict, template: ChatTemplate
) -> None:
    assert parts.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        text, misplaced, verdict = reference_format(turns, template)
        assert "".join(part.text for part in parts[conv_id]) == text
        assert [tuple(turn) for part in parts[conv_id] for turn in part.turns] == turns
        assert "".join(part.learned for part in parts[conv_id]) == "".join(
            t for role, t in turns if role == "assistant"
        )
        assert [
            position for part in parts[conv_id] for position in part.misplaced_turns
        ] == misplaced
        assert {part.verdict for part in parts[conv_id]} == {verdict}


def test_formats_known_conversation_with_loss_mask(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Say </s>"),
        ("assistant", "No."),
        ("user", "␛"),
        ("assistant", "Ok"),
    ]
    row = chat.format_conversations(create_turns_df(spark, {1: turns})).first()
    assert "".join(segment.text for segment in row.segments) == (
        "<s>[INST] <<SYS>>\nBe brief.\n<</SYS>>\n\nSay <␛/s> [/INST] No. </s><s>[INST] ␛; [/INST] Ok </s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["No.", "Ok"]
    assert [s.text for s in row.segments if not s.marker] == [
        "Be brief.",
        "Say <␛/s>",
        "No.",
        "␛;",
        "Ok",
    ]
    assert (row.n_turns, row.misplaced_turns, row.verdict) == (5, [], "valid")
    row = chat.format_conversations(
        create_turns_df(spark, {1: turns}), replace(LLAMA2_TEMPLATE, learn_closing=True)
    ).first()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "No.",
        " </s>",
        "Ok",
        " </s>",
    ]


@pytest.mark.parametrize(
    "template", [LLAMA2_TEMPLATE, CHATML_TEMPLATE, THREE_STATE_TEMPLATE]
)
def test_adversarial_texts_match_reference_and_round_trip(spark, template):
    conversations = generate_adversarial_conversations(template, 400, 7)
    formatted_df = chat.format_conversations(
        create_turns_df(spark, conversations), template
    )
    parts = collect_parts(formatted_df, template)
    assert_matches_reference(parts, conversations, template)
    assert {rows[0].verdict for rows in parts.values()} == {
        "valid",
        "unfinished",
        "out_of_order",
    }
    assert not uses_python_udf(formatted_df)


@pytest.mark.parametrize(
    ("template", "broadcast_bytes"),
    [(LLAMA2_TEMPLATE, 0), (THREE_STATE_TEMPLATE, tables.BROADCAST_BYTES)],
)
def test_splits_large_conversations_into_bounded_parts(
    spark, tiny_slices, monkeypatch, template, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    conversations = generate_adversarial_conversations(template, 20, 150)
    conversations |= {None: conversations.pop(0), 0: [("user", "short")]}
    with stored_plans() as plans:
        formatted_df = chat.format_conversations(
            create_turns_df(spark, conversations), template, part_bytes=100
        )
    parts = collect_parts(formatted_df, template)
    assert_matches_reference(parts, conversations, template)
    assert max(map(len, parts.values())) > 5 and len(parts[0]) == 1
    assert all(
        sum(len(turn.text) for turn in part.turns[:-1]) < 100
        for rows in parts.values()
        for part in rows
    )
    assert not uses_python_udf(formatted_df) and not any(
        "Python" in plan for plan in plans
    )


def test_splits_many_duplicate_rows_into_parts(spark, tiny_slices):
    duplicates_df = spark.range(5_000).selectExpr(
        "1 conv_id", "1 turn", "'' role", "'' text"
    )
    parts = (
        chat.format_conversations(duplicates_df)
        .select("first_turn", "n_turns")
        .orderBy("first_turn")
        .collect()
    )
    assert list(map(tuple, parts)) == [
        (0, 1024),
        (1024, 1024),
        (2048, 1024),
        (3072, 1024),
        (4096, 904),
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    long_text = "long </s> " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2 + [(2, 0, "user", long_text)]
    rows += [
        (3, position, "assistant", text)
        for position, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA).withColumns(
        {name: lit(1) for name in ("conversation", "segments", "n")}
    )
    parts = collect_parts(chat.format_conversations(turns_df), LLAMA2_TEMPLATE)
    assert {
        conv_id: [tuple(turn) for part in rows for turn in part.turns]
        for conv_id, rows in parts.items()
    } == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "twice")] * 2,
        2: [("user", long_text)],
        3: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
    }
    assert queries.summarize_formatted(turns_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"moves": THREE_STATE_TEMPLATE.moves * 2}, "two moves"),
        ({"final": ("elsewhere",)}, "final state"),
        ({"escape": ";"}, "the escape"),
        ({"controls": (*THREE_STATE_TEMPLATE.controls, "#")}, "broken by an escape"),
        ({"controls": (*THREE_STATE_TEMPLATE.controls, "<<b>>")}, "contains another"),
        ({"misplaced": ("<r>", ": ", "<e>")}, "of its own"),
        ({"misplaced": ("<r><e>", "<t>", "<e>")}, "also opens"),
        ({"misplaced": ("<r><", "<t>", "<e>")}, "together spell"),
        ({"misplaced": ("role ", "<t>", "<e>")}, "told apart"),
    ],
)
def test_rejects_invalid_or_ambiguous_template(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(THREE_STATE_TEMPLATE, **change)


def test_summary_hashes_every_conversation_with_one_shuffle(spark):
    turns_df = queries.read_table(spark, data_folder("sf0.01"), "conversations")
    summary_df = queries.summarize_formatted(turns_df)
    conversations = defaultdict(list)
    assert explain_plan(summary_df).count("Exchange") == 1
    for row in turns_df.orderBy("turn").collect():
        conversations[row.conv_id].append((row.role, row.text))

    def build_expected_row(conv_id: int, turns: list) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        text, _, verdict = reference_format(turns, LLAMA2_TEMPLATE)
        return (
            conv_id,
            len(turns),
            transcript_hash,
            len(loss_text),
            loss_hash,
            len(text),
            verdict,
        )

    assert sorted(map(tuple, summary_df.collect())) == sorted(
        build_expected_row(*item) for item in conversations.items()
    )
