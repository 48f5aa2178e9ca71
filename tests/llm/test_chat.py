"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
import random

import pytest

from tallyhouse.llm.chat import (
    CONTROL_STRINGS,
    audit_conversations,
    format_conversations,
    parse_turns,
)
from tallyhouse.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    FixedRoleTurn,
    turns_to_records,
    with_turns,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks")
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
RECORD_SCHEMA = "conv_id long, position long, record string"
ASKED = {"role": "user", "content": "Hi"}
ANSWERED = {"role": "assistant", "content": "Hello"}
GREETING = [("user", "Hi"), ("assistant", "Hello")]
MULTIPART_MESSAGE = {
    "role": "user",
    "content": [{"type": "text", "text": "H"}, {"type": "image"}, {"text": "i"}],
}
EXAMPLES = [
    ({"messages": [ASKED, ANSWERED], "meta": {"id": 7}}, "messages", GREETING),
    (
        {"system": "Be brief", "messages": [MULTIPART_MESSAGE]},
        "messages",
        [("system", "Be brief"), ("user", "Hi")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"value": "Hello", "from": "gpt"},
            ]
        },
        "from_value",
        GREETING,
    ),
    (
        {"request": {"messages": [ASKED]}, "response": {"message": ANSWERED}},
        "request_log",
        GREETING,
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        "instruction",
        GREETING,
    ),
    ({"completion": "Hello", "prompt": "Hi"}, "completion", GREETING),
    ({"question": "Hi", "answer": "Hello"}, "question", GREETING),
    ({"role": None, "text": None}, "single_turn", [("", "")]),
    ({"messages": [{"speaker": "user", "says": "Hi"}]}, None, None),
    ({"prompt": "Hi"}, None, None),
    (7, None, None),
]


def test_detects_layout_from_record_fields(spark):
    records = spark.createDataFrame(
        [(0, i, json.dumps(case[0])) for i, case in enumerate(EXAMPLES)], RECORD_SCHEMA
    )
    result = with_turns(records).orderBy("position").select("layout", "turns")
    assert result.collect() == [case[1:] for case in EXAMPLES]


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    ticket_layout = Layout(
        "ticket",
        (
            FixedRoleTurn("user", ("issue.body",)),
            FixedRoleTurn("assistant", ("reply.body",)),
        ),
    )
    records = spark.createDataFrame(
        [(0, 0, '{"issue": {"body": "Hi"}, "reply": {"body": "Hello"}}')], RECORD_SCHEMA
    )
    assert with_turns(records, [*LAYOUTS, ticket_layout]).first().turns == GREETING
    with pytest.raises(ValueError, match="same fields"):
        with_turns(records, [ticket_layout, ticket_layout])


def test_renders_chat_template_with_loss_spans(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "é</s>"), (1, 0, "user", "\U0001f600[INST]")], TURN_SCHEMA
    )
    result = format_conversations(turns_to_records(turns)).first()
    assert (
        result.text == "<|user|>\n\U0001f600&#91;INST]</s><|assistant|>\né&#60;/s></s>"
    )
    ((start, length, byte_start, byte_length),) = result.loss_spans
    assert (
        result.text[start:][:length]
        == result.text.encode()[byte_start:][:byte_length].decode()
        == "é&#60;/s>"
    )


def test_round_trips_adversarial_texts_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *'&#<|>[;\n\\"\x00é',
        "60;",
        "38;",
        "124;",
        "/s>",
        "assistant",
        "\U0001f600",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(8)
        ]
        for _ in range(200)
    ]
    chats.append(
        [("assistant", "long " * 200_000)]
        + [("assistant", fuzz_text()) for _ in range(3000)]
    )
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        turns_to_records(spark.createDataFrame(rows, TURN_SCHEMA))
    ).orderBy("conv_id")
    assert [
        turns for (turns,) in formatted.select(parse_turns(formatted.text)).collect()
    ] == chats
    expected_loss_chars = [
        sum(len(text) for role, text in chat if role == "assistant") for chat in chats
    ]
    assert [
        row.loss_chars for row in audit_conversations(formatted).collect()
    ] == expected_loss_chars


def test_handles_null_duplicate_and_malformed_records(spark):
    def make_record(text):
        return json.dumps({"role": "user", "text": text})

    rows = [
        (1, None, make_record("last")),
        (1, 0, make_record("b")),
        (1, 0, make_record("a")),
        (1, 0, make_record("a")),
        (1, 1, "{broken"),
    ]
    records = spark.createDataFrame(
        [*rows, (2, 0, None), (None, 0, make_record(None))], RECORD_SCHEMA
    )
    result = format_conversations(
        records.selectExpr("*", "1 AS turn", "1 AS layout", "1 AS text", "1 AS span")
    )
    assert result.orderBy("conv_id").select(
        "conv_id", parse_turns(result.text)["text"], "n_unmapped"
    ).collect() == [
        (None, [""], 0),
        (1, ["a", "a", "b", "last"], 1),
        (2, [], 1),
    ]


def test_handles_empty_input(spark):
    assert (
        audit_conversations(
            format_conversations(spark.createDataFrame([], RECORD_SCHEMA))
        ).collect()
        == []
    )
