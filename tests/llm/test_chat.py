"""All chat turns in this file are made up for the tests."""

import json
import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, to_sorted_tuples
from tests.support import get_explain_output
from tillhouse.llm.chat_layouts import LAYOUTS, Field, Layout, normalize_turns
from tillhouse.llm.chat_template import ChatTemplate, format_conversations
from tillhouse.llm.queries import chat_round_trip

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]

LAYOUT_CASES = [
    ({"role": "user", "text": None}, "turn", [("user", "")]),
    ({"completion": "A", "prompt": "Q", "meta": {"role": 1}}, "completion", EXCHANGE),
    (
        {"system": "S", "prompt": "Q", "response": "A"},
        "response",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "I", "output": 42},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "42")],
    ),
    (
        {"messages": [{"role": "user", "content": "Q", "name": "x"}, {"role": "tool"}]},
        "messages",
        [("user", "Q"), ("tool", "")],
    ),
    ({"messages": []}, "messages", []),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"dialog": {"rounds": [{"question": "Q", "answer": "A"}] * 2}},
        "exchanges",
        EXCHANGE * 2,
    ),
    ({"prompt": "Q"}, None, None),
    ({"messages": [{"speaker": "user", "words": "Q"}]}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def from_json(spark, texts, **options):
    records = documents(spark, enumerate(texts), "conv_id long, json string")
    return normalize_turns(records, F.try_parse_json("json"), **options)


def summary(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def run_round_trip(spark, rows) -> list[tuple]:
    report = chat_round_trip(documents(spark, rows, TURN_SCHEMA))
    assert not re.search("Python|Pandas|Arrow", get_explain_output(report))
    assert get_explain_output(report).count("hashpartitioning") <= 1
    return to_sorted_tuples(report.drop("formatted_chars").collect())


def test_detects_record_layout_by_fingerprint(spark):
    texts = [*(json.dumps(record) for record, _, _ in LAYOUT_CASES), "{broken", None]
    actual = [
        (row.layout, row.turns) for row in sorted(from_json(spark, texts).collect())
    ]
    assert actual == [
        *((layout, turns) for _, layout, turns in LAYOUT_CASES),
        (None, None),
        (None, None),
    ]


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    ticket_layout = Layout(
        "ticket", (Field("case.problem", "user"), Field("case.fix", "assistant"))
    )
    text = json.dumps({"case": {"fix": "A", "problem": "Q"}})
    (row,) = from_json(spark, [text], layouts=[ticket_layout]).collect()
    assert (row.layout, row.turns) == ("ticket", EXCHANGE)
    assert row.fingerprint == sha256(b"case\ncase.fix\ncase.problem").hexdigest()
    with pytest.raises(ValueError, match="two layouts"):
        from_json(spark, [], layouts=[*LAYOUTS, Layout("again", LAYOUTS[0].parts)])


@pytest.mark.parametrize(
    "loss_on_end, masked", [(False, r"é<\e>\\"), (True, r"é<\e>\\<e>")]
)
def test_loss_spans_cover_escaped_assistant_text(spark, loss_on_end, masked):
    records = from_json(
        spark, [json.dumps({"prompt": "😀<t>", "completion": "é<e>\\"}), "{}"]
    )
    template = ChatTemplate("<t>", "<m>", "<e>")
    (row,) = format_conversations(records, template, loss_on_end=loss_on_end).collect()
    assert row.text == "<t>user<m>😀<\\t><e>\n<t>assistant<m>é<\\e>\\\\<e>\n"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [masked]


def test_arbitrary_text_round_trips_across_multiple_parts(spark):
    rng = Random(8)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "<\\",
        "|im_end|>",
        "\n",
        "\r",
        "$1",
        "😀",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 5, 9, 700])
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns, -3)
    ]
    assert run_round_trip(spark, rows) == [
        summary(*item) for item in conversations.items()
    ]

    record = F.to_variant_object(F.struct("role", "text"))
    template = ChatTemplate()
    records = normalize_turns(
        documents(spark, rows, TURN_SCHEMA), record, position="turn"
    )
    parts = format_conversations(records).where("conv_id = 4")
    parsed_parts = sorted(
        parts.select("part", template.read_turns(parts.text)).collect()
    )
    assert [len(turns) for _, turns in parsed_parts] == [3, 256, 256, 185]
    assert [turn for _, turns in parsed_parts for turn in turns] == conversations[4]


def test_round_trip_handles_skewed_conversation_sizes(spark):
    # Synthetic data in which one conversation holds a third of all turns.
    turns = [(("user", "assistant")[i % 2], f"turn {i} é " * 30) for i in range(20_000)]
    conversations = {-1: turns, **{conv_id: turns[:100] for conv_id in range(400)}}
    rows = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    assert run_round_trip(spark, rows) == to_sorted_tuples(
        summary(*item) for item in conversations.items()
    )


def test_round_trip_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "</s> " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
    ]
    rows += [
        (1, 1, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert run_round_trip(spark, rows) == [
        summary(1, turns),
        summary(None, [("assistant", long_text)]),
    ]
    assert run_round_trip(spark, []) == []
