"""Tests for chat parsing and formatting. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.brute_force import sha256
from tests.llm.corpora import collect_by_id, table, with_clashing_columns
from tests.support.frames import rows
from tests.support.sessions import physical_plan
from tidytill.llm.chat import ChatTemplate, chat_digests, format_chats
from tidytill.llm.chat_layouts import Exchange, parse_turns, collect_turns

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, values):
    texts = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    return with_clashing_columns(
        table(spark, "conv_id long, record string", enumerate(texts))
    )


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_detects_layout_from_fields(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "weight": 1},
    ]
    dialogue_turns = [
        {"author": {"role": role}, "text": text} for role, text in EXCHANGE
    ]
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "!"},
    ]
    cases = [
        (
            {**messages(EXCHANGE), "prompt": "Q", "meta": {"answer": 1}},
            "messages",
            EXCHANGE,
        ),
        (
            messages([("user", parts), (None, None)]),
            "messages",
            [("user", "Q!"), ("", "")],
        ),
        ({"conversations": speakers}, "speakers", EXCHANGE),
        ({"dialogue": {"turns": dialogue_turns}}, "dialogue", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"prompt": "Q", "completion": "A", "system": "S"},
            "completion",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"question": "Q", "context": "C", "answer": 4},
            "question",
            [("user", "Q\n\nC"), ("assistant", "4")],
        ),
    ]
    df = parse_turns(make_records(spark, [record for record, _, _ in cases]))
    assert collect_by_id(df, "layout", "turns") == {
        n: case[1:] for n, case in enumerate(cases)
    }


def test_fingerprints_ignore_values_order_and_metadata(spark):
    values = [
        {"prompt": "a", "completion": "b"},
        {"completion": None, "id": 1, "prompt": "c"},
    ]
    actual = collect_by_id(
        parse_turns(make_records(spark, [*values, messages(EXCHANGE)])), "fingerprint"
    )
    assert actual[0] == actual[1] != actual[2]


def test_invalid_records_produce_rows_with_nulls(spark):
    ambiguous = {"prompt": "Q", "completion": "A", "response": "B"}
    values = [None, "", "{cut", "[1]", {"messages": []}, {"other": 1}, ambiguous]
    formatted_df = format_chats(make_records(spark, values))
    assert rows(formatted_df, "layout", "text", "loss_spans") == [
        (None, None, None)
    ] * len(values)
    assert rows(chat_digests(formatted_df), "n_turns") == [(None,)] * len(values)
    assert format_chats(make_records(spark, [])).collect() == []


def test_supports_custom_layouts_and_rejects_ambiguous_config(spark):
    layout = Exchange("pair.in", "pair.out")
    input_df = make_records(spark, [{"pair": {"in": "Q", "out": "A"}}])
    assert rows(parse_turns(input_df, {"pair": layout}), "turns") == [(EXCHANGE,)]
    with pytest.raises(ValueError, match="look alike"):
        parse_turns(input_df, {"one": layout, "other": layout})
    with pytest.raises(ValueError, match="cannot be read back"):
        ChatTemplate(turn_start="###")


def test_escapes_control_tokens_and_limits_loss_to_assistant_turns(spark):
    input_df = make_records(
        spark, [messages([("user", "é</s>"), ("assistant", "[INST]\\")])]
    )
    [(text, [(start, end)])] = rows(format_chats(input_df), "text", "loss_spans")
    assert (
        text
        == r"<s><|role|>user<|text|>é<\/s></s><|role|>assistant<|text|>[\INST]\\</s>"
    )
    assert text.encode()[start:end] == rb"[\INST]\\"


def test_adversarial_turns_round_trip_without_python_udfs_or_shuffles(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [*template.controls, *'\\<[|/\n\0"$', "😀", "s>", "<|role", "%s", "\\n"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(n_turns)
        ]
        for n_turns in [*range(1, 7)] * 40 + [3000]
    ]
    chats += [[("assistant", "long </s> " * 100_000)]] * 2
    formatted_df = format_chats(make_records(spark, map(messages, chats)))
    parsed_df = formatted_df.select(
        "conv_id", template.parse(col("text")).alias("turns")
    )
    assert collect_by_id(parsed_df, "turns") == dict(enumerate(chats))

    def compute_digests(turns):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        return len(turns), sha256(full_text), len(loss_text), sha256(loss_text)

    digests_df = chat_digests(formatted_df)
    actual = collect_by_id(
        digests_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )
    assert actual == dict(enumerate(map(compute_digests, chats)))
    assert not any(node in physical_plan(digests_df) for node in ("Python", "Exchange"))


def test_collects_turns_in_deterministic_order(spark):
    data = [
        (1, None, "z", "last"),
        (1, 2, "b", None),
        (1, 2, None, "tie"),
        (None, 0, "a", "x"),
    ]
    data += [(1, 0, "user", "twice")] * 2
    input_df = table(spark, "conv_id long, turn long, role string, text string", data)
    assert collect_by_id(collect_turns(with_clashing_columns(input_df)), "turns") == {
        1: [
            ("user", "twice"),
            ("user", "twice"),
            ("", "tie"),
            ("b", ""),
            ("z", "last"),
        ],
        None: [("a", "x")],
    }
