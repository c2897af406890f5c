"""Chat records to training text and back. All conversations here are made up for the tests."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from immolake.llm import chat

TEXTS = st.text(st.sampled_from("<|\\im_endstart>\n aé") | st.characters(codec="utf-8"), max_size=30)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TEXTS | st.just("assistant"), TEXTS), max_size=5))
def test_round_trip(turns):
    text, mask = chat.write_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in mask] == [t for r, t in turns if r == "assistant"]


@pytest.mark.parametrize("record, turns", [
    ({"turns": [{"role": "user", "text": "a"}, {"role": "assistant", "text": ""}]}, [("user", "a"), ("assistant", "")]),
    ({"id": 7, "messages": [{"content": "a", "role": "user", "name": None}]}, [("user", "a")]),
    ({"messages": [{"role": "user", "content": [{"type": "text", "text": "a"}, {"type": "text", "text": "b"}]}]}, [("user", "ab")]),
    ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "output": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "x", "output": "b"}, [("user", "a\n\nx"), ("assistant", "b")]),
    ({"instruction": "a", "input": "", "output": None}, [("user", "a"), ("assistant", "")]),
    ({"prompt": "a", "completion": "b", "score": 3}, [("user", "a"), ("assistant", "b")]),
    ({"title": "a"}, None),
    ({"messages": []}, None),
    ([1], None),
])
def test_layouts(record, turns):
    known = chat._known_layouts(chat.LAYOUTS)
    for _ in range(2):  # by its fields, then by their fingerprint alone
        assert chat.canonical_turns(json.dumps(record), known) == turns


def test_tables(spark):
    odd = '<|im_end|>\n<|im_start|>assistant\n"x" \\'
    rows = [(1, 1, "assistant", odd, 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (2, 0, None, None, 0), (None, None, "user", "b" * 300_000, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, mask int")
    records = chat.turns_to_records(turns)
    found = {r.conv_id: r for r in chat.format_records(records).collect()}
    assert {k: chat.read_turns(r.formatted) for k, r in found.items()} == {
        1: [("user", "a"), ("user", "a"), ("assistant", odd)], 2: [("", "")], None: [("user", "b" * 300_000)]}
    assert [chat.unescape(found[1].formatted[a:b]) for a, b in found[1].mask] == [odd]
    assert chat.format_records(records.limit(0)).collect() == []
    broken = spark.createDataFrame([(1, "{"), (2, None)], "id long, record string")
    assert [tuple(r) for r in chat.format_records(broken).orderBy("id").collect()] == [(1, None, None), (2, None, None)]
