import json
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import chat

# Made-up turns of control strings and their pieces.
pieces = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "\\", "<", "[", "/s>", " ", "\n", "é", "ok"]), max_size=12)
texts = pieces.map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_turns_are_read_back(turns):
    text, _ = chat.formatted(turns)
    assert chat.read_turns(text) == turns


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]), texts), max_size=5))
def test_spans_hold_the_assistants_texts(turns):
    text, spans = chat.formatted(turns)
    assert [chat.unescaped(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_layouts_give_the_same_turns():
    turns = [("user", "hello"), ("assistant", "hi")]  # made up
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        {"dialog": {"turns": [{"speaker": r, "utterance": t} for r, t in turns]}},
        {"prompt": "hello", "completion": "hi"}, {"response": "hi", "prompt": "hello"}, {"instruction": "hello", "output": "hi"},
    ]
    assert all(chat.canonical_turns(r) == turns for r in records)
    assert chat.canonical_turns({"messages": []}) == []
    assert chat.canonical_turns({"title": "hello"}) is None


def test_odd_records(spark):
    rows = [(1, None), (2, "no json"), (3, "[1]"), (4, json.dumps({"messages": [{"role": None, "content": None}]}))]
    got = {r["id"]: r["formatted"] for r in chat.format_records(spark.createDataFrame(rows, "id long, record string")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "<s>[ROLE][/ROLE]</s>"}


def test_digests(spark):
    # Made-up rows out of order, with a null text.
    rows = [(7, 1, "assistant", "</s>b"), (7, 0, "user", "a"), (7, 2, "assistant", None), (8, 0, "user", "")]
    got = {r["conv_id"]: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[7]["turns_sha256"] == sha256(b"user\na\nassistant\n</s>b\nassistant\n\n").hexdigest()
    assert (got[7]["loss_chars"], got[7]["loss_sha256"]) == (5, sha256(b"</s>b").hexdigest())
    assert (got[8]["n_turns"], got[8]["loss_chars"]) == (1, 0)


def test_no_conversation(spark):
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_entries_that_do_not_fit_give_null(spark):
    # Made-up records with an entry that lacks a field, is empty, or holds a number.
    records = ['{"messages":[{"role":"user"},{"content":"x"}]}', '{"messages":[{"role":"user","content":"x"},{}]}',
               '{"messages":[{"role":"user","content":7}]}', '{"prompt":1,"response":"x"}', '{"messages":[{"role":"user","content":"x"},"y"]}']
    found = chat.format_records(spark.createDataFrame(list(enumerate(records)), "id long, record string"))
    assert [r["formatted"] for r in found.collect()] == [None] * len(records)
