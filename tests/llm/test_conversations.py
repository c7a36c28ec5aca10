from __future__ import annotations

from swelter.llm.conversations import maximal_conversations, render_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def log(spark, conversations):
    """A made-up chat log from lists of turns."""
    rows = [(i, t, "assistant" if t % 2 else "user", text) for i, turns in conversations.items() for t, text in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_maximal_conversations_remain(spark):
    talks = {
        1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "bye", "hello"],
        6: ["hello", "hi"], 7: [None], 8: [None, ""], 9: ["", None], 10: ["bye"], 11: [""],
    }
    kept = {r["conv_id"]: r["turns"] for r in maximal_conversations(log(spark, talks)).collect()}
    expected = {
        i: len(own) for i, own in talks.items()
        if not any((len(other) > len(own) or j < i and other == own) and other[: len(own)] == own for j, other in talks.items())
    }
    assert kept == expected


def test_rendering_and_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, None, None), (None, 0, "user", "x"), (2, None, "user", "y"), (2, 0, "system", "z")]
    found = {r["conv_id"]: r["text"] for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        1: "<|user|>\nhi\n<|end|>\n<||>\n\n<|end|>\n",
        None: "<|user|>\nx\n<|end|>\n",
        2: "<|user|>\ny\n<|end|>\n<|system|>\nz\n<|end|>\n",
    }
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
