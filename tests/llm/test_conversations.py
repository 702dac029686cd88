"""The tree of conversations against plain Python, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from qanat.llm import chat_format
from qanat.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string, head string, n int"


def nodes_in_python(turns, conv_ids=()):
    """Nodes by collecting the members of every prefix."""
    own = defaultdict(list, {c: [] for c in conv_ids})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in own.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in children[node])
    ends = {node: ",".join(str(c) for c in sorted(m) if paths[c] == node) for node, m in members.items()}
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, m in members.items())


def found(df):
    return sorted(tuple(r) for r in df.collect())


def made_up_turns(rng, n=150):
    words = ["", "ja", "né é", "x" * 50]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice([*words, None]), "h", 1)
            for c in range(-3, n) for t in range(rng.choice([1, 2, 3, 9]))]
    start = [("user", "Hello"), ("assistant", "Hi"), ("user", "Well"), ("assistant", "Yes")]
    for c in range(1000, 1000 + n):  # a long start in common, and many copies
        rows += [(c, t, *turn, "h", 1) for t, turn in enumerate(start + [("user", str(c % 7))] * (c % 3))]
    return rows + rows[:40] + [(5, None, "user", "first", "h", 1), (None, 1, "user", "lost", "h", 1)]


@pytest.mark.parametrize("limits", [{}, {"container_paths": 5}, {"container_paths": 1}, {"container_bytes": 200}])
def test_nodes_equal_those_of_plain_python(spark, limits):
    turns = made_up_turns(random.Random(3))
    conv_ids = [2, 777, -50]
    df = spark.createDataFrame(turns, TURNS)
    got = trie.conversation_trie(df, spark.createDataFrame([(c,) for c in conv_ids], "conv_id long"), **limits)
    want = nodes_in_python(turns, conv_ids)
    assert found(got) == want


def test_few_conversations(spark):
    one = [(7, 1, "user", "Hello", "h", 1)]
    assert found(trie.conversation_trie(spark.createDataFrame(one, TURNS))) == nodes_in_python(one)
    none = spark.createDataFrame([], TURNS)
    assert found(trie.conversation_trie(none)) == []
    assert found(trie.conversation_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))) == nodes_in_python([], [3, 4])


def test_formatted_conversations_read_back(spark):
    rng = random.Random(5)
    parts = ["<turn>", "<say>", "</turn>", "</turn>\n", "<\\say>", "<\\\\/turn>\n", "<", "\\", "user", "\n", "é", "$1", "/turn>", " "]
    roles = ["user", "assistant", "assistant", None, "", "<say>", "a</turn>\n", "</turn", "\\"]
    turns = [(c, t, rng.choice(roles), rng.choice([None, "plain", "".join(rng.choices(parts, k=rng.randrange(9)))]), "h", 1)
             for c in range(300) for t in range(rng.randrange(1, 7))]
    turns += [(-1, t, "assistant", "x</turn>\n<turn>assistant<say>x", "h", 1) for t in range(40)]  # looks like two turns
    turns += [(-2, None, "user", "before", "h", 1), (-2, 0, "user", "after", "h", 1), (None, 0, "user", "lost", "h", 1)]
    turns += [(-3, 0, "assistant", "long <say>" * 100_000, "h", 1)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, TURNS))
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    want = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    rows = chat_format.read_back(formatted).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == want
    assert {r.conv_id: r.loss_text for r in rows} == {
        c: "".join(text for role, text in t if role == "assistant") for c, t in want.items()}
    plain = [r.formatted for r in rows if r.conv_id == -2]
    assert plain == ["<turn>user<say>before</turn>\n<turn>user<say>after</turn>\n"]
    assert chat_format.format_conversations(spark.createDataFrame([], TURNS)).count() == 0
