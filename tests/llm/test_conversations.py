"""Prefix trie and chat formatting against plain Python on turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from furrow.llm import chat_format, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, n int, a string"


def frame(spark, rows):
    """Turns with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 7, 8, "x") for row in rows], SCHEMA)


def ordered(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(own)] for c, own in turns.items()}


def trie(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


def branching(seed, conversations, turns):
    """Made-up conversations that often go on like another one."""
    rng, out = random.Random(seed), []
    for conv_id in range(conversations):
        out += [(conv_id, i, "user" if i % 2 else "assistant", rng.choice(["a", "é"]) if rng.random() < .2 else "same")
                for i in range(rng.randrange(turns))]
    return out


@pytest.mark.parametrize("rows", [
    branching(1, 60, 8),
    branching(2, 12, 40),  # over several bands of levels
    [(5, None, None, None), (5, None, None, None), (3, 0, "user", "x"), (None, 0, "user", "x"), (3, 0, "user", "x"),
     (1 << 40, 1, "", ""), (-2, 3, "user", "x" * 100_000)],
], ids=["shallow", "deep", "odd"])
def test_prefix_trie(spark, out_dir, rows):
    found = prefix_trie.prefix_trie(frame(spark, rows), out_dir).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == trie(ordered(rows))


def test_prefix_trie_in_low_bands(spark, out_dir, monkeypatch):
    """With bands of two levels, border nodes are themselves rolled up in several rounds."""
    monkeypatch.setattr(prefix_trie, "BAND", 2)
    rows = branching(3, 20, 12)
    assert {tuple(r) for r in prefix_trie.prefix_trie(frame(spark, rows), out_dir).collect()} == trie(ordered(rows))


def test_prefix_trie_counts_conversations_without_turns(spark, out_dir):
    rows, ids = [(4, 0, "user", "x")], spark.createDataFrame([(4,), (2,), (9,)], "conv_id long")
    found = prefix_trie.prefix_trie(frame(spark, rows), out_dir, ids).collect()
    assert {tuple(r) for r in found} == trie({4: [("user", "x")], 2: [], 9: []})


def test_empty_tables(spark, out_dir):
    assert not prefix_trie.prefix_trie(frame(spark, []), f"{out_dir}/trie").collect()
    assert not chat_format.digests(chat_format.format_conversations(frame(spark, []), f"{out_dir}/chat")).collect()


# Made up to look like the marks of the template, escaped once or more.
MARKS = ["<turn>", "</turn>", "<\\turn>", "<\\\\/turn:says>", "<", "<<turn", "\\", "$1", "turn>", "", "\n", "😀é"]


def test_chat_format_round_trip(spark, out_dir, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS", 3)
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<turn:says>\n"]),
             "".join(rng.choices(MARKS, k=rng.randrange(6)))) for c in range(40) for t in range(rng.randrange(9))]
    rows += [(50, None, "user", None), (50, 1, "assistant", None), (50, 1, "assistant", "x" * 200_000), (None, 1, "user", "x")]
    rows += [(51, 1, "user", "again")] * 2
    examples = chat_format.format_conversations(frame(spark, rows), out_dir)
    turns, learned = defaultdict(list), defaultdict(str)
    for row in chat_format.read_back(examples).orderBy("conv_id", "example").collect():
        assert len(row["turns"]) <= 3
        turns[row["conv_id"]] += [tuple(t) for t in row["turns"]]
        learned[row["conv_id"]] += "".join(row["learned"])
    want = ordered(rows)
    assert turns == want
    assert learned == {c: "".join(text for role, text in own if role == "assistant") for c, own in want.items()}
    sums = {r["conv_id"]: r for r in chat_format.digests(examples).collect()}
    for conv_id, own in want.items():
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert sums[conv_id]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert sums[conv_id]["loss_sha256"] == hashlib.sha256(learned[conv_id].encode()).hexdigest()
        assert (sums[conv_id]["n_turns"], sums[conv_id]["loss_chars"]) == (len(own), len(learned[conv_id]))


def test_adjacent_turns_of_one_role_are_merged(spark, out_dir):
    rows = [(1, 0, "user", "Hello"), (1, 1, "user", "there"), (1, 2, "assistant", "Hi")]
    row = chat_format.format_conversations(frame(spark, rows), out_dir).first()
    assert row["formatted"] == ("<turn>user<turn:says>Hello<turn:then>there</turn><turn>assistant<turn:says>Hi</turn>")
    assert [row["formatted"][s["start"]:s["end"]] for s in row["learned"]] == ["Hi"]
