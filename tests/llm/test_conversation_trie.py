"""The prefix tree against one built node by node in plain Python.  All conversations are made up for the tests."""

import hashlib
import random
import re

from eventloom.llm.conversation_trie import prefix_trie, turn_paths

SCHEMA = "conv_id long, turn long, role string, text string, path int, range string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(convs):
    """One tuple for each distinct beginning of the conversations ``{id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * words
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()) for node, m in members.items())


def trie(spark, rows):
    nodes = prefix_trie(turn_paths(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)))
    return sorted(tuple(r) for r in nodes.select(*COLUMNS).collect())


def rows_of(convs):
    return [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


def test_tree_equals_one_built_node_by_node(spark):
    """Many share their beginnings, one path is common to a third, and some conversations take several matrices."""
    rng = random.Random(5)
    turns = [("user", "hello there"), ("assistant", "how can I help"), ("user", "a  b\tc"), ("", ""), ("user", "é " * 50)]
    convs = {c: rng.choices(turns, k=rng.randint(1, 6)) for c in rng.sample(range(-1000, 10**6), 300)}
    convs |= {c: turns[:3] for c in range(2 * 10**6, 2 * 10**6 + 150)}
    convs |= {c: turns[:3] + rng.choices(turns, k=c) for c in (70, 71)} | {72: turns[:3] + [turns[0]] * 90, 73: turns[:3] + [turns[0]] * 91}
    assert trie(spark, rows_of(convs)) == expected(convs)


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, rows without a conversation are left out, repeated turns stay."""
    rows = [(1, 5, "user", "later"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "later"), (2, 1, "user", "later"), (None, 0, "user", "later")]
    convs = {1: [("", ""), ("user", "later")], 2: [("", ""), ("user", "later"), ("user", "later")]}
    assert trie(spark, rows) == expected(convs)
    assert trie(spark, []) == []


def test_conversations_without_turns_end_in_the_root(spark):
    schema = "conv_id long, path array<binary>, words array<long>"
    only_empty = prefix_trie(spark.createDataFrame([(c, [], []) for c in (12, 9, 100)], schema))
    assert sorted(tuple(r) for r in only_empty.select(*COLUMNS).collect()) == expected({12: [], 9: [], 100: []})
    mixed = prefix_trie(spark.createDataFrame([(12, [], []), (9, [b"0" * 16], [1]), (100, [b"0" * 16], [1])], schema))
    assert sorted(tuple(r) for r in mixed.select(*COLUMNS).collect()) == expected({12: [], 9: [("", "a")], 100: [("", "a")]})
