"""The conversation trie against one built from every beginning of every conversation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loanlens.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, mark string, member int"


def plain_trie(rows, others=()):
    said = defaultdict(list, {c: [] for c in others if c is not None})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [x[2:] for x in sorted(turns)] for c, turns in said.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[tuple(said[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += node not in children
    ends = {n: ",".join(str(c) for c in m if len(said[c]) == len(n)) for n, m in members.items()}
    return [(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()]


def same(got, expected):
    return sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("block_turns, rows_per_range", [(1, 1000), (3, 60), (4, 1000)])
def test_trie_equals_plain_trie(spark, block_turns, rows_per_range):
    # Made-up chats of few different turns, so that beginnings are often shared.
    pick = random.Random(block_turns)
    rows = [(c, t, pick.choice("ua"), pick.choice(["é", "ok", "🎉 fine"]), "x", 1)
            for c in range(-40, 120) for t in range(pick.randrange(9))]
    rows += [(900 + k, t, "u", "same " * 3, "x", 1) for k in range(700) for t in range(5)]      # one large group of copies
    rows += [(2000, 0, None, "ok", "", 0), (2000, 0, None, "ok", "", 0), (2001, None, "u", None, "", 0), (2001, 0, "a", "", "", 0),
             (2002, 3, "b", "a", "", 0), (2002, 3, "a", "b", "", 0), (None, 0, "u", "no id", "", 0)]
    rows += [(2003, t, "u", str(t // 30), "", 0) for t in range(90)]
    pick.shuffle(rows)
    others = [5, 3000, None]
    got = build_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(x,) for x in others], "conv_id long"),
                     block_turns, rows_per_range)
    assert same(got, plain_trie(rows, others))


def test_tries_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).count() == 0
    assert same(build_trie(none, spark.createDataFrame([(7,), (4,), (7,)], "conv_id long")), plain_trie([], [4, 7]))
