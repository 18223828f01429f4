"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fieldsense.llm.prefix_trie import gather_turns, prefix_trie

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
CONVERSATION = "conv_id long, turns array<struct<role:string,text:string>>, path string, key string"


def trie_by_hand(convs):
    """Nodes of a list of (conv_id, turns)."""
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in convs:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns) == d))
    for p in members:
        if p:
            below[p[:-1]].append(p)
    sums, out = {}, []
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        sums[p] = own + sum(sums[k][0] for k in below[p]), sum(sums[k][1] for k in below[p]) or 1
        ends = ",".join(str(c) for c, ends_here in sorted(members[p]) if ends_here)
        parent = min(members[p[:-1]])[0] if p else None
        out.append((min(members[p])[0], len(p), parent, len(members[p]), len(below[p]), sums[p][1], sums[p][0], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(df):
    return sorted((tuple(r) for r in df.select(NODE).collect()), key=str)


@pytest.mark.parametrize("block_turns", [1, 7, 10_000])
def test_trie_equals_one_built_turn_by_turn(spark, block_turns):
    draw = random.Random(block_turns)
    said = [("user", "hé"), ("user", ""), ("", "user"), ("bot", "a:b")]
    convs = [(c, [draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 6]))]) for c in range(-20, 180)]
    convs += [(c, said) for c in range(500, 600)]  # one opening of a third of all
    df = spark.createDataFrame([(c, t, "p", "k") for c, t in convs], CONVERSATION).repartition(5)
    assert nodes(prefix_trie(df, block_turns)) == trie_by_hand(convs)


def test_odd_conversations(spark):
    """Null turns and texts are empty, rows that repeat an id count each, rows without id take no part."""
    df = spark.createDataFrame([(3, None, "p", "k"), (3, [], "p", "k"), (2, [(None, None)], "p", "k"), (2, [("", "")], "p", "k"), (None, [("a", "b")], "p", "k"),
                                (9, [("a", "long " * 300_000)], "p", "k")], CONVERSATION)
    assert nodes(prefix_trie(df)) == trie_by_hand([(3, []), (3, []), (2, [("", "")]), (2, [("", "")]), (9, [("a", "long " * 300_000)])])
    assert nodes(prefix_trie(df.where("conv_id > 10"))) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 1, "a", None), (1, 2, "a", "z"), (2, 5, "x", "y")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r[0]: [tuple(t) for t in r[1]] for r in got.collect()} == {
        1: [("", "first"), ("a", ""), ("a", "z"), ("b", "z")], 2: [("x", "y")]}
