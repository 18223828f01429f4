"""Benchmark passages in documents against a search of every run of words. All texts are made up for the tests."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from fieldsense.llm.leaks import find_leaks

ITEM = "item_id long, text string, doc_id string, words string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


def leaks_by_hand(docs, items, span):
    runs = defaultdict(set)
    for i, t in items:
        w = split(t)
        n = min(span, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            runs[tuple(w[s:s + n])].add(i)
    for d, t in docs:
        w, hit, found = split(t), set(), set()
        for n in {len(r) for r in runs}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in runs:
                    hit.update(range(s, s + n))
                    found |= runs[tuple(w[s:s + n])]
        yield d, len(w), sorted(hit), sorted(str(i) for i in found if i is not None)


def compare(spark, make_docs, docs, items, span=10):
    got = find_leaks(make_docs([(i, t, "s") for i, t in docs]), spark.createDataFrame([(i, t, "d", "w") for i, t in items], ITEM), span).collect()
    assert sorted(((r[0], r[1], [i for s in r[2] for i in range(*s)], r[3]) for r in got), key=str) == sorted(leaks_by_hand(docs, items, span), key=str)
    for r in got:  # spans are as long as can be
        assert all(a[1] < b[0] for a, b in zip(r[2], r[2][1:]))


@pytest.mark.parametrize("span", [10, 3])
def test_leaks_equal_a_search_of_every_run(spark, make_docs, span):
    draw = random.Random(span)
    said = [draw.choice(["a", "B", "ç", "Ç", "x9", "na"]) for _ in range(400)]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(said[(at := draw.randrange(390)):at + draw.choice([0, 1, 9, 10, 30, 100])])) for i in range(60)]
    items = [(i, "-".join(said[(at := draw.randrange(390)):at + draw.choice([2, 6, 9, 10, 25])]).upper()) for i in range(12)]
    compare(spark, make_docs, docs, items, span)


def test_odd_texts(spark, make_docs):
    """Nulls, blanks, repeated rows and items, one-word items, items without id, very long texts."""
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, None), (2, ""), (3, " .,! "), (4, passage), (4, passage), (None, "so " + passage.upper()), (5, "Yes yes no"), (6, "la " * 100_000 + passage), (7, passage[:20])]
    compare(spark, make_docs, docs, [(1, passage), (1, passage), (10, passage), (2, "YES"), (None, "no"), (3, None), (4, "?!")])
    compare(spark, make_docs, docs, [])
    compare(spark, make_docs, [], [(1, passage)])
