"""Alignment of two tokenizers' tokens against a walk along both lists. All texts are made up for the tests."""

import json
from collections import Counter

import numpy as np

from fieldsense.llm import alignment


def groups_by_hand(a, b, bytes_a, bytes_b):
    groups, part, at = [], ([], []), [0, 0]
    a, b = list(a), list(b)
    while a or b:
        side = 0 if at[0] <= at[1] and a and not (at[0] == at[1] and part[0]) else 1
        token = (a, b)[side].pop(0)
        part[side].append(token)
        at[side] += len((bytes_a, bytes_b)[side][token])
        if at[0] == at[1] and part[0] and part[1]:
            groups.append(part)
            part = ([], [])
    return groups


TEXTS = ["Hello world, naïve café!", "日本語テキスト 🙂🙂 ok", "a" * 5000, " " * 3000 + "x", "tab\tline\n\n  end ", "<|endoftext|> stays text", "▁ is not a space", "", None,
         "Hello world, naïve café!", "Hello world"]


def test_groups_links_and_counts(spark, make_docs, tmp_path):
    docs = make_docs([(i, t, "s") for i, t in enumerate(TEXTS)]).union(make_docs([(None, "Hello", "s")]))
    files = alignment.default_vocabularies()
    bytes_a, bytes_b = alignment._byte_level(files[0])[1], alignment._pieces(files[1])[1]
    groups = {}
    for r in alignment.aligned_tokens(docs).collect():
        text = b" " + (TEXTS[r["doc_id"]] or "").encode() if r["doc_id"] is not None else b" Hello"
        assert b"".join(bytes_a[t] for t in r["ids_a"]) in (text, b"") and b"".join(bytes_b[t] for t in r["ids_b"]) in (text, b"")
        by_hand = groups_by_hand(r["ids_a"], r["ids_b"], bytes_a, bytes_b)
        assert [list(e) for e in zip(r["ends_a"], r["ends_b"])] == np.cumsum([[len(x), len(y)] for x, y in by_hand] or np.zeros((0, 2), int), axis=0).tolist()
        groups[r["doc_id"]] = by_hand
    assert groups[0] and not groups[7] and not groups[8] and not groups[6]

    links = {d: Counter((x, y) for g in groups[d] for x in g[0] for y in g[1]) for d in groups}
    counts = Counter(p for c in links.values() for p in c)
    most = {x: max(n for (a, _), n in counts.items() if a == x) for x, _ in counts}
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in alignment.document_alignment(spark, str(tmp_path)).collect():
        mine = links[r["doc_id"]]
        assert (r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) == (
            len(groups[r["doc_id"]]), sum(mine.values()), sum(n for p, n in mine.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in mine.items()))


def test_byte_level_ids_equal_those_of_tokenizers(odd_docs):
    from tokenizers import Tokenizer

    path = alignment.default_vocabularies()[0]
    plain, encode = Tokenizer.from_file(path), alignment._byte_level(path)[0]
    plain.encode_special_tokens = True
    texts = [" " + t for t in [*TEXTS, *(r["text"] for r in odd_docs.collect())] if t]
    assert [encode(t).tolist() for t in texts] == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_merges_count_in_their_order_not_by_id(tmp_path):
    byte_letters = [chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))] + [chr(256 + i) for i in range(68)]
    vocab = {t: i for i, t in enumerate([*byte_letters, "bc", "ab"])}
    (tmp_path / "v.json").write_text(json.dumps({"model": {"vocab": vocab, "merges": [["a", "b"], ["b", "c"]]}}))
    assert alignment._byte_level(str(tmp_path / "v.json"))[0]("abc").tolist() == [vocab["ab"], vocab["c"]]


def test_large_groups_are_counted_by_id():
    a, b = np.array([5, 5, 7] * 50), np.array([1, 2] * 60)
    pairs, links = alignment.linked_pairs(a, b, np.array([[150, 120]]))
    by_hand = Counter((x, y) for x in a.tolist() for y in b.tolist())
    assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), links.tolist())} == by_hand


def test_groups_are_written_in_order():
    assert alignment.groups_text(np.array([50256, 1, 3]), np.array([0, 20, 9]), np.array([[2, 1], [3, 3]])) == b"50256,1|0;3|20,9"


def test_no_documents(no_docs):
    assert alignment.aligned_tokens(no_docs).count() == 0
