"""Align the tokens that two tokenizers make of the same texts.

Wherever tokens of both end at the same byte, both token lists are cut; what
lies between two cuts is a group. The common ends are the intersection of two
tables from end to place in the list. Tokens of a group are linked, and how
many documents link a pair of ids shows which of them correspond.

The most frequent pairs, a fixed number, are broadcast to look up their
counts. Only documents' other pairs are shuffled to theirs, so no task gets
all documents with the same comma.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, reliable, text_or_empty
from fieldsense.llm.packing import byte_level_encoder
from fieldsense.session import ship_package

#: Pairs of ids whose counts every task gets.
FREQUENT = 1 << 18
#: Documents are tokenised together up to about so many characters.
BLOCK_CHARS = 1 << 20
#: Multiplier of the first id in the number of a pair.
PAIR = 1 << 32


@lru_cache(maxsize=1)
def _byte_level(path: str):
    """Function from a text to the ids of a byte-level vocabulary, special tokens being ordinary text, and the bytes of each id."""
    # byte-level vocabularies write bytes that aren't printable as the characters from 256 on
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    # tokens are merged in the order of the list of merges, whatever their ids
    order = dict.fromkeys([*byte_of, *("".join(pair).replace(" ", "") for pair in model["merges"])])
    spelled = {t: bytes(map(byte_of.__getitem__, t)) for t in order}
    ids, entries = np.array([model["vocab"][t] for t in order]), {model["vocab"][t]: b for t, b in spelled.items()}
    encode = byte_level_encoder({b: rank for rank, b in enumerate(spelled.values())}, {})
    return lambda text: ids[encode(text)], [entries.get(i, b"") for i in range(max(entries) + 1)]


@lru_cache(maxsize=1)
def _pieces(path: str):
    """Tokenizer of pieces with byte fallback, and the bytes of each id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]


def cuts_of(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Places after which both token lists are cut, given the bytes up to the end of each token."""
    place_a, place_b = np.zeros((2, max(ends_a[-1], ends_b[-1]) + 1), np.int64)  # by end; 0 where no token ends
    place_a[ends_a], place_b[ends_b] = np.arange(1, len(ends_a) + 1), np.arange(1, len(ends_b) + 1)
    common = np.flatnonzero((place_a > 0) & (place_b > 0))
    return np.column_stack((place_a[common], place_b[common]))


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids, a * PAIR + b, and how many links each has."""
    sizes = np.diff(cuts, axis=0, prepend=0)
    pairs, times = [], []
    large = sizes[:, 0] * sizes[:, 1] > 4096  # there ids repeat: links are counted by id, not written out
    for (end_a, end_b), (n_a, n_b) in zip(cuts[large].tolist(), sizes[large].tolist()):
        x, n_x = np.unique(a[end_a - n_a:end_a], return_counts=True)
        y, n_y = np.unique(b[end_b - n_b:end_b], return_counts=True)
        pairs.append((x[:, None] * PAIR + y).ravel())
        times.append((n_x[:, None] * n_y).ravel())
    cuts, sizes = cuts[~large], sizes[~large]
    links = sizes[:, 0] * sizes[:, 1]
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    first, width = cuts - sizes, sizes[group, 1]
    pairs.append(a[first[group, 0] + place // width] * PAIR + b[first[group, 1] + place % width])
    times.append(np.ones(len(group), np.int64))
    found, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(where, np.concatenate(times), len(found)).astype(np.int64)


def aligned(batches, byte_level: str, pieces: str) -> Iterator[tuple[list[int], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """doc_ids, and of each text the ids of both tokenizers and where they are cut, for some documents at a time."""
    (first, bytes_a), (second, bytes_b) = _byte_level(byte_level), _pieces(pieces)
    length_a, length_b = (np.array([len(t) for t in table]) for table in (bytes_a, bytes_b))
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)

    def align(texts):
        for text, b in zip(texts, second.encode(texts, num_threads=1)):
            a, whole = first(" " + text), b" " + text.encode()
            if not text or b"".join(map(bytes_a.__getitem__, a.tolist())) != whole or b"".join(map(bytes_b.__getitem__, b)) != whole:
                yield none
            else:
                b = np.array(b)
                yield a, b, cuts_of(length_a[a].cumsum(), length_b[b].cumsum())

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield ids, list(align(texts))
                ids, texts, size = [], [], 0
        if ids:
            yield ids, list(align(texts))


def lists(parts: list[np.ndarray], kind) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(kind)))


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Tokens of ``docs`` (doc_id, text): doc_id, ids_a, ids_b, and ends_a, ends_b, where each group ends in both.

    The vocabularies are files that every executor can read: a byte-level
    one, split as by :mod:`fieldsense.llm.packing`, and one of pieces with
    byte fallback. A space is put before each
    text, which the tokenizer of pieces does by itself. Special tokens in a
    text are ordinary text. Null and empty texts have no tokens, nor have
    those that the tokens of either don't spell out byte by byte. Repeated
    rows each get their result.
    """
    ship_package(docs.sparkSession)
    files = [given or default for given, default in zip((byte_level, pieces), default_vocabularies())]
    names = ["doc_id", "ids_a", "ids_b", "ends_a", "ends_b"]

    def tokens(batches):
        for ids, texts in aligned(batches, *files):
            columns = zip(*((a, b, cuts[:, 0], cuts[:, 1]) for a, b, cuts in texts))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(lists(c, np.int32) for c in columns)], names)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        tokens, "doc_id long, " + ", ".join(f"{n} array<int>" for n in names[1:]))


@lru_cache(maxsize=20)
def _ended_numbers(most: int) -> np.ndarray:
    """All numbers up to ``most``, followed by a comma, a bar or a semicolon, in a row each; shorter ones are padded with zero bytes."""
    return np.array([[f"{i}{end}".encode() for i in range(most + 1)] for end in ",|;"])


def groups_text(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> bytes:
    """Groups joined by ';', each with the ids of both sides joined by ',' and the sides by '|'."""
    sizes = np.diff(cuts, axis=0, prepend=0)
    ids, end = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    before_b, before_a = np.repeat(cuts[:, 1] - sizes[:, 1], sizes[:, 0]), np.repeat(cuts[:, 0], sizes[:, 1])
    ids[np.arange(len(a)) + before_b], ids[np.arange(len(b)) + before_a] = a, b
    end[cuts[:, 0] + cuts[:, 1] - sizes[:, 1] - 1], end[cuts.sum(1) - 1] = 1, 2
    return _ended_numbers(1 << int(ids.max(initial=1)).bit_length())[end, ids].tobytes().replace(b"\0", b"")[:-1]


def link_summary(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document the numbers of tokens, groups and links, a digest of the groups, and its distinct pairs with the links of each."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]

    def summarise(batches):
        for ids, texts in aligned(batches, byte_level, pieces):
            pairs, links = zip(*(linked_pairs(*t) for t in texts))
            digests = [hashlib.sha256(groups_text(*t)).hexdigest() if len(t[0]) else "" for t in texts]
            counts = [[len(t[i]) for t in texts] for i in range(3)] + [[int(n.sum()) for n in links]]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (ids, *counts)), pa.array(digests),
                                              lists(pairs, np.int64), lists(links, np.int64)], names)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        summarise, ", ".join(f"{n} long" for n in names[:5]) + ", groups_sha256 string, pairs array<long>, links array<long>")


def document_alignment(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the two tokenizers' ids of every document correspond, judged by how many documents link each pair of ids."""
    files = [given or default for given, default in zip((byte_level, pieces), default_vocabularies())]
    docs = reliable(link_summary(documents(spark, folder), *files)).withColumn("row", F.monotonically_increasing_id())
    counts = reliable(docs.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))  # as many rows as the second vocabulary at most
    counts = reliable(counts.withColumn("best", (F.col("n") == most).cast("long")))
    frequent = F.broadcast(reliable(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT)))

    linked = docs.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    seldom = linked.join(frequent.select("pair"), "pair", "left_anti").join(counts, "pair")
    sums = [F.sum(F.col("best") * F.col("links")).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum")]
    parts = [p.groupBy("row").agg(*sums) for p in (linked.join(frequent, "pair"), seldom)]
    found = parts[0].union(parts[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return docs.drop("pairs", "links").join(found, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *none, "groups_sha256")
