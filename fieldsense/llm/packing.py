"""Pack tokenised documents into training sequences of fixed length, best fit decreasing.

Documents longer than a sequence are first cut into full windows and a rest.
Best fit decreasing then puts every rest, longest first, into the open
sequence with the least room that holds it; a segment tree over the room
left finds it. Pieces of one length are interchangeable, so the packing is
worked out on the number of pieces of each length (at most one per token of
a sequence), whatever the size of the corpus, and covers the corpus as a whole.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, number_within, reliable, text_or_empty
from fieldsense.session import ship_package

#: How the byte-level tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
SEQUENCE = 2048
#: Documents or sequences whose tokens a task holds at once.
ROWS_AT_ONCE = 256


#: The splitting expression can't take in longer runs of white space; they are encoded by themselves.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


def byte_level_encoder(ranks: dict[bytes, int], special_tokens: dict[str, int]) -> Callable[[str], np.ndarray]:
    """Function from a text to the array of its ids."""
    import tiktoken

    split = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special_tokens)
    whole = tiktoken.Encoding("byte_bpe_unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # its last character belongs to the word that follows, if any
            end = space.end() - (space.end() < len(text))
            parts += [split.encode_to_numpy(text[at:space.start()], allowed_special="all"), whole.encode_to_numpy(text[space.start():end])]
            at = end
        return np.concatenate([*parts, split.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Callable[[str], np.ndarray]:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return byte_level_encoder(ranks, END_OF_TEXT)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: its first token, length and CRC-32, and the tokens of the document.

    ``vocabulary`` is a byte-level rank file that every executor can read.
    Each text (null: empty) ends with ``end_id``. ``keep_ids`` adds the ids
    as little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        encode = _tokenizer(vocabulary)
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                for at in range(0, len(ids), length):
                    piece = ids[at:at + length]
                    data = piece.tobytes()
                    rows.append((doc_id, at, len(piece), zlib.crc32(data), len(ids), *[data] * keep_ids))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    types = [pa.int64()] * 5 + [pa.binary()] * keep_ids
    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'bigint'}" for n in names)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(cut, schema)


class RoomTree:
    """Segment tree over amounts of room: which have open sequences, and the least one of at least a given amount."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.any[at] = is_open
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        at = need + self.leaves
        if self.any[at]:
            return need
        while at > 1:  # up to the first subtree on the right with an open leaf, then down its left side
            if at % 2 == 0 and self.any[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.any[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places of all pieces, given how many there are of each length.

    Returns runs (length, first, last, each, sequence, offset): the pieces
    numbered first..last of a length go ``each`` at a time into consecutive
    sequences from ``sequence`` on, side by side from ``offset``.
    """
    tree, rooms, runs, new = RoomTree(length), {}, [], 0

    def put_back(room: int, sequence: int, number: int) -> None:
        if room and number:
            rooms.setdefault(room, []).append((sequence, number))
            tree.mark(room, True)

    for size in sorted(counts, reverse=True):
        first, left = 0, counts[size]
        while left:
            room = tree.tightest(size)
            if room is None:
                room, sequence, number = length, new, -(-left // (length // size))
                new += number
            else:
                sequence, number = rooms[room].pop()
                if not rooms[room]:
                    tree.mark(room, False)
            each = room // size
            full = min(number, left // each)
            for some, per in ((full, each), (int(full < number and left > full * each), left - full * each)):
                if some:
                    runs.append((size, first, first + some * per - 1, per, sequence, length - room))
                    put_back(room - per * size, sequence, some)
                    first, left, sequence, number = first + some * per, left - some * per, sequence + some, number - some
            put_back(room, sequence, number)
    return runs


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Stored ``pieces`` with ``sequence_id`` and ``offset``, both without gaps from 0."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``length`` rows
    runs = spark.createDataFrame(best_fit_decreasing(counts, length),
                                 "length long, first long, last long, each long, sequence long, room_from long")
    slices = 1 + max(counts.values(), default=0) // 200_000
    numbered = number_within(pieces, "length", ["doc_id", "start", "ids_crc32"], "number", slices)
    placed = numbered.join(F.broadcast(runs), "length").where("number between first and last")
    return (placed.withColumn("sequence_id", F.expr("sequence + (number - first) div each"))
            .withColumn("offset", F.expr("room_from + (number - first) % each * length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Training sequences of ``docs``: sequence_id, n_tokens, doc_ids and input_ids, in order of the offsets."""
    pieces = reliable(token_pieces(docs, vocabulary or default_vocabulary(), length, keep_ids=True)).withColumn("piece", F.monotonically_increasing_id())
    placed = pack(pieces.drop("ids"), length).select("piece", "sequence_id", "offset")  # places are found without moving tokens
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most ``length`` tokens
    rows = pieces.join(placed, "piece").groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))

    def joined(batches):
        for b in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            parts = b["parts"].to_pylist()
            ends = np.cumsum([0, *b["n_tokens"].to_pylist()]).astype("i4")
            ids = np.frombuffer(b"".join(p["ids"] for sequence in parts for p in sequence), "<i4")
            docs_of = pa.array([[p["doc_id"] for p in sequence] for sequence in parts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b["sequence_id"], b["n_tokens"], docs_of, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                                             ["sequence_id", "n_tokens", "doc_ids", "input_ids"])

    return rows.mapInArrow(joined, "sequence_id long, n_tokens long, doc_ids array<long>, input_ids array<int>")


def document_packing(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(reliable(token_pieces(documents(spark, folder), vocabulary or default_vocabulary())))
