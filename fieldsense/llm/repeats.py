"""Remove byte strings that already occur earlier in the corpus.

Every byte that lies in a string of 100 bytes which also starts earlier goes.
Each such string is filed under the least hash of the 24-byte grams in it, so
equal strings meet wherever they stand. Neighbouring strings with the same
least gram form a run. Whole runs are compared first: all but the first of
equal runs are repeated throughout. Where runs around the same gram differ,
as at the ends of a shared passage, a suffix array over them finds the strings
that they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, join_small, reliable, text_or_empty
from fieldsense.llm.shingles import mix
from fieldsense.llm.suffixes import suffix_array
from fieldsense.session import ship_package

GRAM = 24
#: Bytes that count as one symbol of a suffix array.
BLOCK = 16
#: Texts are hashed in stretches of so many string starts.
STRETCH = 1 << 20
#: Runs around one gram that a task compares as a whole.
SLICE_RUNS = 50_000
#: Strings of a slice, where a gram has more runs: about what a task compares at once.
SLICE_STRINGS = 8192
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    out = []
    for b in (_BASE, pow(_BASE, -1, 2 ** 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Hashes:
    """Hashes of substrings of a stretch of bytes, from polynomial prefix sums."""

    def __init__(self, data: np.ndarray, room: int):
        self.power, self.inverse = _powers(room)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.power[:len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all_of(self, first: int, number: int, length: int) -> np.ndarray:
        """Of the strings that start at ``number`` places from ``first`` on."""
        end = first + number
        return mix((self.sums[first + length:end + length] - self.sums[first:end]) * self.inverse[first:end])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def stretches(text: bytes, length: int) -> Iterator[tuple[int, Hashes, int]]:
    """Parts of a text that hold all its strings of ``length`` bytes: first start, hashes, number of starts."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    for at in range(0, len(data) - length + 1, STRETCH):
        n = min(STRETCH, len(data) - length + 1 - at)
        yield at, Hashes(data[at:at + n + length - 1], STRETCH + length), n


def sliding_min(v: np.ndarray, width: int) -> np.ndarray:
    n = len(v) - width + 1
    rows = np.concatenate((v, np.full(-len(v) % width, np.iinfo(v.dtype).max, v.dtype))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs_of(text: bytes, length: int) -> list[tuple[np.ndarray, ...]]:
    """Runs of string starts with the same least gram: gram, hash of the run, first start, number of starts."""
    out, low = [], np.uint64((1 << 24) - 1)
    for at, hashes, n in stretches(text, length):
        grams = hashes.all(GRAM)
        places = np.arange(len(grams), dtype=np.uint64)
        least = (sliding_min(grams & ~low | places, length - GRAM + 1) & low).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        number = np.diff(np.append(first, n))
        gram = least[first]
        shape = ((gram - first) << 20 | number).astype(np.uint64)
        out.append((grams[gram].view(np.int64), mix(hashes.of(first, first + number + length - 1) + shape).view(np.int64), first + at, number))
    return out


def merged(starts: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges (start, number) joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + numbers)[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return starts[new], ends[last] - starts[new]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def make(batches):
        for b in batches:
            parts = []
            for doc, row, text in zip(b["place"].to_pylist(), b["row"].to_pylist(), b["text"].cast(pa.binary())):
                parts += [(g, h, np.full(len(g), doc), np.full(len(g), row), s, n) for g, h, s, n in runs_of(text.as_py(), length)]
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["gram", "run", "place", "row", "start", "number"])

    return docs.select("place", "row", "text").mapInArrow(make, "gram long, run long, place long, row long, start long, number long")


def _compared(runs: DataFrame) -> DataFrame:
    """Runs that are repeated throughout, and the first ones of those that differ around a gram (``whole`` false)."""
    def compare(batches):
        names = ["gram", "run", "place", "row", "start", "number"]
        first = np.zeros((0, 6), np.int64)  # the first run of the current gram and hash; whether it is yet reported
        reported = True
        for b in batches:
            rows = np.concatenate((first, np.column_stack([b[c].to_numpy() for c in names])))
            if not len(rows):
                continue
            carried = len(first)
            new_gram = np.append(True, rows[1:, 0] != rows[:-1, 0])
            new_run = new_gram | np.append(True, rows[1:, 1] != rows[:-1, 1])
            heads = np.flatnonzero(new_run)
            head = heads[np.cumsum(new_run) - 1]
            whole = ~new_run & (rows[:, 2:5] != rows[head, 2:5]).any(1)
            # a head differs from others if the one before or after it has the same gram
            same_gram = rows[heads[1:], 0] == rows[heads[:-1], 0]
            differs = np.append(False, same_gram) | np.append(same_gram, False)
            if carried and reported:
                differs[0] = False
            last_reported = bool(differs[-1]) or (len(heads) == 1 and carried and reported)
            part = heads[differs]
            out = np.concatenate((np.column_stack([np.delete(rows[whole], 1, 1), np.ones(whole.sum(), np.int64)]),
                                  np.column_stack([np.delete(rows[part], 1, 1), np.zeros(len(part), np.int64)])))
            first, reported = rows[heads[-1]][None], last_reported
            if len(out):
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in out.T], ["gram", "place", "row", "start", "number", "whole"])

    dealt = runs.repartition("gram").sortWithinPartitions("gram", "run", "place", "row", "start")
    return dealt.mapInArrow(compare, "gram long, place long, row long, start long, number long, whole long")


def _by_document(ranges: DataFrame) -> DataFrame:
    """place, row and the merged ranges of string starts of each document."""
    def join(batches):
        for b in batches:
            out = [merged(np.array([r["start"] for r in x]), np.array([r["number"] for r in x])) for x in b["ranges"].to_pylist()]
            if out:
                yield pa.RecordBatch.from_arrays([b["place"], b["row"], *[pa.array(c, pa.list_(pa.int64())) for c in zip(*out)]],
                                                 ["place", "row", "starts", "numbers"])

    lists = ranges.groupBy("place", "row").agg(F.collect_list(F.struct("start", "number")).alias("ranges"))  # at most a document
    return lists.mapInArrow(join, "place long, row long, starts array<long>, numbers array<long>")


def _pieces(text: bytes, runs: list[dict], length: int) -> Iterator[tuple]:
    """gram, slice, start, shift and text of each run of a document.

    The shift is where the first block starts. Blocks are aligned with the
    run's gram, so equal strings around the same gram are cut alike. The
    strings of a gram with several slices go one by one.
    """
    for at, hashes, n in stretches(text, length):
        for r in runs:
            start, number, slices = r["start"], r["number"], r["slices"]
            if not at <= start < at + n:  # runs end with their stretch
                continue
            last = start - at + number - 1
            found = hashes.all_of(last, length - GRAM + 2 - number, GRAM).view(np.int64) == r["gram"]
            gram = at + last + int(np.argmax(found))
            if slices == 1:
                yield r["gram"], 0, start, (gram - start) % BLOCK, text[start:start + number + length - 1]
                continue
            dealt = hashes.all_of(start - at, number, length) % np.uint64(slices)
            for i, part in enumerate(dealt.tolist(), start):
                yield r["gram"], part, i, (gram - i) % BLOCK, text[i:i + length]


def repeated_starts(texts: list[bytes], shifts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that start earlier in ``texts`` too: number of the text, offset in it.

    Each text is cut into blocks from its shift on, and a suffix array of all
    the blocks is built. Wherever a string starts, it holds so many blocks in
    full; the suffixes that agree in these are neighbours in the array. Among
    them, the bytes before and behind those blocks decide. Only strings that
    stand alike to the blocks are found equal.
    """
    full = (length - BLOCK + 1) // BLOCK
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    blocks = (sizes - shifts) // BLOCK
    heads = np.cumsum(blocks + 1) - blocks - 1  # a separator follows the blocks of each text

    text = np.repeat(np.arange(len(texts)), blocks)
    index = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    cut = np.lib.stride_tricks.sliding_window_view(data, BLOCK)[(begins + shifts)[text] + index * BLOCK]
    symbols = np.ones(heads[-1] + blocks[-1] + 2, np.int64)
    symbols[-1] = 0
    symbols[heads[text] + index] = np.unique(cut.view(f"V{BLOCK}").ravel(), return_inverse=True)[1] + 2

    long_enough = np.zeros(len(symbols), bool)
    long_enough[heads[text] + index] = index + full <= blocks[text]
    order = suffix_array(symbols)
    order = order[long_enough[order]]
    new = np.ones(len(order), bool)
    new[1:] = np.any([symbols[order[1:] + i] != symbols[order[:-1] + i] for i in range(full)], axis=0)
    alike = np.zeros(len(symbols), np.int64)
    alike[order] = np.cumsum(new)
    several = np.bincount(alike[order]) > 1

    strings = sizes - length + 1
    text = np.repeat(np.arange(len(texts)), strings)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    first = (offset - shifts[text] + BLOCK - 1) // BLOCK
    kind = alike[heads[text] + first]
    some = np.flatnonzero(several[kind])
    text, offset, first, kind = text[some], offset[some], first[some], kind[some]
    before = shifts[text] + first * BLOCK - offset
    around = np.arange(length - full * BLOCK)
    places = (begins[text] + offset)[:, None] + around + (around >= before[:, None]) * (full * BLOCK)
    keys = np.hstack((np.column_stack((kind, before)).view(np.uint8), data[places]))
    again = np.ones(len(keys), bool)
    again[np.unique(keys.view(f"V{keys.shape[1]}").ravel(), return_index=True)[1]] = False
    return text[again], offset[again]


def _slices(runs: DataFrame) -> DataFrame:
    """Into how many slices each gram is dealt.

    What a slice holds is compared again with every batch of it, so slices stay
    small however many runs there are.
    """
    many = F.count(F.lit(1)) > SLICE_RUNS
    return runs.groupBy("gram").agg(F.when(many, F.ceil(F.sum("number") / SLICE_STRINGS) + 1).otherwise(1).cast("long").alias("slices"))


def _repeated_strings(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Ranges of string starts within ``runs`` whose strings start earlier in another run around the same gram.

    Grams with very many runs are dealt out to several slices by a hash of the
    strings, so that no task holds all of them.
    """
    wanted = reliable(runs.join(_slices(runs), "gram").groupBy("place", "row").agg(
        F.collect_list(F.struct("start", "number", "gram", "slices")).alias("runs")))  # at most a document

    def cut(batches):
        for b in batches:
            rows = [(place, row, *piece) for place, row, text, runs_here in zip(b["place"].to_pylist(), b["row"].to_pylist(), b["text"].cast(pa.binary()), b["runs"].to_pylist())
                    for piece in _pieces(text.as_py(), runs_here, length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def repeated(batches):
        known = np.zeros((0, 6), np.int64)  # runs of the last gram and slice with strings that later ones may repeat
        known_texts: list[bytes] = []
        for b in batches:
            rows = np.concatenate((known, np.column_stack([b[c].to_numpy() for c in order])))
            texts = known_texts + b["text"].to_pylist()
            # a row that is there twice comes from a document that is there twice
            new = np.append(True, (rows[1:] != rows[:-1]).any(1))[:len(rows)]
            old = len(known)
            new[:old] = True
            rows, texts = rows[new], [t for t, keep in zip(texts, new) if keep]
            if not texts:
                continue
            # rows come in order of their places, and equal strings have the same gram and slice
            text, at = repeated_starts(texts, rows[:, 5], length)
            times = np.bincount(text, minlength=len(texts))
            stay = (rows[:, :2] == rows[-1, :2]).all(1) & (times < [len(t) - length + 1 for t in texts])
            stay[-1] = True  # to recognise its copy
            found = text >= old
            text, at = text[found], at[found]
            if len(at):
                first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]))))
                row = rows[text[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (row[:, 2].copy(), row[:, 3].copy(), row[:, 4] + at[first], np.diff(np.append(first, len(at))))],
                                                 ["place", "row", "start", "number"])
            known, known_texts = rows[stay], [t for t, keep in zip(texts, stay) if keep]

    names = ["place", "row", "gram", "slice", "start", "shift", "text"]
    types = [pa.int64()] * 6 + [pa.binary()]
    order = ["gram", "slice", "place", "row", "start", "shift"]
    pieces = join_small(docs, wanted, ["place", "row"]).select("place", "row", "text", "runs").mapInArrow(
        cut, "place long, row long, gram long, slice long, start long, shift long, text binary")
    dealt = pieces.repartition("gram", "slice").sortWithinPartitions("gram", "slice", "place", "row", "start")
    return dealt.mapInArrow(repeated, "place long, row long, start long, number long")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed and n_spans of every document.

    Bytes are removed if a string of ``length`` bytes over them starts
    earlier too: in a document with a smaller doc_id, or before in the same
    one. A null doc_id is smaller than all others. Rows that repeat an id are
    ordered by a hash of their texts; if the texts are equal too, they count
    as one document. Null texts are empty; shorter texts stay as they are.
    ``length`` is at least 31.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))).withColumn("row", F.xxhash64("text"))
    found = reliable(_compared(_runs(docs, length)))
    again = _repeated_strings(docs, found.where("whole = 0").drop("whole"), length)
    spans = reliable(_by_document(found.where("whole = 1").select("place", "row", "start", "number").union(again)))

    def cut(batches):
        for b in batches:
            rows = []
            for doc_id, text, starts, numbers in zip(b["doc_id"].to_pylist(), b["text"].cast(pa.binary()), *(b[c].to_pylist() for c in ("starts", "numbers"))):
                data, kept, at, n_spans = text.as_py(), [], 0, 0
                if starts:
                    for s, n in zip(*merged(np.array(starts), np.array(numbers) + length - 1)):
                        kept.append(data[at:s])
                        at, n_spans = int(s + n), n_spans + 1
                kept = b"".join([*kept, data[at:]])
                rows.append((doc_id, kept, len(data), len(data) - len(kept), n_spans))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return join_small(docs, spans, ["place", "row"], "left").select(F.col("doc_id").cast("long"), "text", "starts", "numbers").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed of every document, and a digest of what stays."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
