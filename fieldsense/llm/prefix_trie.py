"""Prefix trie of conversations: which openings they share, and what storing each opening once saves.

Every conversation becomes its path: one digest per turn, each covering all
turns up to that one. Sorted by path, the conversations that share an opening
lie side by side, and an opening of d turns reaches as far as neighbours have
at least d turns in common. A sparse table of range minima over those common
lengths finds the left and the right end of every opening by binary search.

The order is cut into blocks that tasks work on by themselves. All figures of
an opening are sums or minima over its conversations, so openings that reach
past a block's ends (at most one per turn of the conversations at the cut) are
added up afterwards. Any number of conversations may share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.llm.common import join_small, reliable
from fieldsense.session import ship_package

#: Bytes of the digest that names an opening.
DIGEST = 16
#: Conversations are worked on together up to about so many turns.
BLOCK_TURNS = 1 << 19

_NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends string, whole boolean")


def gather_turns(turns: DataFrame, *near: str) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, ``near`` and its ordered turns.

    A null turn comes first; turns of one number are ordered by role and
    text. A null role or text is empty. ``near`` are columns that depend on
    conv_id only; conversations that agree in them end up in one partition.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", *near, F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", *text).alias("t"))
    if near:
        rows = rows.repartition(*near)
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(*near, "conv_id").agg(ordered.alias("turns"))


def paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path (a digest per turn that covers all turns so far) and the UTF-8 bytes of each turn's text."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digests = F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))))
    sizes = F.transform(turns, lambda t: F.octet_length(text(t)).cast("long"))

    def chain(batches):
        for b in batches:
            found = []
            for digests in b["digests"].to_pylist():
                last, steps = b"", []
                for d in digests:
                    last = hashlib.blake2b(last + d, digest_size=DIGEST).digest()
                    steps.append(last)
                found.append(b"".join(steps))
            yield pa.RecordBatch.from_arrays([b["conv_id"], pa.array(found, pa.binary()), b["sizes"]], ["conv_id", "path", "sizes"])

    return (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), digests.alias("digests"), sizes.alias("sizes"))
            .mapInArrow(chain, "conv_id long, path binary, sizes array<long>"))


def common_length(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common."""
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(p, f"V{DIGEST}", n) for p in (a, b))
    return int((x == y).sum())  # digests differ from the first differing turn on


class CommonLengths:
    """Sparse table of range minima over the lengths that neighbours have in common."""

    def __init__(self, lengths: np.ndarray):
        self.n, self.rows = len(lengths), [lengths]
        while 2 << (len(self.rows) - 1) <= self.n:
            half = 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def reach(self, at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
        """Farthest place from ``at``, to the right (step 1) or left (-1), that shares its first ``depth`` turns."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            first = at + 1 if step > 0 else at - (1 << k) + 1
            inside = (first >= 1) & (first + (1 << k) <= self.n)
            far = inside & (self.rows[k][np.where(inside, first, 0)] >= depth)
            at += step * far * (1 << k)
        return at


def blocks(batches, turns: int) -> Iterator[pa.RecordBatch]:
    """The rows of a task in pieces of about so many ``turns`` at most."""
    for b in batches:
        ends, at = np.cumsum([len(p) // DIGEST + 1 for p in b["path"].to_pylist()]), 0
        while at < b.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + turns, "right")))
            yield b.slice(at, to - at)
            at = to


def openings(block: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """All openings found in neighbouring conversations, with their share of every figure.

    ``before`` and ``after`` are the turns in common with the rows around the block, -1 if there are none.
    """
    conv, path = block["conv_id"].to_numpy(), block["path"].to_pylist()
    m, n = len(conv), np.array([len(p) // DIGEST for p in path])
    digests = np.frombuffer(b"".join(path), f"V{DIGEST}")
    first = np.concatenate(([0], np.cumsum(n)))
    # bytes[first[i] + j] - bytes[first[i]]: text of the first j turns of row i
    size = np.concatenate(([0], np.cumsum(block["sizes"].flatten().to_numpy()))).astype(np.int64)
    shared = np.full(m, before)
    both = np.minimum(n[1:], n[:-1])
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = digests[np.repeat(first[1:-1], both) + step] == digests[np.repeat(first[:-2], both) + step]
    shared[1:] = np.bincount(np.repeat(np.arange(m - 1), both), same, m - 1)
    inside = np.concatenate(([-1], shared[1:]))
    table = CommonLengths(inside)

    # every opening once, at its first row; the first row also has those that began before it
    count = n - inside
    start = np.concatenate(([0], np.cumsum(count)))
    row = np.repeat(np.arange(m), count)
    depth = np.arange(start[-1]) - start[row] + inside[row] + 1
    left, right = table.reach(row, depth, -1), table.reach(row, depth, 1)
    above = np.arange(-1, len(row) - 1)
    top = table.reach(np.arange(1, m), inside[1:], -1)  # where the opening lies from which a row turns off
    turns_off = count[1:] > 0
    above[start[1:-1][turns_off]] = (start[top] + inside[1:] - inside[top] - 1)[turns_off]

    going_on = (left == 0) & (depth <= before)
    whole = ~going_on & ~((right == m - 1) & (depth <= after))
    least = np.minimum.reduceat(np.append(conv, np.iinfo(np.int64).max), np.column_stack((left, right + 1)).ravel())[::2]
    children = np.bincount(above[~going_on & (depth > 0)], minlength=len(row))
    is_leaf = np.concatenate((shared[1:], [after])) < n
    leaves = np.concatenate(([0], np.cumsum(is_leaf)))
    members = right - left + 1
    text = np.concatenate(([0], np.cumsum(size[first[1:]] - size[first[:-1]])))
    new = np.concatenate(([0], np.cumsum(size[first[1:]] - size[first[:-1] + np.minimum(np.maximum(shared, 0), n)])))
    upper = size[first[left] + np.maximum(depth - 1, 0)] - size[first[left]]  # text above the opening's last turn
    known = size[first[left] + np.minimum(np.maximum(shared[left], 0), n[left])] - size[first[left]]
    saved = text[right + 1] - text[left] - members * upper - (new[right + 1] - new[left] - np.maximum(upper - known, 0))

    alike = np.concatenate(([False], (inside[1:] == n[1:]) & (n[1:] == n[:-1])))
    run_end = np.append(np.flatnonzero(~alike)[1:], m)
    ids, ended = conv.astype(str), {}
    for a, b in zip(np.flatnonzero(~alike).tolist(), run_end.tolist()):
        ended[a] = ",".join(ids[a:b])
    ends = [ended[i] if ends_here else "" for i, ends_here in zip(left.tolist(), (n[left] == depth).tolist())]
    parent_known = (depth > 0) & whole[above]
    key = [digests[i].tobytes() if d else b"" for i, d in zip((first[left] + depth - 1).tolist(), depth.tolist())]
    columns = [
        key, [key[p] if d else None for p, d in zip(above.tolist(), depth.tolist())], least, depth,
        pa.array(least[above], mask=~parent_known), members, children, leaves[right + 1] - leaves[left], saved,
        [hashlib.sha256(e.encode()).hexdigest() if w else None for e, w in zip(ends, whole.tolist())],
        conv[left], [None if w else e for e, w in zip(ends, whole.tolist())], whole]
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.string(), pa.bool_()]
    names = [c.split()[0] for c in _NODE.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names)


def turns_shared_at_cuts(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For every partition of stored, sorted paths: turns in common with the rows before and after it."""
    ends = (ordered.select(F.spark_partition_id().alias("part"), "path").groupBy("part")
            .agg(F.min("path"), F.max("path")).orderBy("part"))
    parts, before, last = [], [], None
    for part, low, high in ends.toLocalIterator():  # two paths per partition, one partition at a time
        parts.append(part)
        before.append(-1 if last is None else common_length(last, low))
        last = high
    return dict(zip(parts, zip(before, [*before[1:], -1])))


def joined_digests(parts: DataFrame) -> DataFrame:
    """key and ends_sha256 of the comma-joined ``ends`` of each key, in order of first_end, without holding them at once."""
    def digest(batches):
        key, state = None, None
        for b in batches:
            for k, ends in zip(b["key"].to_pylist(), b["ends"].to_pylist()):
                if k != key:
                    if state is not None:
                        yield row(key, state)
                    key, state = k, hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
        if state is not None:
            yield row(key, state)

    def row(key, state):
        return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return (parts.where("ends <> ''").select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").drop("first_end").mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct opening of ``conversations`` (conv_id, turns: array of role and text), from the empty one on.

    Per opening: conv_id (smallest member), depth (its turns), parent_conv_id
    (of the opening one turn shorter), n_convs (members), n_children,
    n_leaves (openings below it, itself included, that nothing continues),
    saved_tokens (UTF-8 bytes of text that storing each turn below it once
    saves, its own last turn included) and ends_sha256 (SHA-256 of the ids,
    in order and joined by commas, of the conversations that end with it).

    Null turns, roles and texts are empty. Rows without a conv_id take no
    part; rows that repeat one count each. An empty table has no openings.
    A conversation's digests (16 bytes a turn) must fit one row.
    """
    ship_package(conversations.sparkSession)
    ordered = reliable(reliable(paths(conversations)).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    cuts = turns_shared_at_cuts(ordered)

    def search(batches):
        block = None
        before, after = cuts.get(TaskContext.get().partitionId(), (-1, -1))
        for following in blocks(batches, block_turns):
            if block is not None:
                shared = common_length(block["path"][-1].as_py(), following["path"][0].as_py())
                yield openings(block, before, shared)
                before = shared
            block = following
        if block is not None:
            yield openings(block, before, after)

    found = reliable(ordered.mapInArrow(search, _NODE))
    parts = found.where("not whole")
    merged = parts.groupBy("key", "parent_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = merged.join(joined_digests(parts), "key", "left")
    merged = reliable(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))
    columns = ["parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = found.where("whole").select(columns).union(merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    upper = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper"))
    return (join_small(nodes, upper, ["parent_key"], "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper")).drop("parent_key", "upper"))
