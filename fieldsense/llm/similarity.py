"""Find all documents whose word-shingle sets have at least a given Jaccard similarity.

Every set becomes a point: its shingles are hashed into groups, and the
group sizes are the coordinates. Two sets can't share more shingles than
the sum of the smaller coordinates. An R-tree over the points applies that
bound to whole boxes first, then to pairs of points; only pairs that pass
are compared exactly.

Points meet in one tree only if their sets share one of their rarest
shingles. Similar sets always do: a set may lack at most a fixed part of
the union, so one more shingle than that part must be shared. Which
shingles count as frequent changes the work, never the result.

For groups of similar documents it is enough to know what is linked with
what through others. First the most similar pairs that span each tree's
points are compared; then all pairs that pass the bound and are still in
different groups. No link between groups is left out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, join_small, reliable, text_or_empty
from fieldsense.llm.components import connected_components
from fieldsense.llm.shingles import blocks, shingle_sets
from fieldsense.session import ship_package

#: Coordinates of a point in the tree, of the same point for a second look at pairs, and of points of large sets.
GROUPS, MORE_GROUPS, MOST_GROUPS = 64, 256, 1024
#: Sets of so many shingles are large.
LARGE = 3000
#: Points in a leaf and boxes in a node of the tree.
FANOUT = 16
#: So many pairs of boxes are split at a time, and so many pairs of points are held, to bound memory.
BOX_PAIRS, HELD_PAIRS = 256, 500_000
#: Larger groups of points are joined block by block, each pair of blocks in a task of its own.
BLOCK_POINTS = 4096
#: So many of the most frequent shingles are tried last.
FREQUENT = 65_536


def least_shared(n, percent: int):
    """Least number of shared shingles of a set of ``n`` with any set similar enough."""
    return (n * percent + 99) // 100


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of the shingles found in the most documents, sorted; counted over all documents.

    Each block of a few MB reports those in at least eight, or one of 400, of
    its documents, so the counts that are added up stay few.
    """
    def count(batches):
        for _, block in (block for b in batches for block in blocks(b)):
            found, number = np.unique(np.concatenate(list(shingle_sets(block, width))), return_counts=True)
            keep = number >= max(8, len(block) // 400)
            yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(number[keep])], ["shingle", "n"])

    counts = docs.select(text_or_empty().alias("text")).mapInArrow(count, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return np.sort(np.array([r[0] for r in top.select("shingle").collect()], np.int64).view(np.uint64))


def points(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: number of shingles, digest of the set, group counts and the rarest shingles to meet by."""
    def make(batches):
        for b in batches:
            rows = []
            for at, block in blocks(b):
                for i, s in enumerate(shingle_sets(block, width), at):
                    n = len(s)
                    often = np.isin(s, frequent, assume_unique=True) if len(frequent) else np.zeros(n, bool)
                    keys = np.concatenate((s[~often], s[often]))[:n - least_shared(n, percent) + 1] if n else s
                    groups = MORE_GROUPS if n < LARGE else MOST_GROUPS
                    counts = np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype("<u2")
                    rows.append((b["doc_id"][i].as_py(), b["row"][i].as_py(), n, hashlib.blake2b(s.tobytes(), digest_size=16).digest(), counts.tobytes(), keys.view(np.int64)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "row", "n_shingles", "digest", "counts", "keys"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return docs.select(F.col("doc_id").cast("long"), "row", text_or_empty().alias("text")).mapInArrow(
        make, "doc_id long, row long, n_shingles long, digest binary, counts binary, keys array<long>")


def close_pairs(sizes: np.ndarray, counts: np.ndarray, percent: int):
    """Pairs of points (i, j) that may be similar enough, and how much of the union they can share at most.

    ``sizes`` must ascend. The tree packs neighbours in size, then in their
    first coordinates, into boxes; pairs of boxes are split until they fail
    the bound or are leaves. The pairs come in parts, as a group of similar
    points has too many to hold at once.
    """
    levels = [(sizes, sizes, counts)]
    while len(levels[-1][0]) > 1:
        low, high, top = levels[-1]
        cuts = np.arange(0, len(low), FANOUT)
        levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(top, cuts)))
    step = np.arange(FANOUT)

    def split(level: int, a: np.ndarray, b: np.ndarray):
        low, high, top = levels[level]
        for at in range(0, len(a), BOX_PAIRS):
            x = np.repeat(a[at:at + BOX_PAIRS, None] * FANOUT + step, FANOUT, axis=1).ravel()
            y = np.tile(b[at:at + BOX_PAIRS, None] * FANOUT + step, FANOUT).ravel()
            fit = (x < len(low)) & (y < len(low)) & ((x < y) if level == 0 else (x <= y))
            x, y = x[fit], y[fit]
            shared = np.minimum(top[x], top[y]).sum(-1, dtype=np.int64)
            fit = ((100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
                   & ((100 + percent) * shared >= percent * (low[x] + low[y])))
            x, y, shared = x[fit], y[fit], shared[fit]
            if level:
                yield from split(level - 1, x, y)
            elif len(x):
                yield x, y, shared / (sizes[x] + sizes[y] - shared)

    if len(levels) > 1:
        yield from split(len(levels) - 2, np.zeros(1, np.int64), np.zeros(1, np.int64))


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same points with fewer coordinates."""
    return counts.reshape(len(counts), -1, groups).sum(1, dtype=np.int64)


def second_look(sizes: np.ndarray, counts: np.ndarray, large: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs still pass the bound with all coordinates; ``large`` has the points of large sets."""
    least = -(-percent * (sizes[a] + sizes[b]) // (100 + percent))
    fits = np.concatenate([np.minimum(counts[a[i:i + 16384]], counts[b[i:i + 16384]]).sum(1, dtype=np.int64) >= least[i:i + 16384]
                           for i in range(0, len(a), 16384)] or [np.ones(0, bool)])
    if large:
        for k in np.flatnonzero(fits):
            x, y = large.get(int(a[k])), large.get(int(b[k]))
            if x is not None and y is not None:
                fits[k] = np.minimum(x, y).sum(dtype=np.int64) >= least[k]
    return fits


def spanning(n: int, a: np.ndarray, b: np.ndarray, closeness: np.ndarray) -> np.ndarray:
    """Which pairs, the closest first, connect all that the pairs connect."""
    above = list(range(n))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    chosen = []
    for k in np.argsort(-closeness, kind="stable").tolist():
        x, y = top(int(a[k])), top(int(b[k]))
        if x != y:
            above[max(x, y)] = min(x, y)
            chosen.append(k)
            if len(chosen) == n - 1:
                break
    return np.array(chosen, np.int64)


def closest_spanning(n: int, parts) -> tuple[np.ndarray, np.ndarray]:
    """What ``spanning`` chooses from all ``parts`` (a, b, closeness): a pair that some of them can spare isn't needed later."""
    held, size = [], 0

    def reduced():
        a, b, close = (np.concatenate(c) for c in zip(*held))
        pick = spanning(n, a, b, close)
        return a[pick], b[pick], close[pick]

    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD_PAIRS + n:
            held = [reduced()]
            size = len(held[0][0])
    return reduced()[:2] if held else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def candidates(sets: DataFrame, percent: int, across: bool) -> DataFrame:
    """Distinct pairs of nodes that share a rare shingle and pass the bound.

    ``sets``: node, n_shingles, counts, keys and component. With ``across``
    all pairs of different components, else spanning pairs of each tree.
    Shingles with the same members are used once.
    """
    shared = sets.select(F.explode("keys").alias("key"), "node").repartition("key")
    groups = shared.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("node").cast("double")).alias("s"),
                                       F.bit_xor(F.xxhash64("node")).alias("x")).where("members > 1")
    groups = groups.groupBy("members", "s", "x").agg(F.min("key").alias("key"))
    n_blocks = F.ceil(F.col("members") / BLOCK_POINTS).cast("int")
    own = F.pmod(F.xxhash64("node"), n_blocks).cast("int")
    met = shared.join(groups.select("key", "members"), "key").select(
        "key", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
    met = met.select("node", "key", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    met = (met.join(sets.select("node", "n_shingles", "counts", "component"), "node")
           .repartition("key", "block_a", "block_b").sortWithinPartitions("key", "block_a", "block_b", "n_shingles", "node"))

    def pairs_of(t: pa.Table):
        sizes = t["n_shingles"].to_numpy()
        each = [np.frombuffer(c, "<u2") for c in t["counts"].to_pylist()]
        fine = np.array([p if len(p) == MORE_GROUPS else folded(p[None], MORE_GROUPS)[0] for p in each])
        fine = fine.astype(np.min_scalar_type(fine.max(initial=0)))
        counts = folded(fine, GROUPS)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        node, component = t["node"].to_numpy(), t["component"].to_numpy()
        keys = np.column_stack([t[c].to_numpy() for c in ("key", "block_a", "block_b")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        found = set()
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if across and (component[lo:hi] == component[lo]).all():
                continue
            large = {i: p for i, p in enumerate(each[lo:hi]) if len(p) > MORE_GROUPS}

            def fitting():
                for a, b, close in close_pairs(sizes[lo:hi], counts[lo:hi], percent):
                    if across:
                        apart = component[lo + a] != component[lo + b]
                        a, b, close = a[apart], b[apart], close[apart]
                    fits = second_look(sizes[lo:hi], fine[lo:hi], large, a, b, percent)
                    yield a[fits], b[fits], close[fits]

            for a, b in (part[:2] for part in fitting()) if across else [closest_spanning(hi - lo, fitting())]:
                x, y = node[lo + a], node[lo + b]
                found.update(zip(np.minimum(x, y).tolist(), np.maximum(x, y).tolist()))
                if len(found) > HELD_PAIRS:
                    yield found
                    found = set()
        yield found

    def search(batches):
        rest = None
        for b in batches:
            t = pa.Table.from_batches([b])
            t = t if rest is None else pa.concat_tables([rest, t])
            # the last group may go on in the next batch
            last = [t[c][-1].as_py() for c in ("key", "block_a", "block_b")] if len(t) else None
            if last is None:
                continue
            same = np.logical_and.reduce([t[c].to_numpy() == v for c, v in zip(("key", "block_a", "block_b"), last)])
            whole = int(np.argmax(same))
            rest = t.slice(whole)
            if whole:
                yield from as_batches(pairs_of(t.slice(0, whole)))
        if rest is not None:
            yield from as_batches(pairs_of(rest))

    def as_batches(parts):
        for a, b in (zip(*found) for found in parts if found):
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return met.mapInArrow(search, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough.

    ``docs``: doc_id, row and text; ``nodes``: node and the doc_id and row
    that stand for it. The text of ``a`` is sent once for up to 256
    partners, so a node may have any number of them.
    """
    degree = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / 256).alias("parts"))
    dealt = reliable(pairs.join(degree, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part")))
    sent = dealt.select(F.col("b").alias("node"), "a", "part", "b").union(
        dealt.select(F.col("a").alias("node"), "a", "part", F.lit(None).cast("long")).distinct())
    sent = reliable(sent.join(nodes.select("node", "doc_id", "row"), "node").drop("node"))
    rows = join_small(docs, sent, ["doc_id", "row"]).select("a", "part", "b", text_or_empty().alias("text"))
    rows = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def compare(batches):
        centre_set = None
        for batch in batches:
            a, b, out = batch["a"].to_pylist(), batch["b"].to_pylist(), []
            for at, block in blocks(batch):
                for i, s in enumerate(shingle_sets(block, width), at):
                    if b[i] is None:
                        centre_set = s
                        continue
                    shared = len(np.intersect1d(centre_set, s, assume_unique=True))
                    if 100 * shared >= percent * (len(centre_set) + len(s) - shared):
                        out.append((a[i], b[i]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def with_row_hash(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text, which tells apart rows that repeat an id."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def row_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, row, n_shingles and group of every row of ``docs`` (doc_id, text, row); the group is null without words."""
    ship_package(docs.sparkSession)
    own = reliable(points(docs, width, percent, frequent_shingles(docs, width)))
    # equal sets are one node from here on
    nodes = reliable(own.where("n_shingles > 0").groupBy("digest").agg(
        F.first(F.struct("doc_id", "row", "n_shingles", "counts", "keys")).alias("s"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "s.*"))
    sets = nodes.select("node", "n_shingles", "counts", "keys", F.lit(0).cast("long").alias("component"))
    first = reliable(candidates(sets, percent, across=False))

    links = reliable(verified(first, docs, nodes, width, percent))

    met = first.select(F.col("a").alias("node")).union(first.select("b")).distinct()
    groups = connected_components(links)
    sets = (sets.drop("component").join(met, "node").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    second = reliable(candidates(sets, percent, across=True).join(first, ["a", "b"], "left_anti"))
    groups = connected_components(links.union(verified(second, docs, nodes, width, percent)))
    named = nodes.select("node", "digest").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    return own.select("doc_id", "row", "n_shingles", "digest").join(named, "digest", "left").drop("digest")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked, directly or through others, by similar shingle sets.

    ``component_id`` is the smallest doc_id of the group. Documents without
    words are linked with nothing. Rows that repeat a doc_id count by their
    texts; a null doc_id names a group only if it has no other. An empty
    table stays empty.
    """
    rows = reliable(row_groups(with_row_hash(docs.select("doc_id", "text")), width, percent))
    least = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of similar documents, that of the smallest doc_id.

    Documents without words all stay. A column ``row`` or ``surplus`` of ``docs`` is dropped.
    """
    docs = with_row_hash(docs.drop("row", "surplus"))
    rows = row_groups(docs.select("doc_id", "text", "row"), width, percent).where("n_shingles > 0")
    rows = reliable(rows.groupBy("group", "doc_id", "row").agg(F.count(F.lit(1)).alias("times")))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "times")).alias("f"))
    kept = F.col("f.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("f.row") == F.col("row"))
    # only what goes, or is there several times, is looked up
    surplus = reliable(rows.join(first, "group").select("doc_id", "row", F.when(kept, F.lit("repeats")).otherwise(F.lit("all")).alias("surplus"),
                                                        "times").where("surplus = 'all' or times > 1").drop("times"))
    left = join_small(docs, surplus, ["doc_id", "row"], "left")
    out = left.where("surplus is null")
    if surplus.where("surplus = 'repeats'").limit(1).count():
        out = out.union(left.where("surplus = 'repeats'").dropDuplicates(["doc_id", "row"]))
    return out.drop("row", "surplus")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(documents(spark, folder), width=4, percent=85)
