"""Exact k-nearest-neighbour search and classification with a search tree.

The labelled training rows are cut into packs of near rows by a k-d tree,
which is fitted on a bounded sample. They stay on the executors; only the
boxes around the packs, at most ``MAX_PACKS``, and the sample travel. The k-th
nearest row of the sample bounds how far a query has to look. Packs whose box
lies farther away are ruled out, and a query goes to the few that are left.

The queries of a pack are dealt to as many tasks as they need, each with a copy
of the pack. Within a task the pack is cut again, into leaves of some dozens of
rows, so a query is compared with its surroundings only. Neither a frequent
query nor a crowded pack ends up in one task, and no table of queries x
training rows exists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsense.functions.vectors import all_present
from fieldsense.schemas import READING_COLUMNS
from fieldsense.session import cut_lineage, ship_package

#: Training rows that the tree is fitted on, and that bound the distance of neighbours.
SAMPLE_ROWS = 4096
#: Rows of a pack, and the most packs; beyond that packs grow.
PACK_ROWS, MAX_PACKS = 64, 1 << 15
#: Rows of a pack that a task searches: large, so that most queries need just one.
SEARCHED_ROWS = 262_144
#: Rows of a leaf within a task, and queries that are looked up at once.
LEAF_ROWS, LOOKUP_ROWS = 256, 32_768
#: Most that a squared distance from a matrix product is off, as a part of the squares it is made of (with room to spare).
ROUNDING = 1e-13
#: Distances to boxes that are computed at once: few enough to stay in a core's cache.
CACHED_NUMBERS = 32_768
#: Fewest and most queries that a task gets with its copy of a pack.
MIN_QUERIES, MAX_QUERIES = 4096, 131_072

NEIGHBOUR = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])


def training_set(train: DataFrame, features: Sequence[str] = READING_COLUMNS, id_col: str = "sample_id",
                 label_col: str = "label") -> DataFrame:
    """Training rows with every feature and the label present (repeats kept)."""
    return train.where(all_present([*features, label_col])).select(
        F.col(id_col).alias("sample_id"), *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label_col).alias("label"))


def without_surplus_copies(train: DataFrame, k: int, features: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Training rows that can be among the k nearest of any query: of equal vectors, the k with the lowest ids."""
    place = F.row_number().over(Window.partitionBy(*features).orderBy("sample_id", "label"))
    return train.withColumn("__place", place).where(F.col("__place") <= k).drop("__place")


def _box_distances(q: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least distance of every query to the rows in every box; rounded alike, so never above the distance of a row."""
    out = np.zeros((len(q), len(low)))
    step = max(1, CACHED_NUMBERS // max(1, len(low)))
    for at in range(0, len(q), step):
        part, total = q[at:at + step], out[at:at + step]
        for j in range(q.shape[1]):
            x = part[:, j][:, None]
            diff = np.clip(x, low[:, j], high[:, j])
            np.subtract(x, diff, out=diff)
            diff *= diff
            total += diff
        np.sqrt(total, out=total)
    return out


def _grouped(leaf: np.ndarray, query: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf, of ``n``, that occurs, with its queries."""
    order = np.argsort(leaf, kind="stable")
    ends = np.cumsum(np.bincount(leaf, minlength=n))
    for i, (lo, hi) in enumerate(zip([0, *ends], ends)):
        if lo < hi:
            yield i, query[order[lo:hi]]


class Leaves:
    """Rows of one task, halved at their widest feature down to leaves with a box around each.

    A query first meets the leaf that it falls into, which bounds how far it
    has to look, then the leaves within that reach. Squared distances come
    from matrix products, whose error is bounded by ``ROUNDING``. They only
    rule rows out; the distances of what is left are summed feature by feature.
    """

    def __init__(self, x: np.ndarray, leaf_rows: int = LEAF_ROWS):
        groups, self.splits = [np.arange(len(x))], []
        while len(groups[0]) > leaf_rows and len(groups[-1]) > 1:
            halves, nodes = [], []
            for rows in groups:
                widest, half = np.argmax(np.ptp(x[rows], axis=0)), (len(rows) + 1) // 2
                order = np.argpartition(x[rows, widest], half - 1)
                nodes.append((widest, x[rows[order[half - 1]], widest]))
                halves += [rows[order[:half]], rows[order[half:]]]
            feature, threshold = zip(*nodes)
            self.splits.append((np.array(feature), np.array(threshold)))
            groups = halves
        self.n, self.x, self.leaves = len(x), x, []
        if len(x):
            self.low, self.high = (np.array([f(x[rows], axis=0) for rows in groups]) for f in (np.min, np.max))
        for rows in groups if len(x) else []:
            middle = x[rows].mean(axis=0)
            off = x[rows] - middle
            squares = (off * off).sum(axis=1)
            self.leaves.append((rows, middle, np.vstack((-2 * off.T, squares, np.ones(len(rows)))), squares.max()))

    def nearest(self, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Distances and places of the k nearest rows of every query (all, if fewer); ties go to the lower place."""
        width = min(k, self.n)
        if not width or not len(q):
            return np.zeros((len(q), width)), np.zeros((len(q), width), np.int64)
        found = [self._lookup(q[at:at + LOOKUP_ROWS], k, width) for at in range(0, len(q), LOOKUP_ROWS)]
        return tuple(np.concatenate(c) for c in zip(*found))

    def _squares(self, q: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of queries to the rows of a leaf, and by how much they may be off for each query."""
        _, middle, rows, most = self.leaves[leaf]
        off = q - middle
        squares = np.einsum("ij,ij->i", off, off)
        return np.column_stack((off, np.ones(len(q)), squares)) @ rows, ROUNDING * (squares + most)

    def _lookup(self, q: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        home, bound, found, asked = np.zeros(len(q), np.int64), np.full(len(q), np.inf), [], []
        for feature, threshold in self.splits:
            home = 2 * home + (q[np.arange(len(q)), feature[home]] > threshold[home])

        def candidates(here: np.ndarray, leaf: int, squares: np.ndarray, error: np.ndarray) -> None:
            at = np.flatnonzero(~(squares > (bound[here] + error)[:, None]))
            i, j = np.divmod(at, squares.shape[1])
            found.append((here[i], self.leaves[leaf][0][j]))

        for leaf, here in _grouped(home, np.arange(len(q)), len(self.leaves)):
            part = q[here]
            squares, error = self._squares(part, leaf)
            if squares.shape[1] >= k:
                bound[here] = np.partition(squares, k - 1, axis=1)[:, k - 1] + error
            candidates(here, leaf, squares, error)
            # leaves within reach of any of these queries, then of each
            gap = np.maximum(np.maximum(self.low - part.max(axis=0), part.min(axis=0) - self.high), 0)
            near = np.flatnonzero(~((gap * gap).sum(axis=1) > bound[here].max()))
            near = near[near != leaf]
            i, j = np.nonzero(~(_box_distances(part, self.low[near], self.high[near]) > np.sqrt(bound[here])[:, None]))
            asked.append((near[j], here[i]))
        for leaf, here in _grouped(*(np.concatenate(c) for c in zip(*asked)), len(self.leaves)):
            candidates(here, leaf, *self._squares(q[here], leaf))

        query, place = (np.concatenate(c) for c in zip(*found))
        distance = np.zeros(len(query))
        for j in range(q.shape[1]):
            diff = q[query, j] - self.x[place, j]
            distance += diff * diff
        distance = np.sqrt(distance)
        # numbers of 16 bits are sorted much faster
        order = np.lexsort((place.astype(np.min_scalar_type(self.n)), distance, query.astype(np.min_scalar_type(len(q)))))
        count = np.bincount(query, minlength=len(q))
        begins = np.cumsum(count) - count
        best = order[begins[:, None] + np.arange(width)]
        return distance[best], place[best]


@dataclass
class SearchTree:
    """Packs of training rows (pack, ids, labels, x), the boxes around them, and a sample of the rows."""

    packs: DataFrame
    features: list[str]
    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sample: Leaves

    def packs_within_reach(self, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``q``, pack) of every pack that may hold one of the k nearest rows."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        step = max(1, min(LOOKUP_ROWS, 2_000_000 // max(1, len(self.names))))
        for lo in range(0, len(q), step):
            part = q[lo:lo + step]
            reach = self.sample.nearest(part, k)[0][:, k - 1] if self.sample.n >= k else np.full(len(part), np.inf)
            at, pack = np.nonzero(~(_box_distances(part, self.low, self.high) > reach[:, None]))
            found.append((lo + at, self.names[pack]))
        return tuple(np.concatenate(c) for c in zip(*found))


def _splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature and threshold of every node of a tree that halves the sample at its widest feature, level by level."""
    feature, threshold = np.zeros(2 ** depth, np.int64), np.full(2 ** depth, np.inf)
    groups = [sample]
    for level in range(depth):
        halves = []
        for i, rows in enumerate(groups, 2 ** level):
            if len(rows) > 1:
                feature[i] = np.argmax(rows.max(0) - rows.min(0))
                threshold[i] = np.median(rows[:, feature[i]])
            left = rows[:, feature[i]] <= threshold[i]
            halves += [rows[left], rows[~left]]
        groups = halves
    return feature, threshold


def search_tree(train: DataFrame, features: Sequence[str] = READING_COLUMNS, pack_rows: int = PACK_ROWS) -> SearchTree:
    """Cut ``train`` (see :func:`training_set`) into packs; the tree may serve many searches, as every batch of a stream."""
    ship_package(train.sparkSession)
    features = list(features)
    n = train.count()
    rows = max(pack_rows, -(-n // MAX_PACKS))
    drawn = train.select(*features).orderBy(F.xxhash64("sample_id"), "sample_id").limit(SAMPLE_ROWS).toPandas().to_numpy(dtype="float64")
    depth = max(0, int(np.ceil(np.log2(max(1, n / rows)))))
    feature, threshold = _splits(drawn, depth)

    def place(batches):
        for pdf in batches:
            x, node = pdf[features].to_numpy(dtype="float64"), np.ones(len(pdf), np.int64)
            for _ in range(depth):
                node = 2 * node + ~(x[np.arange(len(x)), feature[node]] <= threshold[node])
            yield pdf.assign(leaf=node)

    placed = cut_lineage(train.mapInPandas(place, T.StructType([*train.schema.fields, T.StructField("leaf", T.LongType())])))
    # leaves with many equal rows become several packs
    parts = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (4 * rows)).alias("parts"))
    placed = placed.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("sample_id"), "parts"))
    packs = placed.groupBy("leaf", "part").agg(
        F.collect_list(F.struct("sample_id", "label", F.array(*features).alias("x"))).alias("rows"),
        F.array(*[F.min(c) for c in features]).alias("low"), F.array(*[F.max(c) for c in features]).alias("high"))
    packs = cut_lineage(packs).withColumn("pack", F.monotonically_increasing_id())
    boxes = packs.select("pack", "low", "high").toPandas()  # at most a few times MAX_PACKS
    edges = [np.array(boxes[c].tolist(), dtype="float64").reshape(-1, len(features)) for c in ("low", "high")]
    packs = packs.select("pack", F.col("rows.sample_id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.x").alias("x"))
    return SearchTree(packs, features, boxes["pack"].to_numpy(dtype="int64"), *edges, Leaves(drawn))


def knn_search(queries: DataFrame, train: DataFrame | SearchTree, k: int = 5, features: Sequence[str] = READING_COLUMNS,
               pack_rows: int = SEARCHED_ROWS) -> DataFrame:
    """Add ``neighbours``: the k nearest training rows of each query, nearest first.

    ``train`` must have ``sample_id``, the feature columns and ``label``
    (see :func:`training_set`), or be a tree from :func:`search_tree`;
    queries must have the feature columns, all non-null. Distance is
    Euclidean; ties go to the lower ``sample_id``. The result keeps every
    query column, and repeated queries each get their row.
    """
    tree = train if isinstance(train, SearchTree) else search_tree(without_surplus_copies(train, k, features), features, pack_rows)
    spark = queries.sparkSession
    ship_package(spark)
    stored = cut_lineage(queries).withColumn("__query", F.monotonically_increasing_id())
    within, width = SearchTree(None, tree.features, tree.names, tree.low, tree.high, tree.sample).packs_within_reach, len(tree.features)
    at = F.array(*[F.col(c).cast("double") for c in tree.features])

    def spread(batches):
        for b in batches:
            place, pack = within(b["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width), k)
            yield pa.RecordBatch.from_arrays([pa.array(pack), b["id"].take(pa.array(place)), b["x"].take(pa.array(place))], ["pack", "id", "x"])

    asked = stored.select(F.col("__query").alias("id"), at.alias("x"))
    if len(tree.names) == 1:
        asked = asked.select(F.lit(int(tree.names[0])).alias("pack"), "id", "x")
    else:
        asked = cut_lineage(asked.mapInArrow(spread, "pack long, id long, x array<double>"))
    wanted = {r["pack"]: r["count"] for r in asked.groupBy("pack").count().collect()}  # at most a few times MAX_PACKS
    share = min(MAX_QUERIES, max(MIN_QUERIES, sum(wanted.values()) // (2 * spark.sparkContext.defaultParallelism)))
    parts = F.broadcast(spark.createDataFrame([(pack, -(-n // share)) for pack, n in wanted.items()], "pack long, parts long"))
    n_parts = max(1, sum(-(-n // share) for n in wanted.values()))

    rows = F.explode(F.arrays_zip("ids", "labels", F.transform(F.sequence(F.lit(0), F.size("ids") - 1), lambda i: F.slice("x", i * width + 1, width)).alias("x")))
    held = tree.packs.join(parts, "pack").select("pack", "parts", rows.alias("r")).select(
        "pack", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("asks"),
        F.col("r.ids").alias("id"), F.col("r.labels").alias("label"), F.col("r.x").alias("x"))
    asking = asked.join(parts, "pack").select("pack", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("asks"), "id", F.lit(None).cast("string").alias("label"), "x")
    dealt = held.unionByName(asking).repartition(n_parts, "pack", "part").sortWithinPartitions("pack", "part", "asks", "id", "label")

    def compare(batches):
        current, rows, waiting, leaves, ids, labels = None, [], [], None, None, None

        def answers() -> pa.RecordBatch:
            some = pa.Table.from_batches(waiting).combine_chunks()
            distance, place = leaves.nearest(some["x"].combine_chunks().flatten().to_numpy().reshape(-1, width), k)
            ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * distance.shape[1])
            lists = [pa.ListArray.from_arrays(ends, v) for v in (pa.array(distance.ravel()), pa.array(ids[place.ravel()]), labels.take(pa.array(place.ravel())))]
            return pa.RecordBatch.from_arrays([some["id"].combine_chunks(), *lists], ["__query", "distance", "sample_id", "label"])

        for b in batches:
            groups = np.column_stack([b[c].to_numpy(zero_copy_only=False) for c in ("pack", "part", "asks")])
            cuts = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(groups)]):
                if lo == hi:
                    continue
                some, (*group, asks) = b.slice(lo, hi - lo), groups[lo]
                # the more queries are looked up at once, the more of them share a leaf
                if waiting and (group != current or sum(map(len, waiting)) + len(some) > LOOKUP_ROWS):
                    yield answers()
                    waiting = []
                if group != current:
                    current, rows, leaves = group, [], None
                if not asks:
                    rows.append(some)
                    continue
                if leaves is None:
                    table = pa.Table.from_batches(rows).combine_chunks()
                    ids, labels = table["id"].to_numpy(), table["label"].combine_chunks()
                    leaves, rows = Leaves(table["x"].combine_chunks().flatten().to_numpy().reshape(-1, width)), []
                waiting.append(some)
        if waiting:
            yield answers()

    found = dealt.mapInArrow(compare, "__query long, distance array<double>, sample_id array<long>, label array<string>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("distance", "sample_id", "label")))), 1, k)
    nearest = F.transform(best, lambda n: F.struct(n["sample_id"].alias("sample_id"), n["label"].alias("label"), n["distance"].alias("distance")))
    merged = found.groupBy("__query").agg(nearest.alias("neighbours"))
    none = F.array().cast(T.ArrayType(NEIGHBOUR))
    return stored.join(merged, "__query", "left").withColumn("neighbours", F.coalesce(F.col("neighbours").cast(T.ArrayType(NEIGHBOUR)), none)).drop("__query")


def majority_label(labels: Column) -> Column:
    """Most frequent value of an array; ties go to the lowest in string order."""
    counted = F.transform(F.array_distinct(labels), lambda l: F.struct(
        (-F.size(F.filter(labels, lambda x: x == l))).alias("neg_votes"), l.alias("label")))
    return F.array_sort(counted)[0]["label"]


def explode_neighbours(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per (query, rank) with the neighbour's id, label and distance."""
    return df.select(*keep, F.posexplode("neighbours").alias("__pos", "__n")).select(
        *keep, (F.col("__pos") + 1).cast("int").alias("rank"),
        F.col("__n.sample_id").alias("sample_id"), F.col("__n.label").alias("label"),
        F.col("__n.distance").alias("distance"))


def knn_classify(df: DataFrame, train: DataFrame, k: int = 5, features: Sequence[str] = READING_COLUMNS,
                 out_col: str = "predicted_class", pack_rows: int = SEARCHED_ROWS) -> DataFrame:
    """Unweighted k-NN vote for every row; rows with a missing feature get null.

    Rows with missing features are not searched at all (they skip the
    search), then rejoin the result by union.
    """
    complete = all_present(features)
    scored = knn_search(df.where(complete), train, k, features, pack_rows)
    scored = scored.withColumn(out_col, majority_label(F.col("neighbours.label"))).drop("neighbours")
    unscored = df.where(~complete).withColumn(out_col, F.lit(None).cast("string"))
    return scored.unionByName(unscored)


def nearest_centroid(df: DataFrame, centroids: list[tuple[str, list[float]]], features: Sequence[str] = READING_COLUMNS,
                     label_col: str = "centroid_label", distance_col: str = "distance") -> DataFrame:
    """Closest of a few centroids per row (ties to the lower index).

    The centroids (one per class, a handful of numbers) are folded into the
    expression as constants, so assignment is a projection inside whole-stage
    code generation.
    """
    dists = []
    for i, (label, c) in enumerate(centroids):
        d2 = None
        for f, v in zip(features, c):
            diff = F.col(f) - F.lit(float(v))
            d2 = diff * diff if d2 is None else d2 + diff * diff
        dists.append(F.struct(F.sqrt(d2).alias("d"), F.lit(i).alias("i"), F.lit(label).alias("l")))
    best = F.array_min(F.array(*dists))
    return df.withColumn("__best", best).withColumn(label_col, F.col("__best.l")) \
        .withColumn(distance_col, F.col("__best.d")).drop("__best")
