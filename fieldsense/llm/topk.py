"""Exact top-k search by inner product with a table of distances to pivots.

For every vector the distances to a set of pivots are computed once, and
vectors near the same pivot are put together in groups. The triangle
inequality turns the distances of a group into a least distance between it and
a query, the maximum over all pivots, and with the lengths into the highest
score that a vector of the group can have. Groups whose bound is below the
k-th best score are left out, the others are scored as one matrix product for
all queries that need them, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.llm.common import reliable
from fieldsense.session import ship_package
from fieldsense.sources.tables import read_table

PIVOTS = 24
#: Pivots are chosen from so many vectors; the choice changes the work, not the result.
PIVOT_SAMPLE = 2000
#: Most candidates that a task holds at once; the queries stream past them.
BLOCK_ROWS = 131_072
#: Candidates that share one bound.
GROUP_ROWS = 512
#: Queries that are scored at once.
QUERY_ROWS = 2048


def choose_pivots(vectors: np.ndarray, number: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other: each next one has the greatest distance to those before."""
    if not len(vectors):
        return vectors
    chosen, far = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(number, len(vectors)):
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as rows of ``width`` integers; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class PivotTable:
    """Candidates in groups, with the range of each group's distances to every pivot."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, exact: type):
        self.exact, self.pivots = exact, pivots
        table = self.distances(vectors)
        nearest = table.argmin(1)
        order = np.lexsort((table[np.arange(len(table)), nearest], nearest))
        self.rows, self.ids, self.vectors, table = rows[order], ids[order], vectors[order].astype(exact), table[order]
        self.starts = np.arange(0, len(ids), GROUP_ROWS)
        self.low, self.high = np.minimum.reduceat(table, self.starts), np.maximum.reduceat(table, self.starts)
        self.squares = np.maximum.reduceat((vectors[order].astype(np.float64) ** 2).sum(1), self.starts)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of vectors to the pivots."""
        squares = [(v.astype(np.float64) ** 2).sum(1) for v in (vectors, self.pivots)]
        products = (vectors.astype(self.exact) @ self.pivots.astype(self.exact).T).astype(np.float64)
        return np.sqrt(np.maximum(squares[0][:, None] + squares[1] - 2 * products, 0))

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, candidate and score of the k highest scores of each query; ties go to smaller ids."""
        lengths, to_pivots = (queries.astype(np.float64) ** 2).sum(1)[:, None], self.distances(queries)
        least = np.zeros((len(queries), len(self.starts)))
        for p, d in enumerate(to_pivots.T):
            np.maximum(least, np.maximum(self.low[:, p] - d[:, None], d[:, None] - self.high[:, p]), out=least)
        bound = (self.squares + lengths - least * least) / 2
        bound += 1e-9 * (self.squares + lengths) + 1e-6  # rounding
        queries, top, found = queries.astype(self.exact), np.full((len(queries), k), -np.inf), []
        first = bound.argmax(1)

        def score(group: int, asked: np.ndarray) -> None:
            if not len(asked):
                return
            at = self.starts[group]
            scores = (queries[asked] @ self.vectors[at:at + GROUP_ROWS].T)
            better = np.flatnonzero(scores.max(1) >= top[asked, 0])
            asked, scores = asked[better], scores[better]
            # the first column of ``top`` is the k-th best score so far
            top[asked] = np.partition(np.hstack((top[asked], scores)), -k, axis=1)[:, -k:]
            i, j = np.nonzero(scores >= top[asked, 0][:, None])
            found.append((asked[i], at + j, scores[i, j].astype(np.int64)))

        for group in np.unique(first):
            score(group, np.flatnonzero(first == group))
        for group in range(len(self.starts)):
            score(group, np.flatnonzero((bound[:, group] >= top[:, 0]) & (first != group)))
        query, candidate, scores = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((self.rows[candidate], self.ids[candidate], -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        return query[order], candidate[order], scores[order]


def quantised(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """row, vec_id and floor(scale * x) of every component; rows with null or non-finite ones are left out."""
    number = F.transform(F.col(column), lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(column).isNotNull() & F.col("vec_id").isNotNull()).where(fine)
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"),
                    F.transform(number, lambda x: F.floor(x * scale).cast("long")).alias("v")))


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows: query_id, rank, vec_id, score.

    ``vectors``: row, vec_id, v (integers), as ``quantised`` gives them;
    ``is_query`` is a condition on them. Rows that repeat a vec_id are
    candidates and queries of their own. Fewer than ``k`` other rows give
    fewer results; an empty table gives none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = reliable(vectors)
    largest = F.max(F.array_max(F.transform("v", F.abs)))
    total, width, largest = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(largest, F.lit(0))).first()
    # floats are faster, and exact as long as no sum exceeds their digits
    exact = next((kind for kind, digits in ((np.float32, 24), (np.float64, 53)) if largest ** 2 * width < 2 ** digits), np.int64)
    some = vectors.orderBy(F.xxhash64("vec_id", "row")).limit(PIVOT_SAMPLE).select("v").collect()
    pivots = choose_pivots(matrix(pa.array([r[0] for r in some], pa.list_(pa.int64())), width))

    # every block of candidates gets a copy of the queries, the smaller side
    n_blocks = max(-(-total // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // 2048)), 1)
    # of equal vectors, only those with the lowest ids can be among the best; one more, as a query leaves itself out
    copies = F.row_number().over(Window.partitionBy("v").orderBy("vec_id", "row"))
    held = vectors.withColumn("copy", copies).where(F.col("copy") <= k + 1).select(
        F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "row", "vec_id", "v")
    asking = vectors.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.lit(True).alias("asks"), "row", "vec_id", "v")
    dealt = held.union(asking).repartition(n_blocks, "block").sortWithinPartitions("block", "asks")

    def search(batches):
        block, parts, table = None, [], None
        for b in batches:
            blocks_of, asks = b["block"].to_numpy(), b["asks"].to_numpy(zero_copy_only=False)
            rows, ids, v = b["row"].to_numpy(), b["vec_id"].to_numpy(), matrix(b["v"], width)
            out = []
            for current in np.unique(blocks_of):
                here = blocks_of == current
                if current != block:
                    block, parts, table = current, [], None
                new = here & ~asks
                if new.any():
                    parts.append((rows[new], ids[new], v[new]))
                asked = np.flatnonzero(here & asks)
                if len(asked) and table is None and parts:
                    table, parts = PivotTable(*map(np.concatenate, zip(*parts)), pivots, exact), []
                for some in np.array_split(asked, -(-len(asked) // QUERY_ROWS)) if table and len(asked) else []:
                    query, candidate, score = table.best(v[some], k + 1)
                    other = rows[some[query]] != table.rows[candidate]
                    query, candidate, score = some[query[other]], candidate[other], score[other]
                    out.append((rows[query], ids[query], table.ids[candidate], score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["row", "query_id", "vec_id", "score"])

    best = dealt.mapInArrow(search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others."""
    return top_k(quantised(read_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)
