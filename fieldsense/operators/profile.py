"""Column profiles and label statistics of training and reading tables.

All statistics are aggregations. Exact quartiles don't order the column: a
sketch tells a narrow range of values around each of them, and only the
values in these ranges are counted one by one. Histograms and 2-D densities compute bounds first (one
small aggregate) and then count bins with a partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.ordered import running_sums
from fieldsense.functions.vectors import entropy_bits
from fieldsense.session import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def unpivot_values(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long form ``(column, value)`` of the non-null values of ``cols``."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                         for c in cols])).alias("__kv")).select("__kv.*")
    return long.where(F.col(value).isNotNull())


def exact_quantiles(long: DataFrame, probs: Sequence[float], name: str = "column", value: str = "value",
                    accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles per column by linear interpolation at position ``p * (count - 1)``.

    One scan sketches the distribution, the next counts: values near a wanted
    position each for itself, all values between two such ranges as one block.
    Should a position still fall inside a block, wider ranges are taken, in the
    end the whole column. Only the values at the wanted positions reach the driver.
    """
    probs = [float(p) for p in probs]
    schema = ", ".join([f"`{name}` string", *[f"`{p}` double" for p in probs]])
    v, rank = F.col(value), F.col("__rank")
    for width in (4 / accuracy, 64 / accuracy, 1.0):
        ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-width, width)]
        # one row per column
        sketch = cut_lineage(long.groupBy(name).agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx(value, ends, accuracy).alias("__ends")))
        low, high = ([F.col("__ends")[2 * i + side] for i in range(len(probs))] for side in (0, 1))
        near = reduce(lambda a, b: a | b, [v.between(x, y) for x, y in zip(low, high)])
        passed = reduce(lambda a, b: a + b, [(v > y).cast("int") for y in high])
        blocks = cut_lineage(long.join(F.broadcast(sketch), name).groupBy(name, passed.alias("__passed"), F.when(near, v).alias("__near")).agg(
            F.count(F.lit(1)).alias("__count"), F.min(v).alias("__min"), F.max(v).alias("__max")))
        placed = running_sums(blocks, [name], [F.col("__min").asc()], F.col("__min"), {"__upto": F.col("__count")})
        sizes = {r[0]: r[1] for r in sketch.select(name, "__n").collect()}
        spots = {(c, p): p * (n - 1) for c, n in sizes.items() for p in probs}
        ranks = sorted({(c, f(at) + 1) for (c, _), at in spots.items() for f in (math.floor, math.ceil)})
        wanted = long.sparkSession.createDataFrame(ranks, f"`{name}` string, __rank long")
        first = F.col("__upto") - F.col("__count") + 1
        at_rank = F.when((rank == first) | (F.col("__min") == F.col("__max")), F.col("__min")).when(rank == F.col("__upto"), F.col("__max"))
        found = {(r[0], r[1]): r[2] for r in placed.join(F.broadcast(wanted), name).where(rank.between(first, F.col("__upto"))).select(
            name, "__rank", at_rank).collect()}
        if all(found.get(r) is not None for r in ranks):
            break

    def between(c: str, p: float) -> float:
        at = spots[c, p]
        below, above = found[c, math.floor(at) + 1], found[c, math.ceil(at) + 1]
        return below + (above - below) * (at - math.floor(at))

    return long.sparkSession.createDataFrame([(c, *[between(c, p) for p in probs]) for c in sizes], schema)


def describe_columns(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column.

    ``approx=True`` takes the quartiles from ``percentile_approx`` (rank error
    about ``1 / accuracy``), a single partial aggregation at any scale.
    """
    long = unpivot_values(df, cols)
    base = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([F.percentile_approx("value", list(QUARTILES), accuracy).alias("__q")] if approx else []))
    if approx:
        base = base.select("*", *[F.col("__q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])
    else:
        q = exact_quantiles(long, QUARTILES)
        q = q.select("column", *[F.col(f"`{p}`").alias(n) for p, n in zip(map(float, QUARTILES), ("q25", "q50", "q75"))])
        base = base.join(q, on="column", how="left")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(base, on="column", how="left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50",
        "q75", "max")
    return out


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bin counts of each column between its min and max, zero bins included.

    The maximum falls in the last bin; a constant column puts every value in
    bin 0. The bin grid comes from exploding a sequence per column, so no
    cross join is needed.
    """
    long = unpivot_values(df, cols)
    bounds = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")) \
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = long.join(F.broadcast(bounds), on="column").withColumn(
        "bin", F.when(F.col("width") > 0, F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")),
                                                  F.lit(bins - 1))).otherwise(F.lit(0)).cast("int"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column", "lo", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, on=["column", "bin"], how="left").select(
        "column", "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def pairwise_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D bin counts of every column pair (x before y), non-empty cells only.

    Bounds are taken per pair over the rows where both values are present.
    """
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i + 1:]]
    long = df.select(F.explode(F.array(*[F.struct(
        F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) for x, y in pairs])).alias("__p")) \
        .select("__p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    bounds = long.groupBy("x_column", "y_column").agg(
        F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi"))

    def bin_of(v, lo, hi):
        width = (F.col(hi) - F.col(lo)) / F.lit(bins)
        return F.when(F.col(hi) > F.col(lo), F.least(F.floor((F.col(v) - F.col(lo)) / width), F.lit(bins - 1))) \
            .otherwise(F.lit(0)).cast("int")

    binned = long.join(F.broadcast(bounds), on=["x_column", "y_column"]).select(
        "x_column", "y_column", bin_of("x", "xlo", "xhi").alias("bin_x"), bin_of("y", "ylo", "yhi").alias("bin_y"))
    return binned.groupBy("x_column", "y_column", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


def label_summary(df: DataFrame, label: str = "label") -> DataFrame:
    """Row count, labelled rows, distinct labels and the majority label (ties to the lowest)."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    present = F.col(label).isNotNull()
    top = F.min_by(F.struct(F.col(label).alias("l"), F.col("__c").alias("c")),
                   F.struct((~present).alias("missing"), (-F.col("__c")).alias("neg"), F.col(label).alias("l")))
    return per.agg(
        F.sum("__c").alias("rows"), F.sum(F.when(present, F.col("__c"))).alias("labelled"),
        F.count(label).alias("distinct_labels"), top.alias("__top")).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("labelled", F.lit(0)).cast("long").alias("labelled"),
        F.col("distinct_labels").cast("long").alias("distinct_labels"),
        F.col("__top.l").alias("majority_label"),
        F.when(F.col("__top.l").isNotNull(), F.col("__top.c")).cast("long").alias("majority_count"))


def label_entropy(df: DataFrame, label: str = "label") -> DataFrame:
    """Shannon entropy in bits of the non-null labels (null when there are none).

    With per-label counts c and total n, ``-sum(p log2 p) = log2 n - sum(c log2 c) / n``,
    so one aggregation over the label counts suffices.
    """
    per = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("c"))
    tot = per.agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.log2("c")).alias("clc"))
    ent = F.greatest(F.lit(0.0), F.log2("n") - F.col("clc") / F.col("n"))
    return tot.select(F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(F.col("n") > 0, ent).alias("entropy"))


def class_counts(df: DataFrame, label: str, classes: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One count column per class (``c0``, ``c1``...) per key."""
    return df.groupBy(*keys).agg(*[F.count_if(F.col(label) == F.lit(c)).alias(f"c{i}") for i, c in enumerate(classes)])


def entropy_of_counts(prefix: str, k: int, n_col: str) -> object:
    return entropy_bits([F.col(f"{prefix}{i}") for i in range(k)], F.col(n_col))
