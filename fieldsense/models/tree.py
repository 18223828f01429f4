"""Exact entropy decision trees grown level by level on Spark.

Thresholds are observed feature values and the split is ``x <= t``. One
level of every tree is one pass: class counts per (tree, node, feature,
value) by partial aggregation, left-side counts by range-sliced running
sums within each (tree, node, feature), the gain of every candidate, and
the best candidate per node by ``min_by`` (highest gain rounded to 12
places, then the earlier feature, then the lower threshold). Only the
level's node decisions are materialised; rows then move to their child
node by one join. Several trees (cross-validation folds) grow in the same
passes, keyed by a model column.

A split already tells the class counts of both children, so one pass per
level also settles which children are leaves; their rows are dropped. No
node, however small or large, is grown by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.ordered import running_sums
from fieldsense.functions.vectors import entropy_bits
from fieldsense.session import cut_lineage

GAIN_DIGITS = 12

# Levels between reliable checkpoints of the rows being routed down the tree.
CHECKPOINT_EVERY = 8


def classes_of(df: DataFrame, label: str = "label", limit: int = 10_000) -> list[str]:
    """Sorted distinct labels (a classification target has few of them)."""
    vals = [r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct().limit(limit + 1).collect()]
    if len(vals) > limit:
        raise ValueError(f"more than {limit} distinct labels")
    return sorted(vals)


def drawn_features(node: Sequence[str], n_feats: int, n: int, seed: int) -> Column:
    """``n_feats`` of the features 0..n-1 in ascending order, drawn anew for every node.

    The draw is ranked by a hash of the seed and the node, so it is repeatable
    and every choice is equally likely.
    """
    ranked = F.array_sort(F.array(*[F.struct(F.xxhash64(F.lit(seed), *node, F.lit(i)).alias("h"), F.lit(i).alias("i"))
                                    for i in range(n)]))
    return F.array_sort(F.transform(F.slice(ranked, 1, n_feats), lambda r: r["i"]))


def _counts(classes: Sequence[str], label: str) -> list[Column]:
    return [F.count_if(F.col(label) == F.lit(c)).alias(f"c{i}") for i, c in enumerate(classes)]


def _majority(classes: Sequence[str], counts: Column) -> Column:
    """Label with the largest count; ties to the lowest label (classes are sorted)."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(counts, F.array_max(counts)).cast("int"))


def split_candidates(rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                     classes: Sequence[str], max_rows: int | None = None, drawn: Column | None = None,
                     counts: str | None = None) -> DataFrame:
    """Every candidate ``feature <= value`` of every node with its left size and gain.

    ``rows`` has ``keys`` (tree and node identifiers), the features and the
    label. Output: keys, ``fidx``, ``threshold``, ``n``, ``n_left``, ``gain``
    (0 when a side is empty) and ``left`` and ``right``, the class counts of both sides.
    ``drawn``, an array of feature numbers, restricts each node to its own choice.
    With ``keys``, the column ``counts`` holds the class counts of the row's node;
    without, all rows are one node and are counted here.
    """
    keys = list(keys)
    k = len(classes)
    known = [counts] if counts else []
    values = F.array(*[F.col(f).cast("double") for f in features])
    if drawn is None:
        long = rows.select(*keys, F.col(label).alias("__y"), *known, F.posexplode(values).alias("fidx", "threshold"))
    else:
        long = rows.select(*keys, F.col(label).alias("__y"), *known, F.inline(F.transform(drawn, lambda i: F.struct(
            i.alias("fidx"), F.element_at(values, i + 1).alias("threshold")))))
    per_value = long.groupBy(*keys, "fidx", "threshold").agg(*_counts(classes, "__y"), *[F.first(c).alias(c) for c in known])
    cum = running_sums(per_value, [*keys, "fidx"], [F.col("threshold").asc()], F.col("threshold"),
                       {f"l{i}": F.col(f"c{i}") for i in range(k)},
                       max_rows=None if max_rows is None else max_rows * len(features))
    if counts:
        j = cum.select("*", *[F.col(counts)[i].alias(f"t{i}") for i in range(k)])
    else:
        # a single node: its class totals are k numbers, used as constants
        t = per_value.where(F.col("fidx") == 0).agg(*[F.sum(f"c{i}").alias(f"t{i}") for i in range(k)]).first()
        j = cum.select("*", *[F.lit(t[f"t{i}"] or 0).cast("long").alias(f"t{i}") for i in range(k)])
    n = sum((F.col(f"t{i}") for i in range(k)), F.lit(0))
    nl = sum((F.col(f"l{i}") for i in range(k)), F.lit(0))
    j = j.select(*keys, "fidx", "threshold", n.cast("long").alias("n"), nl.cast("long").alias("n_left"),
                 *[F.col(f"t{i}") for i in range(k)], *[F.col(f"l{i}") for i in range(k)],
                 *[(F.col(f"t{i}") - F.col(f"l{i}")).alias(f"r{i}") for i in range(k)])
    h_all = entropy_bits([F.col(f"t{i}") for i in range(k)], F.col("n"))
    h_l = entropy_bits([F.col(f"l{i}") for i in range(k)], F.col("n_left"))
    nr = F.col("n") - F.col("n_left")
    h_r = entropy_bits([F.col(f"r{i}") for i in range(k)], nr)
    gain = h_all - (F.col("n_left") / F.col("n")) * h_l - (nr / F.col("n")) * F.when(nr > 0, h_r).otherwise(0.0)
    return j.select(*keys, "fidx", "threshold", "n", "n_left",
                    F.when((F.col("n_left") > 0) & (nr > 0), gain).otherwise(F.lit(0.0)).alias("gain"),
                    *[F.array(*[F.col(f"{side[0]}{i}") for i in range(k)]).alias(side) for side in ("left", "right")])


def best_of(candidates: DataFrame, keys: Sequence[str], require_two_sides: bool = True) -> DataFrame:
    """Winning candidate per key: highest rounded gain, earlier feature, lower threshold."""
    c = candidates
    if require_two_sides:
        c = c.where(F.col("n_left") < F.col("n"))
    rounded = F.round(F.col("gain"), GAIN_DIGITS)
    return c.groupBy(*keys).agg(F.min_by(
        F.struct(F.col("fidx"), F.col("threshold"), rounded.alias("gain"), F.col("left"), F.col("right")),
        F.struct((-rounded).alias("neg_gain"), F.col("fidx"), F.col("threshold"))).alias("__b")).where("__b is not null").select(
        *keys, "__b.*")


def fit(df: DataFrame, features: Sequence[str], label: str = "label", model_col: str | None = None,
        max_depth: int = 100, min_samples_split: int = 2, classes: Sequence[str] | None = None,
        n_feats: int | None = None, seed: int = 1234) -> DataFrame:
    """Grow entropy trees; returns one row per node.

    ``df`` holds complete training rows (features and label present). With
    ``model_col`` every value of that column grows its own tree. A node is a
    leaf at ``max_depth``, when its labels agree, when it has fewer than
    ``min_samples_split`` rows, or when no split leaves both sides non-empty;
    a leaf takes the majority label, ties to the lowest.

    With ``n_feats`` every node looks at that many features only, drawn at
    random (see :func:`drawn_features`), and the result has the column
    ``drawn`` with their names (null for nodes that drew none).
    """
    features = list(features)
    classes = list(classes) if classes is not None else classes_of(df, label)
    mkeys = [model_col] if model_col else []
    keys = [*mkeys, "path"]
    values = F.array(*features)
    drawn = None if n_feats is None else drawn_features(keys, n_feats, len(features), seed)

    def open_at(depth: int, counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, c: a + c)
        mixed = F.size(F.filter(counts, lambda c: c > 0)) > 1
        return F.lit(depth < max_depth) & mixed & (total >= min_samples_split)

    every = df.select(*mkeys, *[F.col(f).cast("double").alias(f) for f in features], label, F.lit("").alias("path")).persist()
    n_rows = every.count()
    roots = cut_lineage(every.groupBy(*keys).agg(F.array(*_counts(classes, label)).alias("counts")))
    # every row carries the class counts of its node
    rows = every.join(roots.where(open_at(0, F.col("counts"))), on=keys).persist()
    held, levels, depth = [every, rows], [], 0
    try:
        while True:
            best = best_of(split_candidates(rows, keys, features, label, classes, n_rows, drawn, "counts"), keys)
            # the level's splits are stored, so the next level's plan starts
            # from them instead of repeating this level's lineage
            splits = cut_lineage(best.drop("gain"))
            levels.append(splits)
            # this level's pass has read ``rows``; the level above them is no longer needed
            while len(held) > 1:
                held.pop(0).unpersist()
            depth += 1
            goes_left = F.element_at(values, F.col("fidx") + 1) <= F.col("threshold")
            # rows move down one level per pass; those that reach a leaf are done
            rows = rows.drop("counts").join(splits, on=keys).select(
                *mkeys, *features, label, F.concat("path", F.when(goes_left, F.lit("L")).otherwise(F.lit("R"))).alias("path"),
                F.when(goes_left, F.col("left")).otherwise(F.col("right")).alias("counts")).where(open_at(depth, F.col("counts")))
            # their lineage is cut every few levels
            rows = cut_lineage(rows) if depth % CHECKPOINT_EVERY == 0 else rows.persist()
            held.append(rows)
            if rows.isEmpty():
                break
        splits = levels[0]
        for level in levels[1:]:
            splits = splits.unionByName(level)
        # every node is a root or one side of a split
        sides = splits.select(*mkeys, F.inline(F.array(*[
            F.struct(F.concat("path", F.lit(step)).alias("path"), F.col(side).alias("counts"))
            for step, side in (("L", "left"), ("R", "right"))])))
        out = cut_lineage(roots.unionByName(sides).join(splits.drop("left", "right"), on=keys, how="left").withColumn(
            "depth", F.length("path")))
    finally:
        for table in held:
            table.unpersist()
    names = F.array(*[F.lit(f) for f in features])
    leaf = F.col("fidx").isNull()
    asked = [] if drawn is None else [F.when(
        (F.col("depth") < max_depth) & open_at(0, F.col("counts")),
        F.transform(drawn, lambda i: F.element_at(names, i + 1))).alias("drawn")]
    return out.select(
        *keys, "depth", leaf.alias("is_leaf"), *asked,
        F.when(~leaf, F.element_at(names, F.col("fidx") + 1)).alias("feature"), "threshold",
        F.when(leaf, _majority(classes, F.col("counts"))).alias("label"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c).alias("n"))


def predict(df: DataFrame, tree: DataFrame, features: Sequence[str], model_col: str | None = None,
            out_col: str = "predicted") -> DataFrame:
    """Route every row from the root (left when ``x <= threshold``) to a leaf label.

    One join per tree level against the split nodes, chained in one plan;
    the tree table is small next to the rows and is broadcast when it fits.
    """
    features = list(features)
    mkeys = [model_col] if model_col else []
    depth = tree.agg(F.max("depth")).first()[0] or 0
    index = {f: i for i, f in enumerate(features)}
    mapping = F.create_map(*[x for f, i in index.items() for x in (F.lit(f), F.lit(i))])
    splits = tree.where(~F.col("is_leaf")).select(*mkeys, "path", mapping[F.col("feature")].alias("__f"),
                                                  F.col("threshold").alias("__t"))
    leaves = tree.where(F.col("is_leaf")).select(*mkeys, "path", F.col("label").alias(out_col))
    values = F.array(*[F.col(f).cast("double") for f in features])
    # the root of every tree (one row per tree) routes the first step as a constant
    # expression, so every join below is on a path computed from the data
    roots = tree.where(F.col("path") == "").select(*mkeys, "is_leaf", "feature", "threshold").collect()
    first = F.lit(None).cast("string")
    for r in roots:
        here = F.lit(True) if not mkeys else (F.col(model_col) == F.lit(r[model_col]))
        step = F.lit("") if r["is_leaf"] else F.when(
            F.col(r["feature"]).cast("double") <= F.lit(float(r["threshold"])), F.lit("L")).otherwise(F.lit("R"))
        first = F.when(here, step).otherwise(first)
    cur = df.withColumn("path", first)
    for _ in range(max(depth - 1, 0)):
        cur = cur.join(splits, on=[*mkeys, "path"], how="left").withColumn(
            "path", F.when(F.col("__f").isNull(), F.col("path")).otherwise(F.concat(
                F.col("path"), F.when(F.element_at(values, (F.col("__f") + 1).cast("int")) <= F.col("__t"),
                                      F.lit("L")).otherwise(F.lit("R"))))).drop("__f", "__t")
    return cur.join(leaves, on=[*mkeys, "path"], how="left").drop("path")
