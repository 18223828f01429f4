"""Mix sources to target weights by Pareto order sampling.

A source whose target is r times its size gives every document floor(r)
certain copies. The fraction that is left is a sample of fixed size (in
words): documents are ranked by random odds divided by their odds of
inclusion, and the first ones are taken until the target is met. One closing
document, added or left out, takes up most of the rest. Random numbers are
hashes of the rows, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.llm.common import WORD, documents, join_small, reliable, text_or_empty, unit_interval

#: Ranks are first summed in this many steps; only the step that holds the cut is sorted.
RANK_STEPS = 1024
LONG_PART = 0.1


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3) -> DataFrame:
    """Target words of each source from (source, source_size), one row per source.

    Sources in code-point order (null last) take the weights in turn and
    share the sum of all sizes. No target exceeds ``max_repeat`` times its
    source's size; the excess goes to the others by weight. Sources sorted by
    limit per weight fill up in that order, which gives the end state of
    the repeated sharing at once.
    """
    n = len(weights)
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(by_name) - 1) % n + 1).cast("int")))
    s = s.withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    s = (s.withColumn("place", F.row_number().over(filling))
         .withColumn("given", F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
         .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
         .withColumn("level", (F.sum("source_size").over(everything) - F.col("given")) / F.col("open")))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    level = F.min(F.when(~full, F.struct("place", "level"))).over(everything)["level"]
    return s.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def _rank() -> Column:
    """Random odds over inclusion odds; ``share`` is the fraction to sample.

    Documents longer than ``LONG_PART`` of what a source still lacks have
    lower odds, so that a single one doesn't fill a small source's sample.
    """
    short = F.least(F.lit(1.0), F.col("gap") * LONG_PART / F.greatest(F.col("size"), F.lit(1)))
    odds = F.col("preference") * short * F.col("share") / (1 - F.col("share"))
    return F.col("draw") / (1 - F.col("draw")) / odds


def sampling_rules(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: certain copies, the rank at which sampling stops, and the closing document.

    ``rows``: source, size, draw (0 to 1), row_hash and preference.
    """
    plan = targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    plan = (plan.withColumn("copies", F.floor("ratio").cast("long")).withColumn("share", F.col("ratio") - F.floor("ratio"))
            .withColumn("gap", F.col("target") - F.col("copies") * F.col("source_size")).drop("ratio"))
    plan = reliable(plan)
    ranked = join_small(rows, plan.select("source", "share", "gap").where("share > 0"), ["source"])
    ranked = ranked.withColumn("rank", _rank())
    ranked = ranked.withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_STEPS).cast("int"))

    # the step in which the running sum of words passes the gap
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = (ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
             .withColumn("upto", F.sum("words").over(upto)))
    cut_step = (steps.where("upto >= gap").groupBy("source")
                .agg(F.min(F.struct("step", (F.col("upto") - F.col("words")).alias("before"))).alias("c"))
                .select("source", F.col("c.step").alias("cut_step"), F.col("c.before").alias("before")))
    cut_step = reliable(cut_step)

    # within that step, the last document that brings the sum nearer to the gap
    inside = Window.partitionBy("source").orderBy("rank", "row_hash").rowsBetween(Window.unboundedPreceding, 0)
    near = (join_small(ranked, cut_step, ["source"]).where("step = cut_step")
            .withColumn("upto", F.col("before") + F.sum("size").over(inside))
            .withColumn("in", F.col("upto") - F.col("size") / 2 <= F.col("gap")))
    cuts = near.groupBy("source").agg(
        F.max(F.when(F.col("in"), F.struct("rank", "row_hash"))).alias("last"), F.first("cut_step").alias("cut_step"),
        (F.first("gap") - F.coalesce(F.max(F.when(F.col("in"), F.col("upto"))), F.first("before"))).alias("missing"))
    cuts = reliable(cuts)

    # a document about as long as what is missing (or too much) joins (or leaves)
    judged = join_small(ranked, cuts, ["source"])
    size_off = F.abs(F.col("size") - F.abs("missing"))
    closing = (judged.where(_within() != (F.col("missing") > 0)).where(size_off < F.abs("missing"))
               .groupBy("source").agg(F.min(F.struct(size_off.alias("off"), F.col("row_hash"))).alias("c"))
               .select("source", F.col("c.row_hash").alias("closing")))
    return reliable(plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                    .join(closing.alias("z"), F.col("p.source").eqNullSafe(F.col("z.source")), "left")
                    .select("p.*", "c.last", "c.cut_step", "z.closing"))


def _within() -> Column:
    """Whether a ranked row comes before its source's cut."""
    return F.coalesce((F.col("step") < F.col("cut_step"))
                      | ((F.col("step") == F.col("cut_step")) & (F.struct("rank", "row_hash") <= F.col("last"))), F.lit(False))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, seed: int = 17,
        preference: str | None = None) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies`` (how often the mix takes the document).

    ``preference`` names a column of positive odds multipliers, such as a
    quality weight: documents with larger ones are sampled more often. Null
    texts have size 0, null sources form one source. Rows that agree in
    doc_id, source and text are taken or left together. Columns of ``docs``
    named like a result column are replaced. An empty table stays empty.
    """
    own = ["size", "source_size", "target", "copies"]
    marked = (docs.drop(*own).withColumn("size", word_count(text_or_empty()))
              .withColumn("row_hash", F.xxhash64("doc_id", "source", "text", F.lit(seed))))
    marked = (marked.withColumn("draw", unit_interval(F.xxhash64("row_hash", F.lit(seed))))
              .withColumn("preference", F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)))
    rows = reliable(marked.select("source", "size", "row_hash", "draw", "preference"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    rules = sampling_rules(rows, targets)
    out = join_small(marked, rules.withColumnRenamed("copies", "certain"), ["source"])
    out = out.withColumn("rank", F.when(F.col("share") > 0, _rank()))
    out = out.withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_STEPS).cast("int"))
    flip = F.coalesce(F.col("row_hash") == F.col("closing"), F.lit(False))
    out = out.withColumn("copies", F.col("certain") + (_within() != flip).cast("long"))
    return out.select(*[c for c in docs.columns if c not in own], *own)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    return (mix(documents(spark, folder))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
