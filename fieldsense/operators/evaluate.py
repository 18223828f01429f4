"""Classification and regression metrics as aggregations.

Every metric is one or two aggregations over a predictions table, so it
runs where the predictions are and returns a tiny result. The ROC curve
needs running counts from the highest score down; they come from range-
sliced running sums over the distinct scores, not from a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.functions.ordered import running_sums


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, correct, wrong and the share correct (null when n = 0)."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col(actual) == F.col(predicted)).alias("correct")).select(
        "n", "correct", (F.col("n") - F.col("correct")).alias("wrong"),
        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))


def class_list(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row holding the sorted union of actual and predicted classes."""
    return df.select(F.explode(F.array(F.col(actual), F.col(predicted))).alias("c")).where(
        F.col("c").isNotNull()).agg(F.array_sort(F.collect_set("c")).alias("classes"))


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Row count per (actual, predicted), every pair of known classes included."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = class_list(df, actual, predicted).select(F.explode("classes").alias("actual"), "classes").select(
        "actual", F.explode("classes").alias("predicted"))
    return grid.join(counts, on=["actual", "predicted"], how="left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def precision_recall_f1(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                        positive=1) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 for one positive class (0 when undefined)."""
    pos_a = F.col(actual) == F.lit(positive)
    pos_p = F.col(predicted) == F.lit(positive)
    c = df.agg(F.count_if(pos_a & pos_p).alias("tp"), F.count_if(~pos_a & pos_p).alias("fp"),
               F.count_if(pos_a & ~pos_p).alias("fn"))
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("tp", "fp", "fn", p.alias("precision"), r.alias("recall")).withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def per_class_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     classes: list | None = None) -> DataFrame:
    """Precision, recall, F1 and support of every class (union of actual and predicted)."""
    a = df.groupBy(F.col(actual).alias("class")).agg(F.count(F.lit(1)).alias("support"))
    p = df.groupBy(F.col(predicted).alias("class")).agg(F.count(F.lit(1)).alias("__pred"))
    ok = df.where(F.col(actual) == F.col(predicted)).groupBy(F.col(actual).alias("class")).agg(
        F.count(F.lit(1)).alias("__ok"))
    if classes is None:
        names = class_list(df, actual, predicted).select(F.explode("classes").alias("class"))
    else:
        names = df.sparkSession.createDataFrame([(c,) for c in classes], "class string")
    j = names.join(a, on="class", how="left").join(p, on="class", how="left").join(ok, on="class", how="left")
    j = j.select("class", F.coalesce("support", F.lit(0)).alias("support"),
                 F.coalesce("__pred", F.lit(0)).alias("__pred"), F.coalesce("__ok", F.lit(0)).alias("__ok"))
    prec = _ratio(F.col("__ok"), F.col("__pred"))
    rec = _ratio(F.col("__ok"), F.col("support"))
    return j.select("class", prec.alias("precision"), rec.alias("recall"), "support").withColumn(
        "f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))).select(
        "class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def _score_counts(df: DataFrame, actual: str, score: str, positive) -> DataFrame:
    pos = F.col(actual) == F.lit(positive)
    per = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))
    return running_sums(per, [], [F.col("threshold").desc()], -F.col("threshold"),
                        {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})


def roc_curve(df: DataFrame, actual: str = "actual", score: str = "score", positive=1) -> DataFrame:
    """False and true positive rate at every distinct score s (rows with score >= s)."""
    pos = F.col(actual) == F.lit(positive)
    totals = df.where(F.col(score).isNotNull()).agg(F.count_if(pos).alias("P"), F.count_if(~pos).alias("N")).first()
    cum = _score_counts(df, actual, score, positive)
    big_p, big_n = F.lit(totals["P"]).cast("double"), F.lit(totals["N"]).cast("double")
    return cum.select("threshold", F.try_divide(F.col("cum_neg").cast("double"), big_n).alias("fpr"),
                      F.try_divide(F.col("cum_pos").cast("double"), big_p).alias("tpr"))


def roc_auc(df: DataFrame, actual: str = "actual", score: str = "score", positive=1) -> DataFrame:
    """Trapezoid area under the ROC curve; tied scores count half; null if a class is absent."""
    cum = _score_counts(df, actual, score, positive)
    prev_pos = F.col("cum_pos") - F.col("pos")
    area = cum.agg(F.sum(F.col("neg") * (prev_pos + F.col("cum_pos"))).alias("__twice"),
                   F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("__twice") / (F.lit(2.0) * F.col("P") * F.col("N"))).alias("auc"))


def regression_error(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, mean squared error and its root (null when n = 0)."""
    d = F.col(predicted) - F.col(actual)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("mse")).select(
        "n", "mse", F.sqrt("mse").alias("rmse"))


def prediction_correlation(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, Pearson r (null for n < 2 or zero variance), r squared and sqrt(r) (null when r < 0)."""
    a, p = F.col(actual), F.col(predicted)
    s = df.agg(F.count(F.lit(1)).alias("n"), F.var_pop(a).alias("va"), F.var_pop(p).alias("vp"),
               F.corr(a, p).alias("r0"))
    r = F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vp") > 0), F.col("r0"))
    return s.select("n", r.alias("r")).select(
        "n", "r", (F.col("r") * F.col("r")).alias("r2"), F.when(F.col("r") >= 0, F.sqrt("r")).alias("sqrt_r"))


def log_loss(df: DataFrame, y: str = "y", p: str = "p", eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to ``[eps, 1 - eps]``."""
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1.0 - eps))
    loss = -(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))
