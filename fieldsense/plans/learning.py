"""Jobs that profile, train and evaluate models on the training file and stores.

Training rows are the rows of ``training_readings`` with all four readings
and the label present; repeated rows count each time. Hold-out test rows
are those whose ``sample_id`` is divisible by 5. Every job saves the model
it trains under the work folder and returns a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsense.functions.vectors import all_present, feature_vector, scaled_features
from fieldsense.models import classifiers as C
from fieldsense.models import gradient as G
from fieldsense.models import kmeans as KM
from fieldsense.models import linear as L
from fieldsense.models import tree as T
from fieldsense.operators import evaluate as E
from fieldsense.operators import knn
from fieldsense.operators import profile as P
from fieldsense.operators import sampling as S
from fieldsense.schemas import MACHINE_FEATURES, MACHINE_TARGET, READING_COLUMNS
from fieldsense.session import cut_lineage, run_dir
from fieldsense.sources.tables import read_table

FEATURES = READING_COLUMNS
CLASSES = ["Bad", "Good", "Mixed"]
POSITIVE = "Bad"
LOGISTIC_RATE, LOGISTIC_STEPS = 0.0005, 2000
LINEAR_RATE, LINEAR_STEPS = 1e-10, 90_000


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete labelled training rows (repeats kept)."""
    return read_table(spark, folder, "training_readings").where(all_present([*FEATURES, "label"]))


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return S.holdout_by_id(training_rows(spark, folder))


def _save(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/model"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---- profiles -------------------------------------------------------------

def describe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exact summary statistics of each reading column of the store."""
    return P.describe_columns(read_table(spark, folder, "readings"), READING_COLUMNS)


def describe_readings_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The reading summary with approximate quartiles (one partial aggregation)."""
    return P.describe_columns(read_table(spark, folder, "readings"), READING_COLUMNS, approx=True)


def reading_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """50-bin equal-width histogram of each reading column."""
    return P.histogram(read_table(spark, folder, "readings"), READING_COLUMNS, bins)


def pairwise_density(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every pair of reading columns."""
    return P.pairwise_density(read_table(spark, folder, "readings"), READING_COLUMNS, bins)


def scale_features(spark: SparkSession, folder: str, divisor: float = 255.0) -> DataFrame:
    """Feature vector of every training row divided by a constant; nulls stay in their places."""
    return read_table(spark, folder, "training_readings").select("sample_id", scaled_features(FEATURES, divisor).alias("features"), "label")


def head_training_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows of the training file by sample id, as stored (a per-task top-n)."""
    return read_table(spark, folder, "training_readings").orderBy("sample_id").limit(n)


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, labelled rows, distinct labels and the majority label of the training file."""
    return P.label_summary(read_table(spark, folder, "training_readings"))


def label_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy in bits of the training labels."""
    return P.label_entropy(read_table(spark, folder, "training_readings"))


def centroid_table(train: DataFrame) -> DataFrame:
    """Mean reading vector and row count of each label."""
    return train.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in FEATURES]).select(
        "label", "n", feature_vector(FEATURES).alias("centroid"))


def centroid_means(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean reading vector of each training class."""
    return centroid_table(training_rows(spark, folder))


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Closest class centroid of every distinct complete reading.

    The centroids are one small row per class, fetched to the driver and
    folded into the projection as constants.
    """
    cents = centroid_table(training_rows(spark, folder)).orderBy("label").collect()
    queries = read_table(spark, folder, "readings").where(all_present(FEATURES)).dropDuplicates()
    out = knn.nearest_centroid(queries, [(r["label"], list(r["centroid"])) for r in cents], FEATURES)
    return out.select("request_id", "time", "device_id", "centroid_label", "distance")


# ---- decision trees -------------------------------------------------------

def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(spark, folder).select(*FEATURES, "label")


def split_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Information gain of every candidate split of the training file."""
    rows = _split_rows(spark, folder)
    cand = T.split_candidates(rows, [], FEATURES, "label", T.classes_of(rows) or CLASSES)
    names = F.array(*[F.lit(f) for f in FEATURES])
    return cand.select(F.element_at(names, (F.col("fidx") + 1).cast("int")).alias("feature"), "threshold",
                       "n_left", "gain")


def best_split(spark: SparkSession, folder: str) -> DataFrame:
    """The best split of the whole training file by rounded information gain."""
    rows = _split_rows(spark, folder)
    cand = T.split_candidates(rows, [], FEATURES, "label", T.classes_of(rows) or CLASSES)
    best = T.best_of(cand, [], require_two_sides=False)
    names = F.array(*[F.lit(f) for f in FEATURES])
    return best.select(F.element_at(names, (F.col("fidx") + 1).cast("int")).alias("feature"), "threshold", "gain")


def decision_tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact entropy tree on the training file, saved; one row per node."""
    tree = T.fit(training_rows(spark, folder), FEATURES, "label")
    return _save(tree, spark, "decision_tree_fit")


def decision_tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Tree fitted on the training part, predictions for the held-out part."""
    rows = _holdout(spark, folder)
    tree = T.fit(rows.where(F.col("part") == "train"), FEATURES, "label")
    pred = T.predict(rows.where(F.col("part") == "test"), tree, FEATURES)
    return pred.select("sample_id", "label", "predicted")


def decision_tree_sampled_features(spark: SparkSession, folder: str, n_feats: int = 2, seed: int = 1234) -> DataFrame:
    """Entropy tree whose nodes each look at a few features drawn at random, saved; one row per node."""
    tree = T.fit(training_rows(spark, folder), FEATURES, "label", n_feats=n_feats, seed=seed)
    return _save(tree, spark, "decision_tree_sampled_features")


def _out_of_fold(spark: SparkSession, folder: str, classifiers: list[C.Classifier], k: int = 3) -> DataFrame:
    rows = cut_lineage(S.stratified_folds(training_rows(spark, folder), k=k))
    return C.out_of_fold(rows, classifiers, FEATURES, k)


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row predicted by the tree trained without its fold."""
    return _out_of_fold(spark, folder, [C.EntropyTree()]).drop("model")


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of 5-NN, entropy tree and softmax regression on the same three folds.

    The out-of-fold predictions of every model are written to the work folder.
    """
    path = f"{run_dir(spark, 'compare_classifiers')}/predictions"
    _out_of_fold(spark, folder, [C.NearestNeighbours(), C.EntropyTree(), C.Softmax(LOGISTIC_RATE, LOGISTIC_STEPS)]).write.parquet(path)
    return _fold_accuracy(spark.read.parquet(path), "model", "fold")


def _fold_accuracy(predictions: DataFrame, *keys: str) -> DataFrame:
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("n"))


def decision_tree_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each fold's tree on its held-out fold."""
    return _fold_accuracy(out_of_fold_predictions(spark, folder), "fold")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three unshuffled stratified folds of the labelled training rows."""
    rows = read_table(spark, folder, "training_readings").where(F.col("label").isNotNull())
    return S.stratified_folds(rows, k=3).select("sample_id", "label", "fold")


def train_test_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 1234) -> DataFrame:
    """Seeded 80/20 split of all training rows by a hash of the sample id."""
    rows = read_table(spark, folder, "training_readings")
    return S.train_test_split(rows, "sample_id", test_size, seed).select("sample_id", "part")


# ---- k-means --------------------------------------------------------------

def kmeans_clusters(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Lloyd's k-means of all complete stored readings from the first distinct points."""
    points = read_table(spark, folder, "readings").where(all_present(FEATURES))
    start = KM.first_distinct_points(points, FEATURES, ["time", "request_id", "device_id"], k)
    cents, _, counts, _ = KM.lloyd(points, FEATURES, start)
    rows = [(i, [float(x) for x in cents[i]], int(counts[i])) for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, n bigint")


def kmeans_sampled_start(spark: SparkSession, folder: str, k: int = 5, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Lloyd's k-means of all complete stored readings from rows drawn at random, the same ones for the same seed."""
    points = read_table(spark, folder, "readings").where(all_present(FEATURES))
    start = KM.sampled_points(points, FEATURES, k, seed)
    cents, _, counts, _ = KM.lloyd(points, FEATURES, start, max_iter)
    rows = [(i, start[i].tolist(), cents[i].tolist(), int(counts[i])) for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, start array<double>, centroid array<double>, n bigint")


def kmeans_assignments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Cluster of every complete stored reading from the last assignment of the k-means rounds."""
    points = read_table(spark, folder, "readings").where(all_present(FEATURES))
    start = KM.first_distinct_points(points, FEATURES, ["time", "request_id", "device_id"], k)
    _, used, _, _ = KM.lloyd(points, FEATURES, start)
    return points.select("request_id", "time", "device_id", *FEATURES,
                         KM.assign_expr(FEATURES, used).cast("int").alias("cluster"))


def kmeans_label_agreement(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Cluster the training file and compare every cluster with the known labels."""
    points = training_rows(spark, folder)
    start = KM.first_distinct_points(points, FEATURES, ["sample_id"], k)
    _, used, _, _ = KM.lloyd(points, FEATURES, start)
    assigned = points.select(KM.assign_expr(FEATURES, used).alias("cluster"), "label")
    per = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    return per.groupBy("cluster").agg(
        F.sum("c").alias("n"),
        F.min_by(F.struct(F.col("label").alias("l"), F.col("c").alias("c")),
                 F.struct((-F.col("c")).alias("neg"), F.col("label"))).alias("__m")).select(
        F.col("cluster").cast("int"), F.col("n").cast("long"), F.col("__m.l").alias("majority_label"),
        F.col("__m.c").cast("long").alias("majority_n"))


# ---- linear regression ----------------------------------------------------

def _machine_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "machine_perf").where(all_present([*MACHINE_FEATURES, MACHINE_TARGET]))


def linear_regression_fit(spark: SparkSession, folder: str, rate: float = LINEAR_RATE,
                          steps: int = LINEAR_STEPS) -> DataFrame:
    """Full-batch gradient descent on the machine set; saved coefficients."""
    (w, b), = L.fit(_machine_rows(spark, folder), MACHINE_FEATURES, MACHINE_TARGET, rate, steps).values()
    return _save(L.coefficients_table(spark, MACHINE_FEATURES, w, b), spark, "linear_regression_fit")


def linear_regression_evaluate(spark: SparkSession, folder: str, rate: float = LINEAR_RATE,
                               steps: int = LINEAR_STEPS) -> DataFrame:
    """Fit on rows with row_id % 5 != 0, predict the rest, report error and correlation."""
    rows = _machine_rows(spark, folder).withColumn("__test", F.pmod(F.col("row_id"), F.lit(5)) == 0)
    (w, b), = L.fit(rows.where(~F.col("__test")), MACHINE_FEATURES, MACHINE_TARGET, rate, steps).values()
    test = rows.where("__test").select(F.col(MACHINE_TARGET).alias("actual"),
                                       L.predict_expr(MACHINE_FEATURES, w, b).alias("predicted"))
    err = E.regression_error(test)
    cor = E.prediction_correlation(test)
    return err.join(cor, on="n").select(F.col("n").alias("n_test"), "mse", "rmse", "r", "r2", "sqrt_r")


def regression_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the published performance estimate (erp) against the measured one (prp)."""
    rows = read_table(spark, folder, "machine_perf").where(all_present(["prp", "erp"]))
    return E.regression_error(rows.select(F.col("prp").alias("actual"), F.col("erp").alias("predicted")))


def prediction_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the published estimate (erp) with the measured performance (prp)."""
    rows = read_table(spark, folder, "machine_perf").where(all_present(["prp", "erp"]))
    return E.prediction_correlation(rows.select(F.col("prp").alias("actual"), F.col("erp").alias("predicted")))


# ---- logistic and softmax regression ----------------------------------------

def _binary(df: DataFrame) -> DataFrame:
    return df.withColumn("y", (F.col("label") == POSITIVE).cast("int"))


def _class_index(df: DataFrame) -> DataFrame:
    mapping = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(i))])
    return df.withColumn("y", mapping[F.col("label")])


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-versus-rest logistic regression on the training file; saved weights."""
    w, b = G.fit(_binary(training_rows(spark, folder)), FEATURES, "y", 1, LOGISTIC_RATE, LOGISTIC_STEPS)
    return _save(L.coefficients_table(spark, FEATURES, w, b[0]), spark, "logistic_fit")


def _logistic_test(spark: SparkSession, folder: str) -> DataFrame:
    rows = _binary(_holdout(spark, folder))
    w, b = G.fit(rows.where(F.col("part") == "train"), FEATURES, "y", 1, LOGISTIC_RATE, LOGISTIC_STEPS)
    p = G.logistic_probability(FEATURES, w, b[0])
    return rows.where(F.col("part") == "test").select(
        "sample_id", F.col("y").alias("actual"), p.alias("probability"),
        (p > 0.5).cast("int").alias("predicted"))


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and class of each held-out row."""
    return _logistic_test(spark, folder)


def logistic_one_vs_rest_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy, precision, recall, F1 and ROC AUC of the logistic model."""
    test = _logistic_test(spark, folder).cache()
    acc = E.accuracy(test).select("n", "accuracy")
    prf = E.precision_recall_f1(test, positive=1).select("precision", "recall", "f1")
    auc = E.roc_auc(test, score="probability", positive=1)
    a, p, u = acc.first(), prf.first(), auc.first()
    test.unpersist()
    return spark.createDataFrame([(a["n"], a["accuracy"], p["precision"], p["recall"], p["f1"], u["auc"])],
                                 "n bigint, accuracy double, precision double, recall double, f1 double, auc double")


def logistic_cross_val_accuracy(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three-fold stratified cross-validation accuracy of the logistic model."""
    rows = _binary(S.stratified_folds(training_rows(spark, folder), k=k)).cache()
    out = []
    for fold in range(1, k + 1):
        w, b = G.fit(rows.where(F.col("fold") != fold), FEATURES, "y", 1, LOGISTIC_RATE, LOGISTIC_STEPS)
        p = G.logistic_probability(FEATURES, w, b[0])
        r = rows.where(F.col("fold") == fold).agg(
            F.count(F.lit(1)).alias("n"), F.count_if((p > 0.5).cast("int") == F.col("y")).alias("c")).first()
        out.append((fold, r["n"], r["c"], (r["c"] / r["n"]) if r["n"] else None))
    rows.unpersist()
    return spark.createDataFrame(out, "fold int, n bigint, correct bigint, accuracy double")


def softmax_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class softmax regression on the training file; saved weights."""
    w, b = G.fit(_class_index(training_rows(spark, folder)), FEATURES, "y", len(CLASSES), LOGISTIC_RATE,
                 LOGISTIC_STEPS)
    rows = [(c, t, float(v)) for j, c in enumerate(CLASSES)
            for t, v in list(zip(FEATURES, w[j])) + [("bias", b[j])]]
    return _save(spark.createDataFrame(rows, "class string, term string, weight double"), spark, "softmax_fit")


def _softmax_test(spark: SparkSession, folder: str) -> DataFrame:
    rows = _class_index(_holdout(spark, folder))
    w, b = G.fit(rows.where(F.col("part") == "train"), FEATURES, "y", len(CLASSES), LOGISTIC_RATE, LOGISTIC_STEPS)
    ps = G.softmax_probabilities(FEATURES, w, b)
    names = F.array(*[F.lit(c) for c in CLASSES])
    return rows.where(F.col("part") == "test").select(
        "sample_id", "label", *[p.alias(f"p_{c.lower()}") for p, c in zip(ps, CLASSES)],
        F.element_at(names, G.argmax_index(ps) + 1).alias("predicted"))


def softmax_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and argmax class of each held-out row."""
    return _softmax_test(spark, folder)


def softmax_log_loss(spark: SparkSession, folder: str, eps: float = 1e-15) -> DataFrame:
    """Mean three-class cross-entropy of the softmax model's hold-out probabilities."""
    test = _softmax_test(spark, folder)
    probs = F.array(*[F.col(f"p_{c.lower()}") for c in CLASSES])
    index = F.create_map(*[x for i, c in enumerate(CLASSES) for x in (F.lit(c), F.lit(i + 1))])
    p_true = F.element_at(probs, index[F.col("label")])
    loss = -F.log(F.least(F.greatest(p_true, F.lit(eps)), F.lit(1.0 - eps)))
    return test.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def softmax_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the softmax model on the hold-out."""
    return E.per_class_report(_softmax_test(spark, folder), "label", "predicted", classes=CLASSES)


# ---- neural networks --------------------------------------------------------

def mlp_multiclass(spark: SparkSession, folder: str, hidden: tuple[int, ...] = (16, 8), max_iter: int = 300) -> DataFrame:
    """Dense network with a softmax output: train on the training part, classify the held-out part."""
    from fieldsense.models import mlp

    rows = _class_index(_holdout(spark, folder))
    model = mlp.fit(rows.where(F.col("part") == "train"), FEATURES, "y", hidden, len(CLASSES), max_iter=max_iter)
    mlp.save(model, f"{run_dir(spark, 'mlp_multiclass')}/model")
    names = F.array(*[F.lit(c) for c in CLASSES])
    pred = mlp.predict(model, rows.where(F.col("part") == "test"))
    return pred.select("sample_id", "label", F.element_at(names, F.col("class_index") + 1).alias("predicted"))


def mlp_binary(spark: SparkSession, folder: str, hidden: tuple[int, ...] = (16,), max_iter: int = 1000) -> DataFrame:
    """Dense network for Bad versus the rest: train on the training part, classify the held-out part."""
    from fieldsense.models import mlp

    rows = _binary(_holdout(spark, folder))
    model = mlp.fit(rows.where(F.col("part") == "train"), FEATURES, "y", hidden, 2, max_iter=max_iter)
    mlp.save(model, f"{run_dir(spark, 'mlp_binary')}/model")
    pred = mlp.predict(model, rows.where(F.col("part") == "test"))
    return pred.select("sample_id", F.col("y").alias("actual"), F.col("probabilities")[1].alias("probability"),
                       F.col("class_index").alias("predicted"))
