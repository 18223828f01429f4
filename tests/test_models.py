"""Models and searches against brute-force versions written from their formulas."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldsense.functions import ordered
from fieldsense.models import gradient as G
from fieldsense.models import kmeans as KM
from fieldsense.models import linear as L
from fieldsense.models import tree as T
from fieldsense.operators import knn, sampling
from fieldsense.plans import learning
from fieldsense.schemas import READING_COLUMNS

FEATURES = READING_COLUMNS


@pytest.fixture(scope="module")
def training(spark, data_root):
    return learning.training_rows(spark, os.path.join(data_root, "sf0.001")).toPandas()


def _entropy(labels):
    n = len(labels)
    return -sum((c / n) * np.log2(c / n) for c in Counter(labels).values() if c)


def _grow(x, y, depth=0, path="", drawn=None):
    """Brute-force exact tree: every feature (or those drawn for the path), every observed value, rescanning the node."""
    labels = list(y)
    counts = Counter(labels)
    majority = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    if depth >= 100 or len(counts) <= 1 or len(labels) < 2:
        return {path: ("leaf", majority, len(labels))}
    best = None
    h = _entropy(labels)
    for f in range(x.shape[1]) if drawn is None else [FEATURES.index(c) for c in drawn[path]]:
        for t in sorted(set(x[:, f])):
            left = x[:, f] <= t
            nl, nr = left.sum(), (~left).sum()
            if nl == 0 or nr == 0:
                continue
            g = h - nl / len(labels) * _entropy(y[left]) - nr / len(labels) * _entropy(y[~left])
            key = (-round(g, 12), f, t)
            if best is None or key < best[0]:
                best = (key, f, t, left)
    if best is None:
        return {path: ("leaf", majority, len(labels))}
    _, f, t, left = best
    out = {path: ("split", FEATURES[f], t, len(labels))}
    out.update(_grow(x[left], y[left], depth + 1, path + "L", drawn))
    out.update(_grow(x[~left], y[~left], depth + 1, path + "R", drawn))
    return out


def test_tree_matches_brute_force(spark, training):
    x = training[FEATURES].to_numpy(dtype=float)
    y = training["label"].to_numpy()
    expected = _grow(x, y)
    tree = T.fit(spark.createDataFrame(training), FEATURES, "label").collect()
    got = {}
    for r in tree:
        got[r["path"]] = ("leaf", r["label"], r["n"]) if r["is_leaf"] else ("split", r["feature"], r["threshold"], r["n"])
    assert got == expected


def test_nodes_split_on_the_features_drawn_for_them(spark, data_root, training):
    nodes = learning.decision_tree_sampled_features(spark, os.path.join(data_root, "sf0.001")).collect()
    drawn = {r["path"]: r["drawn"] for r in nodes}
    got = {r["path"]: ("leaf", r["label"], r["n"]) if r["is_leaf"] else ("split", r["feature"], r["threshold"], r["n"]) for r in nodes}
    assert got == _grow(training[FEATURES].to_numpy(dtype=float), training["label"].to_numpy(), drawn=drawn)
    assert all(d == sorted(set(d), key=FEATURES.index) and len(d) == 2 for d in drawn.values() if d is not None)
    # only nodes that could split have drawn
    assert all(drawn[r["path"]] is not None for r in nodes if not r["is_leaf"])


def test_every_pair_of_features_is_drawn_equally_often(spark):
    nodes = spark.range(12000).select(F.col("id").cast("string").alias("path"))
    pairs = nodes.groupBy(T.drawn_features(["path"], 2, 4, 7).alias("pair")).count().collect()
    assert len(pairs) == 6 and all(1800 < r["count"] < 2200 for r in pairs)


def test_compared_classifiers_match_brute_force(spark, data_root, training):
    folder = os.path.join(data_root, "sf0.001")
    folds = {r["sample_id"]: r["fold"] for r in sampling.stratified_folds(learning.training_rows(spark, folder)).collect()}
    training = training.sort_values("sample_id")
    x, y, ids = training[FEATURES].to_numpy(dtype=float), training["label"].to_numpy(), training["sample_id"].to_numpy()
    fold = np.array([folds[i] for i in ids])
    classes = sorted(set(y))
    expected = {}
    for k in (1, 2, 3):
        tx, ty, q = x[fold != k], y[fold != k], x[fold == k]
        nodes, w, b = _grow(tx, ty), np.zeros((len(classes), 4)), np.zeros(len(classes))
        for _ in range(2000):
            e = np.exp((z := tx @ w.T + b) - z.max(1, keepdims=True))
            error = e / e.sum(1, keepdims=True) - (ty[:, None] == np.array(classes))
            w, b = w - 0.0005 * error.T @ tx / len(tx), b - 0.0005 * error.mean(0)
        found = {"tree": [], "softmax": [classes[i] for i in (q @ w.T + b).argmax(1)], "knn": []}
        for row, near in zip(q, _knn_brute(q, ids[fold != k], tx, ty, 5)):
            path = ""
            while nodes[path][0] == "split":
                path += "L" if row[FEATURES.index(nodes[path][1])] <= nodes[path][2] else "R"
            found["tree"].append(nodes[path][1])
            found["knn"].append(sorted(Counter(label for _, label in near).items(), key=lambda c: (-c[1], c[0]))[0][0])
        for model, labels in found.items():
            expected[model, k] = (len(q), int((np.array(labels) == y[fold == k]).sum()))
    got = {(r["model"], r["fold"]): (r["n"], r["correct"]) for r in learning.compare_classifiers(spark, folder).collect()}
    assert got == expected


def test_sampled_start_is_repeatable_and_counts_every_copy(spark):
    rows = [(f"r{i}", float(i), 0.0, 0.0, 0.0) for i in range(40)] + [("copy", 99.0, 0.0, 0.0, 0.0)] * 9000
    df = spark.createDataFrame(rows, "request_id string, " + ", ".join(f"{f} double" for f in FEATURES))
    one = KM.sampled_points(df, FEATURES, 5, 42)
    assert (one == KM.sampled_points(df.repartition(7, "request_id").orderBy(F.desc("request_id")), FEATURES, 5, 42)).all()
    assert (one[:, 0] == 99.0).sum() >= 4  # nearly all rows are copies of one
    assert len(set(KM.sampled_points(df.limit(40), FEATURES, 40, 42)[:, 0])) == 40  # no row is drawn twice


def test_tree_predict_routes_rows(spark, training):
    df = spark.createDataFrame(training)
    tree = T.fit(df, FEATURES, "label")
    pred = T.predict(df, tree, FEATURES).select("label", "predicted").toPandas()
    # rows with a unique feature vector land in a pure leaf of their own label
    assert (pred["label"] == pred["predicted"]).mean() > 0.95


def test_folds_grow_independent_trees(spark, training):
    df = spark.createDataFrame(training).withColumn("model", F.lit(1)).unionByName(
        spark.createDataFrame(training).withColumn("model", F.lit(2)))
    trees = T.fit(df, FEATURES, "label", model_col="model").collect()
    one = sorted((r["path"], r["feature"], r["threshold"], r["label"]) for r in trees if r["model"] == 1)
    two = sorted((r["path"], r["feature"], r["threshold"], r["label"]) for r in trees if r["model"] == 2)
    assert one == two


def _knn_brute(q, t_ids, t_x, t_lab, k):
    out = []
    for row in q:
        d = np.sqrt(((t_x - row) ** 2).sum(axis=1))
        order = sorted(range(len(d)), key=lambda i: (d[i], t_ids[i]))[:k]
        out.append([(int(t_ids[i]), t_lab[i]) for i in order])
    return out


@pytest.mark.parametrize("pack_rows", [1_000_000, 7])
def test_knn_matches_brute_force_with_ties(spark, pack_rows):
    # duplicated training vectors force distance ties, resolved by the lower id
    train = [(i, float(i % 5), float(i % 3), 0.0, 0.0, "Good" if i % 2 else "Bad") for i in range(1, 31)]
    tdf = spark.createDataFrame(train, "sample_id long, light_intensity double, ground_moisture double, "
                                       "wind_intensity double, soil_humidity double, label string")
    queries = [(f"q{i}", float(i % 7) / 2, float(i % 4), 0.5, 0.0) for i in range(20)]
    qdf = spark.createDataFrame(queries, "request_id string, light_intensity double, ground_moisture double, "
                                         "wind_intensity double, soil_humidity double")
    got = knn.knn_search(qdf, knn.training_set(tdf), 5, pack_rows=pack_rows).collect()
    got = {r["request_id"]: [(n["sample_id"], n["label"]) for n in r["neighbours"]] for r in got}
    t_ids = np.array([r[0] for r in train])
    t_x = np.array([r[1:5] for r in train])
    exp = _knn_brute(np.array([q[1:] for q in queries]), t_ids, t_x, [r[5] for r in train], 5)
    assert got == {q[0]: e for q, e in zip(queries, exp)}


def test_logistic_steps_match_numpy(spark, training):
    df = spark.createDataFrame(training).withColumn("y", (F.col("label") == "Bad").cast("int"))
    x = training[FEATURES].to_numpy(dtype=float)
    y = (training["label"] == "Bad").to_numpy(dtype=float)
    w, b = np.zeros(4), 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        w, b = w - 0.0005 * x.T @ (p - y) / len(y), b - 0.0005 * (p - y).mean()
    lw, lb = G.fit(df, FEATURES, "y", 1, 0.0005, 30)
    dw, db = G.descend_distributed(df, FEATURES, "y", 1, 0.0005, 30)
    np.testing.assert_allclose(lw, w, rtol=1e-9)
    np.testing.assert_allclose(dw, w, rtol=1e-9)
    assert lb[0] == pytest.approx(b) and db[0] == pytest.approx(b)


def test_softmax_distributed_equals_local(spark, training):
    mapping = {"Bad": 0, "Good": 1, "Mixed": 2}
    df = spark.createDataFrame(training.assign(y=training["label"].map(mapping)))
    lw, lb = G.fit(df, FEATURES, "y", 3, 0.0005, 10)
    dw, db = G.descend_distributed(df, FEATURES, "y", 3, 0.0005, 10)
    np.testing.assert_allclose(dw, lw, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(db, lb, rtol=1e-9, atol=1e-12)


def test_linear_gram_equals_row_steps(spark, data_root):
    rows = learning._machine_rows(spark, os.path.join(data_root, "sf0.001"))
    pdf = rows.toPandas()
    x = pdf[learning.MACHINE_FEATURES].to_numpy(dtype=float)
    y = pdf["erp"].to_numpy(dtype=float)
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(200):
        e = x @ w + b - y
        w, b = w - 1e-10 * x.T @ e / len(y), b - 1e-10 * e.mean()
    (gw, gb), = L.fit(rows, learning.MACHINE_FEATURES, "erp", 1e-10, 200).values()
    np.testing.assert_allclose(gw, w, rtol=1e-7)
    assert gb == pytest.approx(b, rel=1e-7)


@pytest.mark.parametrize("pack_rows", [1000, 4])
def test_repeated_queries_keep_their_own_neighbours(spark, pack_rows):
    cols = "light_intensity double, ground_moisture double, soil_humidity double, wind_intensity double"
    train = spark.createDataFrame([(i, float(i), 0.0, 0.0, 0.0, "Good") for i in range(20)], f"sample_id long, {cols}, label string")
    queries = spark.createDataFrame([(2.0, 0.0, 0.0, 0.0)] * 3, cols)
    got = knn.knn_search(queries, knn.training_set(train), 5, pack_rows=pack_rows).collect()
    assert [[n["sample_id"] for n in r["neighbours"]] for r in got] == [[2, 1, 3, 0, 4]] * 3


def test_kmeans_matches_numpy_lloyd(spark, training):
    x = training[FEATURES].to_numpy(dtype=float)
    start = x[:3].copy()
    c = start.copy()
    for _ in range(150):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = np.array([x[a == j].mean(axis=0) if (a == j).any() else c[j] for j in range(3)])
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= 1e-9:
            break
    got, _, _, _ = KM.lloyd(spark.createDataFrame(training), FEATURES, start)
    np.testing.assert_allclose(got, c, rtol=1e-9)


@pytest.mark.parametrize("hot", [True, False])
def test_sliced_running_sums_equal_plain_window(spark, monkeypatch, hot):
    rng = np.random.default_rng(3)
    keys = ["hot" if (hot and rng.random() < 0.6) else f"k{int(rng.integers(5))}" for _ in range(400)]
    rows = [(k, float(rng.integers(50)), i, float(rng.normal())) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, t double, id long, v double")
    order = [F.col("t").asc(), F.col("id").asc()]
    plain = {r["id"]: (r["n"], r["s"]) for r in ordered.running_sums(
        df, ["key"], order, F.col("t"), {"n": F.lit(1), "s": F.col("v")}).collect()}
    monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_SLICE", 37)
    sliced = {r["id"]: (r["n"], r["s"]) for r in ordered.running_sums(
        df, ["key"], order, F.col("t"), {"n": F.lit(1), "s": F.col("v")}).collect()}
    assert plain.keys() == sliced.keys()
    for k in plain:
        assert plain[k][0] == sliced[k][0] and plain[k][1] == pytest.approx(sliced[k][1])


def test_mlp_learns_the_classes(spark, data_root):
    out = learning.mlp_multiclass(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert (out["label"] == out["predicted"]).mean() >= 0.85
    binary = learning.mlp_binary(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert (binary["actual"] == binary["predicted"]).mean() >= 0.90
    pos = binary[binary["actual"] == 1]
    assert (pos["predicted"] == 1).mean() >= 0.80


def test_search_tree_rules_out_most_packs_and_loses_no_neighbour(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(c, 1, (4000, 4)) for c in (0, 8)] + [np.full((3000, 4), 3.0)])  # the last are all alike
    train = pd.DataFrame(x, columns=FEATURES).assign(sample_id=draw.permutation(len(x)), label="Good")
    tree = knn.search_tree(spark.createDataFrame(train), FEATURES)
    q = np.concatenate([x[::500], draw.normal(4, 4, (30, 4)), [[np.nan, 0, 0, 0]]])
    at, pack = tree.packs_within_reach(q, 5)
    ids = {r["pack"]: set(r["ids"]) for r in tree.packs.collect()}
    assert sum(map(len, ids.values())) == len(x) and max(map(len, ids.values())) < 1000
    ranked = train.sort_values("sample_id")
    for i in range(len(q) - 1):
        near = set(ranked["sample_id"].to_numpy()[np.argsort(np.sqrt(((ranked[FEATURES].to_numpy() - q[i]) ** 2).sum(1)), kind="stable")[:5]])
        assert near <= set().union(*(ids[p] for p in pack[at == i]))
    assert (at == len(q) - 1).sum() == len(ids)  # nothing is known of a distance that isn't a number
    seen = [sum(len(ids[p]) for p in pack[at == i]) for i in range(22)]
    assert np.median(seen) < len(x) / 3


def test_large_table_is_one_pack_and_queries_of_several_batches_are_answered(spark):
    train = spark.range(100_000).select(F.col("id").alias("sample_id"), F.col("id").cast("double").alias("v"), F.lit("Good").alias("label"))
    tree = knn.search_tree(train, ["v"], knn.SEARCHED_ROWS)
    assert len(tree.names) == 1
    n = 45_000  # more than are looked up at once
    found = knn.knn_search(spark.range(2, n + 2, 1, 1).select("id", (F.col("id") + 0.25).alias("v")), tree, 3, ["v"])
    near = F.transform("neighbours", lambda x: x["sample_id"] - F.col("id"))
    assert found.where(near == F.array(*[F.lit(i).cast("long") for i in (0, 1, -1)])).count() == found.count() == n


def test_most_queries_travel_to_one_pack_and_copies_are_searched_once(spark):
    draw = np.random.default_rng(6)
    train = pd.DataFrame(draw.normal(0, 1, (40_000, 4)), columns=FEATURES).assign(sample_id=range(40_000), label="Good")
    train.loc[1000:4000, FEATURES] = 9.0  # far away, all alike
    rows = knn.without_surplus_copies(spark.createDataFrame(train), 5)
    assert sorted(r["sample_id"] for r in rows.where("sample_id between 1000 and 4000").collect()) == [1000, 1001, 1002, 1003, 1004]
    tree = knn.search_tree(rows, pack_rows=knn.SEARCHED_ROWS)
    at, _ = tree.packs_within_reach(draw.normal(0, 1, (500, 4)), 5)
    assert np.median(np.bincount(at)) == 1


@pytest.mark.parametrize("n", [0, 3, 1000])
def test_leaves_find_the_nearest_rows_with_ties(n):
    draw = np.random.default_rng(7)
    x, q = draw.integers(0, 6, (n, 3)).astype(float), np.append(draw.integers(-2, 9, (200, 3)), [[9999, 0, 0]], axis=0).astype(float)
    distance, place = knn.Leaves(x, 16).nearest(q, 5)
    all_of = np.sqrt(((q[:, None] - x) ** 2).sum(2))
    want = np.argsort(all_of, axis=1, kind="stable")[:, :5]
    assert (place == want).all() and (distance == np.take_along_axis(all_of, want, axis=1)).all()


def test_lookup_is_exact_where_matrix_products_round():
    rng = np.random.default_rng(5)
    for far, unit in ((1e6, 1e-3), (0, 1e-9), (-1e9, 1.0)):
        x, q = (far + unit * rng.integers(0, 12, (n, 3)) for n in (900, 300))
        distance = np.sqrt(sum((q[:, None, j] - x[None, :, j]) ** 2 for j in range(3)))
        want = np.lexsort((np.broadcast_to(np.arange(len(x)), distance.shape), distance))[:, :5]
        found, place = knn.Leaves(x, 16).nearest(q, 5)
        assert (place == want).all() and (found == np.take_along_axis(distance, want, 1)).all()


def test_queries_are_held_against_the_boxes_around_them_only(monkeypatch):
    rng, compared, plain = np.random.default_rng(6), [], knn._box_distances
    monkeypatch.setattr(knn, "_box_distances", lambda q, low, high: compared.append(len(q) * len(low)) or plain(q, low, high))
    leaves = knn.Leaves(rng.random((8192, 2)), 16)
    leaves.nearest(rng.random((5000, 2)), 5)
    assert sum(compared) < 5000 * len(leaves.leaves) / 8


def test_box_distances_do_not_depend_on_how_many_are_computed_at_once(monkeypatch):
    draw = np.random.default_rng(5)
    q, low = draw.normal(size=(50, 4)), draw.normal(size=(9, 4))
    want = knn._box_distances(q, low, low + 0.5)
    monkeypatch.setattr(knn, "CACHED_NUMBERS", 20)
    assert (knn._box_distances(q, low, low + 0.5) == want).all()
    assert want[3, 2] == np.sqrt(sum((v - min(max(v, a), a + 0.5)) ** 2 for v, a in zip(q[3], low[2])))
