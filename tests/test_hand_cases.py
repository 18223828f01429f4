"""Small cases worked out by hand from the semantics of each operator."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsense import schemas
from fieldsense.models import kmeans as KM
from fieldsense.models import linear as L
from fieldsense.models import tree as T
from fieldsense.operators import actuation as A
from fieldsense.operators import evaluate as E
from fieldsense.operators import hierarchy as H
from fieldsense.operators import knn
from fieldsense.operators import profile as P
from fieldsense.operators import readings as R
from fieldsense.operators import series as S
from fieldsense.plans import classifier
from fieldsense.schemas import READING_COLUMNS
from fieldsense.sources import messages as M
from frames import readings, ts


def test_decode_accepts_quoted_and_bare_numbers(spark):
    # made-up sensor payloads for the test
    rows = [
        (1, "sensors/dev-a/measurement", ts(0), '{"requestId": "r1", "lightIntensity": "5.1", "groundMoisture": 5.1,'
                                                ' "windIntensity": " 2.5 ", "soilHumidity": "1e2"}'),
        (2, "sensors/dev-a/measurement", ts(1), '{"requestId": "r2", "lightIntensity": "abc", "groundMoisture": 1,'
                                                ' "windIntensity": 1, "soilHumidity": 1}'),
        (3, "sensors/dev-b/measurement", ts(2), '{"requestId": "r3", "lightIntensity": "NaN", "groundMoisture": "12,5",'
                                                ' "windIntensity": "1e400", "soilHumidity": 1e400}'),
        (4, "sensors/dev-b/measurement", ts(3), 'PING'),
        (5, "sensors/dev-b/measurement", ts(4), '{"requestId": "r5", "lightIntensity": "5.1'),
        (5, "sensors/dev-b/measurement", ts(4), '{"requestId": "r5", "lightIntensity": "5.1'),
    ]
    df = spark.createDataFrame(rows, schemas.TABLES["sensor_messages"])
    out = {r["topic_offset"]: r for r in M.decode_sensor_messages(df).collect()}
    assert len(out) == 5
    assert (out[1]["light_intensity"], out[1]["ground_moisture"], out[1]["wind_intensity"],
            out[1]["soil_humidity"], out[1]["valid"]) == (5.1, 5.1, 2.5, 100.0, True)
    assert out[1]["device_id"] == "dev-a"
    assert out[2]["light_intensity"] is None and out[2]["ground_moisture"] == 1.0 and not out[2]["valid"]
    assert [out[3][c] for c in schemas.READING_COLUMNS] == [None] * 4
    assert out[4]["request_id"] is None and not out[4]["valid"] and out[4]["reason"]
    assert out[5]["request_id"] is None and not out[5]["valid"]


def test_time_range_is_inclusive(spark):
    df = readings(spark, [(f"r{i}", i, "d", float(i), 1.0, 1.0, 1.0) for i in range(10)])
    got = [r["light_intensity"] for r in R.time_range(df, ts(2), ts(8)).collect()]
    assert got == [2.0, 3.0, 4.0, 5.0, 6.0]
    got = [r["light_intensity"] for r in R.time_range(df, ts(2), ts(3)).collect()]
    assert got == [2.0, 3.0]


def test_threshold_is_inclusive_and_skips_null(spark):
    df = readings(spark, [("a", 0, "d", 4.9, 1.0, 1.0, 1.0), ("b", 1, "d", 5.0, 1.0, 1.0, 1.0),
                          ("c", 2, "d", None, 1.0, 1.0, 1.0)])
    assert [r["light_intensity"] for r in R.threshold_filter(df, 5.0).collect()] == [5.0]


def test_due_actuations_boundary(spark):
    rows = [(1, ts(10), 5000, "GPIO_01", "d", "NEW"), (2, ts(10.001), 5000, "GPIO_01", "d", "NEW"),
            (3, ts(5), 5000, "GPIO_01", "d", "RUNNING")]
    df = spark.createDataFrame(rows, schemas.TABLES["actuations"])
    assert [r["id"] for r in A.due_actuations(df, ts(10)).collect()] == [1]
    moved = {r["id"]: (r["status"], r["dispatched"]) for r in A.dispatch(df, ts(10)).collect()}
    assert moved == {1: ("RUNNING", True), 2: ("NEW", False), 3: ("RUNNING", False)}


def test_walk_equals_following_every_edge(spark):
    # a chain, a bush, an orphan, a ring, a node that is its own parent, and a node listed below two parents
    edges = [(1, None)] + [(i, i - 1) for i in range(2, 40)] + [(100 + i, 1 + i % 7) for i in range(20)]
    edges += [(200, 999), (300, 302), (301, 300), (302, 301), (400, 400), (5, 100)]
    nodes = spark.createDataFrame(edges, "pid long, parent_pid long")

    def follow(path):
        yield tuple(path)
        for child, parent in edges:
            if parent == path[-1] and child not in path:
                yield from follow([*path, child])

    for roots in (None, [(3,), (301,), (10,)]):
        found = H.walk(nodes, roots=roots and spark.createDataFrame(roots, "pid long")).collect()
        expected = [p for r in (roots or [(1,)]) for p in follow(list(r))]
        assert sorted(tuple(r["path"]) for r in found) == sorted(expected)
        assert all((r["root_id"], r["node"], r["depth"]) == (r["path"][0], r["path"][-1], len(r["path"]) - 1) for r in found)


def test_walk_of_a_long_chain(spark):
    n = 3000
    chain = spark.range(n).select(F.col("id").alias("pid"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_pid"))
    assert H.walk(chain).agg(F.count(F.lit(1)), F.max("depth")).first()[:] == (n, n - 1)


def test_half_written_model_is_trained_again(spark, tmp_path):
    cols = ", ".join(f"{c} double" for c in READING_COLUMNS)
    train = spark.createDataFrame([(i, 1.0, 2.0, 3.0, float(i), "Good") for i in range(50)], f"sample_id long, {cols}, label string")
    path = str(tmp_path / "model")
    # rows without a note of their completion, as an interrupted run leaves them
    spark.createDataFrame([(1, [0.0] * 4, "Bad")], classifier.MODEL_SCHEMA).write.parquet(f"{path}/rows-interrupted")
    first = classifier.load_or_train_knn(spark, path, train)
    assert sorted(r["sample_id"] for r in first.collect()) == list(range(50))
    # a complete model stays, whatever the training rows are by then
    assert classifier.load_or_train_knn(spark, path, train.limit(3)).count() == 50
    # other rows in its folder than those that were noted: not this model
    spark.createDataFrame([(1, [0.0] * 4, "Bad")], classifier.MODEL_SCHEMA).write.mode("append").parquet(first.inputFiles()[0].rsplit("/", 1)[0])
    assert classifier.load_or_train_knn(spark, path, train.limit(3)).count() == 3


def test_subtree_walk_preorder(spark):
    nodes = spark.createDataFrame([(1, None, "h", "a", 0), (2, 1, "h", "b", 0), (3, 1, "h", "c", 0),
                                   (4, 2, "h", "d", 0), (9, 8, "h", "orphan", 0)],
                                  schemas.TABLES["process_nodes"])
    out = sorted((r["ord"], r["pid"], r["depth"], r["line"]) for r in H.subtree_listing(nodes).collect())
    assert [(o, p, d) for o, p, d, _ in out] == [(1, 1, 0), (2, 2, 1), (3, 4, 2), (4, 3, 1)]
    assert out[2][3] == "          name: d, pid: [4], state: 0"


def test_error_count_counts_non_200(spark):
    rows = [(ts(0.1), 1.0, "200"), (ts(0.2), 2.0, "201"), (ts(0.3), 3.0, "500"), (ts(0.4), 4.0, None)]
    df = spark.createDataFrame(rows, schemas.TABLES["latency_points"])
    assert [r["errors"] for r in S.error_count(df).collect()] == [3]
    assert [r["requests"] for r in S.request_rate(df).collect()] == [4]


def test_running_mean_alarm(spark):
    rows = [(i + 1, "b", ts(i), t, None, None, None, None, None, None, None) for i, t in enumerate([20, 24, 25, 11])]
    df = spark.createDataFrame([tuple(float(x) if isinstance(x, int) and j == 3 else x for j, x in enumerate(r))
                                for r in rows], schemas.TABLES["board_samples"])
    out = sorted((r["sample_id"], r["running_mean"], r["alarm"])
                 for r in S.running_mean_alarm(df, "temp1", ["board_id"], 22.0).collect())
    assert [(m, a) for _, m, a in out] == [(20.0, False), (22.0, False), (23.0, True), (20.0, False)]


def test_counter_irate_with_reset(spark):
    rows = [(ts(0), "c", "p", "2", 100.0), (ts(10), "c", "p", "2", 130.0), (ts(20), "c", "p", "2", 20.0)]
    df = spark.createDataFrame(rows, schemas.TABLES["counter_samples"])
    out = {r["step_time"]: r["rate"] for r in S.counter_irate(
        df, ["local_cluster", "envoy_http_conn_manager_prefix", "envoy_response_code_class"]).collect()}
    assert out[ts(10).replace(tzinfo=None)] == 3.0
    assert out[ts(20).replace(tzinfo=None)] == 2.0


def test_entropy_and_best_split(spark):
    df = spark.createDataFrame([(1.0, "0"), (2.0, "0"), (3.0, "1"), (4.0, "1")], "x double, label string")
    assert P.label_entropy(df).first()["entropy"] == pytest.approx(1.0)
    cand = T.split_candidates(df, [], ["x"], "label", ["0", "1"])
    best = T.best_of(cand, []).first()
    assert (best["threshold"], best["gain"]) == (2.0, 1.0)


def test_linear_one_step():
    g, b, n = np.array([[5.0, 3.0], [3.0, 2.0]]), np.array([10.0, 6.0]), 2  # x = 1, 2; y = 2, 4
    w = L.descend(g, b, n, 0.1, 1)
    assert w[0] == pytest.approx(0.5) and w[1] == pytest.approx(0.3)


def test_linear_fit_from_table(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    (w, b), = L.fit(df, ["x"], "y", 0.1, 1).values()
    assert (w[0], b) == (pytest.approx(0.5), pytest.approx(0.3))


def test_tree_identical_rows_make_one_leaf(spark):
    df = spark.createDataFrame([(1.0, "0"), (1.0, "1")], "x double, label string")
    tree = T.fit(df, ["x"], "label").collect()
    assert len(tree) == 1 and tree[0]["is_leaf"] and tree[0]["label"] == "0"


def test_kmeans_two_clusters(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (11.0,)], "x double")
    cents, _, counts, _ = KM.lloyd(df, ["x"], np.array([[0.0], [1.0]]))
    assert sorted(cents[:, 0]) == [0.5, 10.5] and sorted(counts) == [2, 2]


def test_vote_ties_go_to_lowest_label(spark):
    df = spark.createDataFrame([(["Good", "Good", "Bad", "Bad", "Mixed"],)], "labels array<string>")
    assert df.select(knn.majority_label(F.col("labels"))).first()[0] == "Bad"


def test_precision_recall_f1_example(spark):
    rows = [(1, 1)] * 50 + [(0, 1)] + [(0, 0)] * 10
    out = E.precision_recall_f1(spark.createDataFrame(rows, "actual int, predicted int")).first()
    assert (out["tp"], out["fp"], out["fn"]) == (50, 1, 0)
    assert (round(out["precision"], 6), out["recall"], round(out["f1"], 6)) == (0.980392, 1.0, 0.990099)


def test_roc_auc_example(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.6), (1, 0.5), (1, 0.9)], "actual int, score double")
    assert E.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.6)], "actual int, score double")
    assert E.roc_auc(one_class).first()["auc"] is None


def test_report_lines_print_null(spark):
    df = readings(spark, [("a", 0, "d", 35.75, 42.0, None, 1.0)])
    line = R.reading_report_lines(df).first()["line"]
    assert line == "Light Intensity:35.75 Ground Moisture: 42.0 Soil Humidity: 1.0 Wind Intensity: null"
