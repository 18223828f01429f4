"""Properties of the queries whose result is not fixed by a formula alone."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsense.operators import profile
from fieldsense.operators import sampling as S
from fieldsense.plans import learning
from fieldsense.schemas import READING_COLUMNS
from fieldsense.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_is_exact_and_depends_only_on_seed_and_id(spark, folder):
    rows = read_table(spark, folder, "training_readings")
    a = {r["sample_id"]: r["part"] for r in learning.train_test_split(spark, folder).collect()}
    n = rows.count()
    assert sum(p == "test" for p in a.values()) == math.ceil(0.2 * n)
    # same split after reshuffling the input and on another partitioning
    shuffled = S.train_test_split(rows.repartition(7, "label").orderBy(F.rand(3)), "sample_id", 0.2, 1234)
    assert {r["sample_id"]: r["part"] for r in shuffled.collect()} == a
    # not the first or last fifth of the ids
    test_ids = sorted(k for k, p in a.items() if p == "test")
    assert test_ids != sorted(a)[: len(test_ids)] and test_ids != sorted(a)[-len(test_ids):]
    other = {r["sample_id"]: r["part"] for r in S.train_test_split(rows, "sample_id", 0.2, 99).collect()}
    assert other != a


def test_folds_partition_each_label(spark, folder):
    folds = learning.stratified_folds(spark, folder).toPandas()
    assert folds["sample_id"].is_unique
    for _, g in folds.groupby("label"):
        sizes = g["fold"].value_counts().sort_index().tolist()
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        # consecutive in id order
        assert g.sort_values("sample_id")["fold"].is_monotonic_increasing


def test_approximate_quartiles_are_close_in_rank(spark, folder):
    approx = {r["column"]: r for r in learning.describe_readings_approx(spark, folder).collect()}
    exact = {r["column"]: r for r in learning.describe_readings(spark, folder).collect()}
    pdf = read_table(spark, folder, "readings").toPandas()
    for c in READING_COLUMNS:
        values = np.sort(pdf[c].dropna().to_numpy())
        n = len(values)
        assert approx[c]["count"] == exact[c]["count"] == n
        assert approx[c]["mean"] == pytest.approx(exact[c]["mean"], rel=1e-9)
        assert approx[c]["std"] == pytest.approx(exact[c]["std"], rel=1e-9)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = approx[c][name]
            ranks = np.nonzero(values == q)[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_kmeans_assignments_match_cluster_sizes(spark, folder):
    sizes = {r["cluster"]: r["n"] for r in learning.kmeans_clusters(spark, folder).collect()}
    assigned = learning.kmeans_assignments(spark, folder).groupBy("cluster").count().collect()
    assert {r["cluster"]: r["count"] for r in assigned} == {k: v for k, v in sizes.items() if v}


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_exact_quantiles_of_odd_distributions(spark, accuracy):
    draw = np.random.default_rng(11)
    columns = {"spread": draw.normal(size=3000) * 10.0 ** draw.integers(-9, 9, 3000), "hot": np.r_[np.full(2000, 7.0), draw.random(900)],
               "two": np.array([1.0, 4.0]), "one": np.array([3.0]), "four": np.array([1.0, 2.0, 2.0, 9.0])}
    long = spark.createDataFrame([(c, float(v)) for c, vs in columns.items() for v in vs], "column string, value double")
    got = {r[0]: list(r[1:]) for r in profile.exact_quantiles(long, [0.25, 0.5, 0.75], accuracy=accuracy).collect()}
    assert got == {c: pytest.approx(list(np.quantile(vs, [0.25, 0.5, 0.75])), rel=1e-12) for c, vs in columns.items()}
