"""Classifiers behind one ``fit`` / ``predict`` interface.

``fit`` trains one model per value of a numeric ``group`` column, all of them
in the same Spark jobs, and ``predict`` asks every row of the model of its own
group. Cross-validation is then one pass for all folds: a row takes part in
the groups of the other folds and is asked of its own.

Training rows need ``sample_id``, the features and ``label``, all non-null.
Ties between labels go to the lowest in string order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsense.models import gradient, tree
from fieldsense.operators import knn


class Classifier(Protocol):
    name: str

    def fit(self, train: DataFrame, features: Sequence[str], group: str) -> Any:
        """One model per value of ``group``."""

    def predict(self, model: Any, rows: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        """``rows`` with the column ``predicted``."""


@dataclass(frozen=True)
class NearestNeighbours:
    """Majority label of the k nearest rows; ties in distance go to the lower ``sample_id``."""

    k: int = 5
    name: str = "knn"

    def fit(self, train: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        return train.select("sample_id", *[F.col(f).cast("double").alias(f) for f in features], "label", group)

    def predict(self, model: DataFrame, rows: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        # each group lies on a plane of its own, farther from the others than any two of its points are apart
        points = model.select(*features).unionByName(rows.select(*features))
        widths = points.agg(*[(F.max(f) - F.min(f)).cast("double") for f in features]).first()
        gap = 2.0 * (1.0 + sum(w or 0.0 for w in widths))
        plane = F.col(group) * F.lit(gap)
        found = knn.knn_search(rows.withColumn("__plane", plane), model.withColumn("__plane", plane), self.k, [*features, "__plane"])
        own = F.filter("neighbours", lambda n: n["distance"] < gap)
        return found.withColumn("predicted", knn.majority_label(F.transform(own, lambda n: n["label"]))).drop("neighbours", "__plane")


@dataclass(frozen=True)
class EntropyTree:
    """Exact entropy tree, see :mod:`fieldsense.models.tree`."""

    max_depth: int = 100
    name: str = "tree"

    def fit(self, train: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        return tree.fit(train, features, "label", model_col=group, max_depth=self.max_depth)

    def predict(self, model: DataFrame, rows: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        return tree.predict(rows, model, features, model_col=group)


@dataclass(frozen=True)
class Softmax:
    """Likeliest class of a softmax regression after a fixed number of full-batch steps from zero."""

    rate: float = 0.0005
    steps: int = 2000
    name: str = "softmax"

    def fit(self, train: DataFrame, features: Sequence[str], group: str) -> tuple[list[str], dict]:
        classes = tree.classes_of(train)
        numbered = train.withColumn("__class", F.array_position(F.lit(classes), F.col("label")) - 1) if classes else \
            train.withColumn("__class", F.lit(0))
        return classes, gradient.fit_groups(numbered, features, "__class", group, max(2, len(classes)), self.rate, self.steps)

    def predict(self, model: tuple[list[str], dict], rows: DataFrame, features: Sequence[str], group: str) -> DataFrame:
        classes, weights = model
        predicted = F.lit(None).cast("string")
        for value, (w, b) in weights.items():
            likeliest = gradient.argmax_index(gradient.softmax_probabilities(features, w[:len(classes)], b[:len(classes)]))
            predicted = F.when(F.col(group) == F.lit(value), F.element_at(F.lit(classes), likeliest + 1)).otherwise(predicted)
        return rows.withColumn("predicted", predicted)


def out_of_fold(rows: DataFrame, classifiers: Sequence[Classifier], features: Sequence[str], k: int, fold: str = "fold") -> DataFrame:
    """Every row predicted by each classifier trained on the other folds (numbered 1 to ``k``).

    One row per classifier and row: ``model``, ``sample_id``, the fold, ``label``, ``predicted``.
    """
    rows = rows.select("sample_id", *features, "label", fold)
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda m: m != F.col(fold))
    train, asked = rows.withColumn("__without", F.explode(others)), rows.withColumn("__without", F.col(fold))
    found = None
    for c in classifiers:
        part = c.predict(c.fit(train, features, "__without"), asked, features, "__without").select(
            F.lit(c.name).alias("model"), "sample_id", fold, "label", "predicted")
        found = part if found is None else found.unionByName(part)
    return found
