"""Dense neural classifiers with MLlib's multilayer perceptron.

Features are standardised (mean and deviation from the training part) and
fed to ``MultilayerPerceptronClassifier`` (sigmoid hidden layers, softmax
output, L-BFGS on distributed gradient sums). A binary model is the same
network with two outputs, which is equivalent to a logistic output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(train: DataFrame, features: Sequence[str], label_index: str, hidden: Sequence[int], n_classes: int,
        seed: int = 7, max_iter: int = 300) -> PipelineModel:
    """Train scaler and network on ``train`` (label as class index 0..n_classes-1)."""
    layers = [len(features), *hidden, n_classes]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="__x", labelCol=label_index, layers=layers, seed=seed,
                                       maxIter=max_iter, predictionCol="__pred", probabilityCol="__prob",
                                       rawPredictionCol="__rawpred"),
    ])
    return pipe.fit(train.withColumn(label_index, F.col(label_index).cast("double")))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``class_index`` (int) and ``probabilities`` (array<double>)."""
    out = model.transform(df)
    return out.withColumn("class_index", F.col("__pred").cast("int")).withColumn(
        "probabilities", vector_to_array("__prob")).drop("__raw", "__x", "__pred", "__prob", "__rawpred")


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
