"""Multi-class boosted-tree classifiers on MLlib.

MLlib's gradient-boosted trees are binary, so a three-class model is a
one-vs-rest ensemble of boosted-tree classifiers, trained in parallel; each
member is a distributed tree learner over the feature vectors, and scoring
is a projection that picks the class with the highest margin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.evaluation import accuracy, classification_report
from tillroll.operators.split import train_test_split
from tillroll.session import durable, run_dir


def boosted_trees(features: Sequence[str], label: str, max_depth: int = 5,
                  step_size: float = 0.1, max_iter: int = 20, seed: int = 7,
                  parallelism: int = 3) -> Pipeline:
    """Assembler plus one-vs-rest boosted trees predicting ``label`` (0..k-1)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="keep")
    gbt = GBTClassifier(maxDepth=max_depth, stepSize=step_size, maxIter=max_iter, seed=seed)
    ovr = OneVsRest(classifier=gbt, featuresCol="_features", labelCol="_label",
                    predictionCol="_prediction", parallelism=parallelism)
    return Pipeline(stages=[assembler, ovr])


def fit_classifier(train: DataFrame, features: Sequence[str], label: str,
                   **params) -> PipelineModel:
    """Fit on ``train``; the label is cast to double as MLlib expects."""
    data = train.withColumn("_label", F.col(label).cast("double"))
    return boosted_trees(features, label, **params).fit(data)


def predict(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    """Add the predicted class as an int column ``output``."""
    scored = model.transform(df)
    return scored.withColumn(output, F.col("_prediction").cast("int")).drop(
        "_features", "_prediction", "rawPrediction")


def save_model(model: PipelineModel, base: str, name: str) -> str:
    """Save the fitted model into a fresh folder under ``base``; return the path."""
    path = run_dir(base, name)
    model.write().save(path)
    return path


class HoldoutResult:
    """A model fitted on the train split with its predictions and metrics."""

    def __init__(self, model: PipelineModel, predictions: DataFrame,
                 accuracy: DataFrame, report: DataFrame):
        self.model = model
        self.predictions = predictions
        self.accuracy = accuracy
        self.report = report


def holdout_fit(table: DataFrame, key: str, features: Sequence[str], label: str,
                prediction: str, test_size: float, seed: int, **params) -> HoldoutResult:
    """Split ``table`` by a seeded key hash, fit on train, score every row.

    ``accuracy`` has one row per split; ``report`` is the per-class report on
    the test split.  ``table`` should be materialised by the caller, since the
    learner passes over it many times.
    """
    split = train_test_split(table, key, test_size, seed)
    model = fit_classifier(split.filter(F.col("split") == "train"), features, label, **params)
    scored = durable(predict(model, split, prediction))  # read by each report
    return HoldoutResult(
        model, scored,
        accuracy(scored, label, prediction, by=["split"]),
        classification_report(scored.filter(F.col("split") == "test"), label, prediction))
