"""What the supervised models share."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    try_divide,
)

_PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows, with what was fitted and how well it did on the rows that it never learned from."""

    rows: DataFrame
    quality: dict[str, str | float | int | None]


def assemble_features(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, inputs: Sequence[str]
) -> Column:
    """A fitted model's weighted sum as an expression, so that scoring runs in generated code."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(inputs, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_logistic_regression(
    training: DataFrame, inputs: Sequence[str], label: str
) -> tuple[Column, dict]:
    """Fit a logistic regression. Gives the chance that the boolean ``label`` is true, and what to record of the fit.

    Without examples of both classes there is nothing to fit, and the chance is the smoothed share of true labels.
    """
    examples, positives = training.agg(count(label), count_if(label)).first()
    if positives in (0, examples):
        return lit((positives + 1) / (examples + 2)), {
            "model": "constant",
            "training_examples": examples,
        }
    labeled = assemble_features(training, inputs).select(
        "features", col(label).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labeled)
    chance = 1 / (1 + exp(-linear_predictor(model, inputs)))
    return chance, {"model": "logistic regression", "training_examples": examples}


def evaluate_classifier(scored: DataFrame, label: str) -> dict[str, float | int | None]:
    """The area under the ROC curve, the accuracy and the calibration on the rows that have a label.

    The rows are reduced to a fixed number of probability bins first, so they are never sorted.
    """
    truth = col(label)
    probability = col("probability")
    bins = (
        scored.where(truth.isNotNull())
        .groupBy(floor(probability * _PROBABILITY_BINS).alias("bin"))
        .agg(
            count_if(truth).alias("positives"),
            count_if(~truth).alias("negatives"),
            count_if((probability >= 0.5) == truth).alias("correct"),
            F.sum(probability).alias("expected"),
        )
    )
    outranked = F.sum("negatives").over(Window.orderBy("bin")) - col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")

    def share(total: Column) -> Column:
        return try_divide(total, positives + negatives)

    figures = bins.withColumn("wins", col("positives") * outranked).agg(
        coalesce(positives + negatives, lit(0)).alias("examples"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias("auc"),
        share(F.sum("correct")).alias("accuracy"),
        share(F.sum("expected")).alias("mean_probability"),
        share(positives).alias("positive_share"),
    )
    return figures.first().asDict()
