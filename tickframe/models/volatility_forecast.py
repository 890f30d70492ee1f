"""Forecast a symbol's daily volatility from its history."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
)

from tickframe.models.learning import ModelResult, linear_predictor, assemble_features
from tickframe.workspace import materialize

MIN_HISTORY_DAYS = 5

# Avoids log(0) on days with no price change.
_VOLATILITY_FLOOR = 0.005
_INPUT_COLUMNS = ("last_day", "last_week", "all_days")


def forecast_volatility(volatility: DataFrame, cutoff: date) -> ModelResult:
    """Forecast volatility for each observed day from ``cutoff`` onward with a model trained on the days before it.

    The model is a heterogeneous autoregression (HAR; Corsi, 2009) of log volatility on its mean over the last day, the
    last five days and all prior days. The log transform keeps rare price jumps from skewing the fit.
    Without training data, the forecast falls back to the running mean, which is reported in ``quality``.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    history_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    history_exprs = {
        "last_day": lag("label").over(symbol_window),
        "last_week": avg("label").over(symbol_window.rowsBetween(-5, -1)),
        "all_days": avg("label").over(history_window),
        "known_days": count("*").over(history_window),
    }
    examples = materialize(
        volatility.selectExpr("symbol", "date", "annualized_volatility AS actual")
        .where(col("actual").isNotNull())
        .withColumn("label", log(col("actual") + _VOLATILITY_FLOOR))
        .withColumns(history_exprs)
    )
    is_before_cutoff = col("date") < lit(cutoff)
    has_history = col("known_days") >= MIN_HISTORY_DAYS
    train_count, median_volatility = (
        examples.where(is_before_cutoff)
        .agg(count_if(has_history), percentile_approx("actual", 0.5))
        .first()
    )
    log_forecast = (
        _fit_har_model(examples.where(is_before_cutoff & has_history))
        if train_count
        else col("all_days")
    )
    forecast = greatest(exp(log_forecast) - _VOLATILITY_FLOOR, lit(0.0))
    predictions = examples.where(~is_before_cutoff & has_history).select(
        "symbol", "date", "actual", forecast.alias("forecast")
    )
    metrics = predictions.agg(
        count("*").alias("examples"),
        avg(F.abs(col("actual") - col("forecast"))).alias("mean_absolute_error"),
        avg(F.abs(col("actual") - lit(median_volatility))).alias(
            "error_of_constant_median"
        ),
    )
    fit_metadata = {
        "model": "autoregression" if train_count else "running mean",
        "training_examples": train_count,
    }
    return ModelResult(predictions, fit_metadata | metrics.first().asDict())


def _fit_har_model(train_df: DataFrame) -> Column:
    """Fit the HAR model and return its log volatility expression. The normal equation solver needs only one pass."""
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        assemble_features(train_df, _INPUT_COLUMNS)
    )
    return linear_predictor(model, _INPUT_COLUMNS)
