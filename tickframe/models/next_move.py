"""Predict whether a symbol's next price will be higher."""

from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import col, lead, log, try_divide

from tickframe.functions.numbers import clip
from tickframe.functions.times import time_literal
from tickframe.models.learning import (
    ModelResult,
    evaluate_classifier,
    fit_logistic_regression,
)
from tickframe.operators.series import Series
from tickframe.workspace import materialize


def _model_inputs() -> dict[str, Column]:
    """Build the features. Moves are volatility-scaled so one model fits all symbols, and clipped against bad ticks."""
    price = col("price")
    short_volatility = col("volatility_7d")

    def scale_and_clip(move: Column, scale_col: str = "volatility_30d") -> Column:
        return clip(try_divide(move, scale_col), 4.0)

    return {
        "last_move": scale_and_clip(col("price_change")),
        "recent_move": scale_and_clip(price - col("price_lag_7")),
        "above_short_average": scale_and_clip(price - col("ma_7d"), "volatility_7d"),
        "trend": scale_and_clip(col("ma_7d") - col("ma_30d")),
        "momentum": clip(col("price_momentum_7d"), 5.0),
        # At low volatility the price is more likely to stay on the same tick, which does not count as an increase.
        "unrest": log(short_volatility + 1e-3),
        "relative_unrest": log(short_volatility / price + 1e-5),
        "stood_still": (col("price_change") == 0).cast("double"),
    }


def _next_move_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "went_up": lead("price").over(window) > col("price"),
        "next_at": lead("quoted_at").over(window),
    }


def predict_next_move(features: Series, cutoff: date) -> ModelResult:
    """Score every feature row from ``cutoff`` onward with a model trained only on outcomes known before it."""
    feature_exprs = _model_inputs()
    output_cols = ["quote_id", "symbol", "quoted_at", "went_up"]
    labeled = (
        features.with_columns(feature_exprs)
        .rolling(_next_move_columns, after=1)
        .to_frame()
    )
    examples = materialize(labeled.select(*output_cols, "next_at", *feature_exprs))
    train_df = examples.where(col("next_at") < time_literal(cutoff))
    test_df = examples.where(col("quoted_at") >= time_literal(cutoff))
    probability, fit_metadata = fit_logistic_regression(
        train_df, list(feature_exprs), "went_up"
    )
    predictions = test_df.select(*output_cols, probability.alias("probability"))
    return ModelResult(
        predictions, fit_metadata | evaluate_classifier(predictions, "went_up")
    )
