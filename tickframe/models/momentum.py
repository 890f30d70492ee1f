"""Per-symbol linear regression of the next return on momentum."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    lead,
    least,
    try_divide,
    var_samp,
)

from tickframe.operators.series import Series

_MIN_VARIANCE = 1e-12


def fit_momentum_models(features: Series, min_examples: int = 30) -> DataFrame:
    """Fit ordinary least squares per symbol, using moments that support map-side partial aggregation."""
    x = col("price_momentum_7d")
    y = col("next_return")
    return (
        features.rolling(
            lambda window: {"next_price": lead("price").over(window)}, after=1
        )
        .to_frame()
        .withColumn("next_return", (try_divide("next_price", "price") - 1) * 100)
        .where(y.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("examples"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            var_samp(x).alias("variance_x"),
            var_samp(y).alias("variance_y"),
            covar_samp(x, y).alias("covariance"),
        )
        .where(
            (col("examples") >= min_examples)
            & (least("variance_x", "variance_y") > _MIN_VARIANCE)
        )
        .withColumn("slope", col("covariance") / col("variance_x"))
        .selectExpr(
            "symbol",
            "examples",
            "slope",
            "mean_y - slope * mean_x AS intercept",
            "slope * covariance / variance_y AS r_squared",
        )
    )
