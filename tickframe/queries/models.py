"""Machine learning queries. Models evaluated on held-out data record their metrics in the lake's run log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickframe.models import momentum
from tickframe.models.learning import ModelResult
from tickframe.models.next_move import predict_next_move
from tickframe.models.peers import find_correlated_peers, daily_returns
from tickframe.models.quote_outliers import detect_quote_outliers
from tickframe.models.risk_clusters import assign_risk_clusters, build_symbol_profiles
from tickframe.models.ticker_filter import ticker_filter
from tickframe.models.volatility_forecast import forecast_volatility
from tickframe.operators.forum import latest_post_versions
from tickframe.queries.analytics import FEATURES_SQL
from tickframe.sources.analytics import open_analytics
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import Lake
from tickframe.sources.scans import Scans


def _record_model_result(lake: Lake, model_name: str, result: ModelResult) -> DataFrame:
    lake.record(model_name, **result.quality)
    return result.rows


def next_move_classifier(
    spark: SparkSession, data_dir: str, output_root: str | None = None, *, cutoff: date
) -> DataFrame:
    """Predict whether a symbol's next price is higher, training on rows before ``cutoff`` and scoring the rest."""
    result = predict_next_move(open_analytics(spark, data_dir).feature_series(), cutoff)
    return _record_model_result(Lake.open(spark, output_root), "next_move", result)


def volatility_forecast(
    spark: SparkSession, data_dir: str, output_root: str | None = None, *, cutoff: date
) -> DataFrame:
    """Forecast daily volatility from a symbol's history, training on days before ``cutoff`` and scoring the rest."""
    result = forecast_volatility(open_analytics(spark, data_dir).volatility(), cutoff)
    return _record_model_result(
        Lake.open(spark, output_root), "volatility_forecast", result
    )


MOMENTUM_MODELS_SQL = f"""
SELECT symbol, count(*) AS examples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    corr(x, y) ** 2 AS r_squared
FROM (
    SELECT symbol, price_momentum_7d AS x,
        (lead(price) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) / price - 1) * 100 AS y
    FROM ({FEATURES_SQL})
) WHERE y IS NOT NULL GROUP BY symbol HAVING count(*) >= 30 AND var_samp(x) > 1e-12 AND var_samp(y) > 1e-12
"""


def momentum_models(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Fit a linear regression of the next return on momentum for each symbol."""
    return momentum.fit_momentum_models(
        open_analytics(spark, data_dir, lake_root).feature_series()
    )


def symbol_risk_clusters(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster symbols by volatility, price and volume, as an alternative to fixed risk labels."""
    analytics = open_analytics(spark, data_dir, lake_root)
    return assign_risk_clusters(
        build_symbol_profiles(analytics.daily_stats(), analytics.volatility()), clusters
    )


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a peer with highly correlated daily returns for each symbol, to identify redundant watchlist entries."""
    return find_correlated_peers(daily_returns(Inputs(spark, data_dir).quotes()))


def learned_quote_outliers(
    spark: SparkSession, data_dir: str, min_score: float = 6.0
) -> DataFrame:
    """Flag outliers relative to each symbol's typical price moves and classify them as bad ticks or real jumps."""
    return detect_quote_outliers(Inputs(spark, data_dir).quotes(), min_score)


def learned_ticker_filter(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Train a classifier to predict from context whether each uppercase word in a message is a ticker."""
    inputs = Inputs(spark, data_dir)
    posts = latest_post_versions(Scans.of(inputs).posts_with_text())
    result = ticker_filter(posts, inputs.quotes(), inputs.skipped_words())
    return _record_model_result(Lake.open(spark, output_root), "ticker_filter", result)
