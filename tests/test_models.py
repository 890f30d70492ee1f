"""Tests for the ML models, evaluated on held-out data."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.building import frame, make_quote_series
from tests.comparing import assert_same_rows, run_sql, to_sorted_tuples
from tickframe import presets
from tickframe.models.next_move import predict_next_move
from tickframe.models.quote_outliers import detect_quote_outliers
from tickframe.models.risk_clusters import PROFILE, assign_risk_clusters
from tickframe.models.volatility_forecast import forecast_volatility
from tickframe.operators.daily import daily_volatility
from tickframe.operators.features import feature_series
from tickframe.operators.quotes import quote_series
from tickframe.queries import models
from tickframe.queries.analytics import DAILY_STATS_SQL, FEATURES_SQL, VOLATILITY_SQL
from tickframe.sources.inputs import Inputs
from tickframe.sources.lake import RUN_LOG

CUTOFF = presets.TRAINING_CUTOFF
PERTURBATION_START = datetime(2025, 3, 20)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_logged_metric(lake, metric_name: str) -> float:
    return float(lake.read(RUN_LOG).first().figures[metric_name])


@pytest.fixture
def tampered_quotes(spark, sample_dir):
    """Return the sample quotes with prices perturbed from PERTURBATION_START onward."""
    perturbed_price = expr(
        f"IF(quoted_at < TIMESTAMP_NTZ '{PERTURBATION_START}', price, price * (1 + quote_id % 5))"
    )
    return Inputs(spark, sample_dir).quotes().withColumn("price", perturbed_price)


def test_next_move_beats_random_baseline_without_lookahead_bias(
    spark, sample_dir, lake, tampered_quotes
):
    predictions_df = presets.next_move_classifier(spark, sample_dir, lake.root)
    labels_sql = f"""
        SELECT quote_id, lead(price) OVER (PARTITION BY symbol ORDER BY quoted_at, quote_id) > price AS went_up
        FROM ({FEATURES_SQL}) QUALIFY quoted_at >= DATE '{CUTOFF}'
    """
    assert_same_rows(
        predictions_df.select("quote_id", "went_up"), run_sql(labels_sql, sample_dir)
    )
    pdf = predictions_df.toArrow().to_pandas()
    labeled = pdf.dropna(subset="went_up")
    assert pdf.probability.between(0, 1).all()
    assert (
        0.54
        <= area_under_roc(labeled.went_up, labeled.probability)
        == pytest.approx(read_logged_metric(lake, "auc"), abs=1e-3)
    )
    assert abs(labeled.probability.mean() - labeled.went_up.mean()) <= 0.1

    def select_unperturbed(df):
        return df.where(f"quoted_at < TIMESTAMP_NTZ '{PERTURBATION_START}'").select(
            "quote_id", "probability"
        )

    assert_same_rows(
        select_unperturbed(
            predict_next_move(feature_series(tampered_quotes), CUTOFF).rows
        ),
        select_unperturbed(predictions_df),
    )


def test_volatility_forecast_beats_median_baseline_without_lookahead_bias(
    spark, sample_dir, lake, tampered_quotes
):
    forecasts_df = presets.volatility_forecast(spark, sample_dir, lake.root)
    actuals_sql = f"SELECT symbol, date, annualized_volatility AS actual FROM ({VOLATILITY_SQL}) WHERE actual IS NOT NULL"
    expected_sql = f"{actuals_sql} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) > 5 AND date >= '{CUTOFF}'"
    assert_same_rows(forecasts_df.drop("forecast"), run_sql(expected_sql, sample_dir))
    pdf = forecasts_df.toArrow().to_pandas()
    median = (
        run_sql(f"{actuals_sql} AND date < '{CUTOFF}'", sample_dir)
        .to_pandas()
        .actual.median()
    )
    mae = (pdf.actual - pdf.forecast).abs().mean()
    assert (pdf.forecast >= 0).all()
    assert (
        pytest.approx(read_logged_metric(lake, "mean_absolute_error"))
        == mae
        <= 0.9 * (pdf.actual - median).abs().mean()
    )

    def select_unperturbed(df):
        return df.where(col("date") <= PERTURBATION_START.date()).drop("actual")

    perturbed_volatility = daily_volatility(quote_series(tampered_quotes))
    assert_same_rows(
        select_unperturbed(forecast_volatility(perturbed_volatility, CUTOFF).rows),
        select_unperturbed(forecasts_df),
    )


@pytest.mark.parametrize(
    ("earlier_days", "model"),
    [(5, "running mean"), (6, "autoregression"), (8, "autoregression")],
)
def test_forecast_fits_small_training_sets_and_reports_fallback_when_empty(
    spark, earlier_days, model
):
    rows = [
        ("ZQVA", CUTOFF - timedelta(days), 0.1 + days / 100)
        for days in range(earlier_days + 1)
    ]
    result = forecast_volatility(
        frame(spark, rows, "symbol string, date date, annualized_volatility double"),
        CUTOFF,
    )
    assert (result.quality["model"], result.quality["training_examples"]) == (
        model,
        earlier_days - 5,
    )
    assert 0.05 < result.rows.first().forecast < 0.2


def test_risk_clusters_are_compact_and_ordered_by_volatility(spark, sample_dir):
    clusters_df = models.symbol_risk_clusters(spark, sample_dir)
    profiles_sql = f"""
        SELECT symbol, avg(annualized_volatility) AS mean_volatility, avg(avg_price) AS mean_price,
            avg(total_volume) AS mean_volume
        FROM ({DAILY_STATS_SQL}) JOIN ({VOLATILITY_SQL}) USING (symbol, date) GROUP BY symbol
        HAVING mean_volatility > 0 AND mean_price > 0 AND mean_volume > 0
    """
    assert_same_rows(clusters_df.drop("cluster"), run_sql(profiles_sql, sample_dir))
    pdf = clusters_df.toArrow().to_pandas()
    log_features = np.log(pdf[list(PROFILE)].to_numpy())
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.stack(
        [scaled_features[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster].sum()
        <= 0.55 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize(
    "volatilities", [[0.3], [0.1, 0.1, 0.5], [0.1] * 50 + [0.1001, 0.2, 9.0]]
)
def test_few_distinct_profiles_get_separate_clusters(spark, volatilities):
    rows = [
        (f"S{i}", volatility, 10.0, 7.0) for i, volatility in enumerate(volatilities)
    ]
    profiles_df = frame(
        spark,
        rows,
        "symbol string, mean_volatility double, mean_price double, mean_volume double",
    )
    distinct_volatilities = sorted(set(volatilities))
    expected = [
        (volatility, distinct_volatilities.index(volatility))
        for volatility in volatilities
    ]
    assert (
        to_sorted_tuples(
            assign_risk_clusters(profiles_df), "mean_volatility", "cluster"
        )
        == expected
    )


def test_distinguishes_injected_bad_ticks_from_jumps_relative_to_symbol_volatility(
    spark,
):
    rng = random.Random(5)
    rows, expected = [], {}
    for symbol_index, (volatility, shock_factor) in enumerate(
        [(0.001, 1.05), (0.004, 0.9), (0.04, 2.0)]
    ):
        first_id = 1000 * symbol_index
        price = 100.0
        prices = []
        for i in range(400):
            price *= np.exp(rng.gauss(0, volatility)) * (
                shock_factor if i == 250 else 1
            )
            prices.append(
                None if i == 101 else price * (shock_factor if i in (100, 399) else 1)
            )
        rows += make_quote_series(
            f"S{symbol_index}", prices, first_id, timedelta(minutes=30)
        )
        expected |= {
            first_id + 100: "bad_tick",
            first_id + 250: "jump",
            first_id + 399: "unconfirmed",
        }
    rows += make_quote_series("FLAT", [5.0] * 50, 8000) + make_quote_series(
        "ONCE", [5.0], 9000
    )
    assert (
        dict(
            to_sorted_tuples(
                detect_quote_outliers(frame(spark, rows, "stock_quotes")),
                "quote_id",
                "kind",
            )
        )
        == expected
    )


def test_ticker_filter_generalizes_to_held_out_words(spark, sample_dir, lake):
    pdf = (
        models.learned_ticker_filter(spark, sample_dir, lake.root).toArrow().to_pandas()
    )
    assert not pdf.duplicated(["community", "post_id", "position", "word"]).any()
    assert not set(pdf.word[pdf.held_out]) & set(pdf.word[~pdf.held_out])
    holdout = pdf[pdf.held_out].dropna(subset="known_ticker")
    assert area_under_roc(holdout.known_ticker, holdout.probability) >= 0.95
    assert (
        0.9
        <= (holdout.is_ticker == holdout.known_ticker).mean()
        == pytest.approx(read_logged_metric(lake, "accuracy"))
    )
