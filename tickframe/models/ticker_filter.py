"""Classify uppercase words as tickers from their context, replacing a manually maintained stop list.

Training is weakly supervised: quoted symbols are positive examples and skipped words are negative examples.
Features describe a word's usage, never its spelling, so the model generalizes to words on neither list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    log,
    ltrim,
    min_by,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tickframe.functions.evaluation import evaluate_once
from tickframe.functions.text import WORD_CHARACTER
from tickframe.models.learning import (
    ModelResult,
    evaluate_classifier,
    fit_logistic_regression,
)
from tickframe.operators.forum import POST_KEY, forum_messages
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize

_CANDIDATE_PATTERN = r"^\$?[A-Z]{2,5}$"
_HOLDOUT_MODULUS = 5
# Pseudocount of neutral observations that shrinks a neighboring token's score toward zero.
_NEIGHBOR_SMOOTHING = 50
_NEIGHBOR_OFFSETS = {"before": -1, "after": 1}


def ticker_filter(
    posts: DataFrame, symbols: DataFrame, skipped_words: DataFrame
) -> ModelResult:
    """Return one row per message and uppercase word without a ``$``, with the ``probability`` that it is a ticker.

    ``posts`` must be deduplicated and contain full messages. ``known_ticker`` is the word's label from the two lists,
    or null. One fifth of the words are ``held_out`` from training and used for evaluation.
    """
    usage = materialize(_extract_word_usage(posts))
    candidates = lookup_join(
        usage.where(col("bare_uses") > 0),
        _compute_word_stats(usage, symbols, skipped_words),
        ["word"],
        POST_KEY,
    )
    is_training = col("known_ticker").isNotNull() & ~col("held_out")
    feature_exprs = _model_inputs()
    examples = materialize(
        _with_neighbor_scores(candidates, candidates.where(is_training)).withColumns(
            feature_exprs
        )
    )
    probability, fit_metadata = fit_logistic_regression(
        examples.where(is_training), list(feature_exprs), "known_ticker"
    )
    predictions = (
        examples.withColumn("probability", probability)
        .withColumn("is_ticker", col("probability") >= 0.5)
        .select(
            *POST_KEY,
            "position",
            "word",
            "probability",
            "is_ticker",
            "known_ticker",
            "held_out",
        )
    )
    return ModelResult(
        predictions,
        fit_metadata
        | evaluate_classifier(predictions.where("held_out"), "known_ticker"),
    )


def _model_inputs() -> dict[str, Column]:
    return {
        "cashtag_in_message": col("tagged_here").cast("double"),
        "cashtag_in_thread": col("tagged_in_thread").cast("double"),
        "cashtag_habit": sqrt("tagged_share"),
        "repeats_in_message": log("bare_uses"),
        "repeats_in_thread": log("echoes"),
        "company": sum(
            coalesce(f"evidence_{side}", lit(0.0)) for side in _NEIGHBOR_OFFSETS
        ),
    }


def _extract_word_usage(posts: DataFrame) -> DataFrame:
    """Compute message-level and thread-level usage statistics for each word of 2 to 5 uppercase letters."""

    def extract_context(token: Column, index: Column) -> Column:
        neighbors = [
            _normalize_token(get("tokens", index + offset)).alias(side)
            for side, offset in _NEIGHBOR_OFFSETS.items()
        ]
        return when(
            token.rlike(_CANDIDATE_PATTERN),
            struct(token.alias("token"), index.alias("index"), *neighbors),
        )

    thread_window = Window.partitionBy(*POST_KEY, "word")
    is_cashtag = col("token").startswith("$")
    return (
        forum_messages(posts)
        .withColumn(
            "tokens",
            evaluate_once(regexp_extract_all("text", lit(rf"\$?{WORD_CHARACTER}+"), 0)),
        )
        .select(
            *POST_KEY,
            "position",
            inline(array_compact(transform("tokens", extract_context))),
        )
        .groupBy(*POST_KEY, "position", ltrim("token", lit("$")).alias("word"))
        .agg(
            count_if(~is_cashtag).alias("bare_uses"),
            bool_or(is_cashtag).alias("tagged_here"),
            *[min_by(side, "index").alias(side) for side in _NEIGHBOR_OFFSETS],
        )
        .withColumns(
            {
                "tagged_in_thread": F.max("tagged_here").over(thread_window),
                "echoes": count("*").over(thread_window),
            }
        )
    )


def _normalize_token(token: Column) -> Column:
    """Normalize a context token. Ticker-like words share a placeholder so the model cannot memorize their names."""
    placeholder = (
        when(token.isNull(), "")
        .when(token.rlike(_CANDIDATE_PATTERN), "CAPITALS")
        .when(token.rlike(r"^\$?[0-9]"), "0")
    )
    return placeholder.otherwise(token)


def _compute_word_stats(
    usage: DataFrame, symbols: DataFrame, skipped_words: DataFrame
) -> DataFrame:
    """Compute each word's cashtag rate and holdout flag, and its label if it is on exactly one of the lists."""
    labels = (
        symbols.select(col("symbol").alias("word"), lit(True).alias("is_symbol"))
        .union(skipped_words.select("ticker", lit(False)))
        .groupBy("word")
        .agg(
            when(F.min("is_symbol") == F.max("is_symbol"), F.max("is_symbol")).alias(
                "known_ticker"
            )
        )
    )
    cashtag_rates = usage.groupBy("word").agg(
        avg(col("tagged_here").cast("double")).alias("tagged_share")
    )
    return cashtag_rates.join(labels, "word", "left").withColumn(
        "held_out", xxhash64("word") % _HOLDOUT_MODULUS == 0
    )


def _with_neighbor_scores(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Target-encode each neighboring token as its smoothed ticker rate in the training data minus the base rate."""
    is_ticker = col("known_ticker").cast("double")
    base_rate = train_df.agg(avg(is_ticker)).first()[0] or 0.0
    score = F.sum(is_ticker - base_rate) / (count("*") + _NEIGHBOR_SMOOTHING)
    for side in _NEIGHBOR_OFFSETS:
        neighbor_scores = train_df.groupBy(side).agg(score.alias(f"evidence_{side}"))
        df = lookup_join(df, neighbor_scores, [side], POST_KEY, "left")
    return df
