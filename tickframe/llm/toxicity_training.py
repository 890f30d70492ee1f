"""Train a toxicity lexicon and per-context weights from labeled documents."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from tickframe.llm.batches import (
    TextFunction,
    decoded,
    map_texts,
    splitmix64_finalize,
    limit_arrow_batch_size,
)
from tickframe.llm.lexicon import STEM_WILDCARD, LexiconAutomaton
from tickframe.llm.simhash import shingle_hashes
from tickframe.llm.toxicity import (
    CONTEXTS,
    ToxicityModel,
    context_strength,
    find_lexicon_hits,
    extract_author_words,
)
from tickframe.operators.lookup import lookup_join
from tickframe.session import get_shuffle_partitions
from tickframe.workspace import materialize, scratch_scope

STEM_LENGTHS = (4, 5, 6)

# Minimum toxicity odds ratios relative to the base rate. Stems need a higher ratio as they also match unseen words.
_WORD_ODDS, _STEM_ODDS = 4, 20
_WORDS_PER_STEM = 3
_FAMILY_MARKS, _AGREEING_MARKS = 16, 6


def train(
    documents: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 200_000,
    max_words: int = 50_000,
) -> ToxicityModel:
    """Train a model from ``base_model`` using ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Uses at most ``max_examples`` labeled documents, sampled by id hash, and adds at most ``max_words`` terms and
    ``max_words`` allowlist entries. These limits bound all data that is broadcast or collected.
    Labels with a null id or value are ignored, and documents with conflicting labels are treated as toxic.
    Returns ``base_model`` if there are no labeled words.
    """
    with scratch_scope(documents.sparkSession), limit_arrow_batch_size(
        documents.sparkSession
    ):
        return _fit_model(
            base_model,
            _with_example_weights(_sample_examples(documents, labels, max_examples)),
            max_words,
        )


def _fit_model(
    base_model: ToxicityModel, examples: DataFrame, max_words: int
) -> ToxicityModel:
    vocabulary_df = materialize(_compute_word_counts(examples))
    toxic_total, clean_total, vocab_size = vocabulary_df.select(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not vocab_size:
        return base_model
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    terms_df = _select_predictive_terms(
        vocabulary_df, base_rate, math.log(vocab_size)
    ).limit(max_words)
    terms = {row.term for row in terms_df.collect()}
    model = _update_lexicon(base_model, terms, vocabulary_df, base_rate, max_words)
    return _calibrate_model(model, examples)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels_df = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sample_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    labeled_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    repartitioned_df = labeled_df.repartition(
        get_shuffle_partitions(documents.sparkSession), "doc_id"
    )
    return materialize(
        repartitioned_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _with_example_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column so that each cluster of near-duplicates counts as one document.

    Otherwise, every rare word in a heavily duplicated toxic page would look like an insult. Near-duplicates share
    most of their MinHash values, whereas documents with only a line in common share few.
    """
    signatures_df = examples.select(
        "doc_id",
        "toxic",
        map_texts("text", lambda: _compute_minhash_signatures, "array<long>").alias(
            "marks"
        ),
    )
    minhashes_df = signatures_df.select(
        "doc_id", "toxic", posexplode("marks").alias("mark_no", "mark")
    )
    counts_df = minhashes_df.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("toxic", "mark_no", "mark"))
    )
    cluster_size = sort_array(collect_list("sharers"), asc=False)[_AGREEING_MARKS - 1]
    weights_df = materialize(
        counts_df.groupBy("doc_id").agg((1 / cluster_size).alias("weight"))
    )
    return examples.join(broadcast(weights_df), "doc_id")


def _compute_minhash_signatures(texts: list[bytes]) -> list[np.ndarray]:
    multipliers = splitmix64_finalize(np.arange(1, _FAMILY_MARKS + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)
    permuted = (
        (multipliers * shingle_hashes(text, 4)).view(np.int64) for text in texts
    )
    return [hashes.min(axis=1, initial=np.iinfo(np.int64).max) for hashes in permuted]


def _extract_word_lists(texts: list[bytes]) -> list[list[str]]:
    return [list(extract_author_words(decoded(text))) for text in texts]


def _compute_word_counts(examples: DataFrame) -> DataFrame:
    """Compute the weighted ``toxic`` and ``clean`` document frequencies of each ``word``."""
    word_lists_df = examples.select(
        "toxic",
        "weight",
        map_texts("text", lambda: _extract_word_lists, "array<string>").alias("words"),
    )
    by_word = word_lists_df.select(
        "toxic", "weight", explode("words").alias("word")
    ).groupBy("word")
    return by_word.agg(
        expr("sum(weight * toxic) AS toxic"), expr("sum(weight * (1 - toxic)) AS clean")
    )


def _select_predictive_terms(
    vocabulary: DataFrame, base_rate: float, min_llr: float
) -> DataFrame:
    """Select words and stems significantly associated with toxicity, by descending log-likelihood ratio (LLR).

    Each term is tested against words with the same two-letter prefix, so that a language or jargon with few clean
    examples is not mistaken for abuse. A harmless word counts against its stem at most once, regardless of its
    frequency, because it will be allowlisted.
    """
    totals = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    ]
    toxic, clean = col("toxic"), col("clean")
    scaled_counts = [
        (col(name) / greatest(clean, lit(1))).alias(name) for name in ("toxic", "clean")
    ]
    stems_df = (
        vocabulary.select(
            explode(array_compact(array(*stems))).alias("term"), *scaled_counts
        )
        .groupBy("term")
        .agg(*totals, count_if(toxic > 0).alias("words"))
        .where(col("words") >= _WORDS_PER_STEM)
        .select("term", "toxic", "clean", lit(_STEM_ODDS).alias("odds"))
    )
    candidates_df = materialize(
        stems_df.union(vocabulary.select("word", "toxic", "clean", lit(_WORD_ODDS)))
        .where(toxic * (1 - base_rate) >= col("odds") * clean * base_rate)
        .where(_log_likelihood_ratio(lit(base_rate)) >= min_llr)
        .withColumn("initials", left("term", lit(2)))
    )
    prefix_counts_df = (
        vocabulary.groupBy(left("word", lit(2)))
        .agg(*totals)
        .toDF("initials", "peer_toxic", "peer_clean")
    )
    other_toxic = col("peer_toxic") - toxic
    other_clean = col("peer_clean") - clean
    prefix_rate = (other_toxic + 100 * base_rate) / (other_toxic + other_clean + 100)
    # Cap the expected rate so that toxic terms that make up a whole prefix group do not mask each other.
    llr = _log_likelihood_ratio(
        least(greatest(prefix_rate, lit(base_rate)), lit(math.sqrt(base_rate)))
    )
    scored_df = lookup_join(
        candidates_df, prefix_counts_df, ["initials"], ["term"]
    ).withColumn("evidence", F.round(llr, 6))
    return scored_df.where(col("evidence") >= min_llr).orderBy(desc("evidence"), "term")


def _log_likelihood_ratio(expected_rate: Column) -> Column:
    """Compute the log-likelihood ratio of the ``toxic`` and ``clean`` counts under the observed vs. expected rate."""
    total = col("toxic") + col("clean")
    classes = ((col("toxic"), expected_rate), (col("clean"), 1 - expected_rate))
    return sum(
        when(count > 0, count * log(count / total / rate)).otherwise(0)
        for count, rate in classes
    )


def _update_lexicon(
    base_model: ToxicityModel,
    learned_terms: set[str],
    vocabulary: DataFrame,
    base_rate: float,
    limit: int,
) -> ToxicityModel:
    """Add ``learned_terms``, allowlist harmless words that match a term, and estimate fuzzy match precision per term.

    Words seen in only one document are a proxy for unseen words, so they determine each term's ``trust``.
    """
    terms = tuple(sorted({*base_model.terms, *learned_terms}))

    def build_matcher() -> TextFunction:
        automaton = LexiconAutomaton(terms)
        term_set = set(terms)

        def match_word(word: str) -> tuple | None:
            match = word not in learned_terms and automaton.match(word)
            return (match[1], word in term_set) if match else None

        return lambda words: [match_word(decoded(word)) for word in words]

    matches_df = vocabulary.withColumn(
        "near",
        map_texts("word", build_matcher, "struct<term: string, is_listed: boolean>"),
    )
    matches_df = materialize(
        matches_df.select("word", "toxic", "clean", "near.*").where("term IS NOT NULL")
    )
    toxic, clean = col("toxic"), col("clean")
    is_neutral = (clean >= 3) & (toxic <= 1.25 * base_rate * (toxic + clean))
    allowlist_df = matches_df.where(
        when(col("is_listed"), is_neutral).otherwise(clean > toxic)
    )
    allowlist = {
        row.word
        for row in allowlist_df.orderBy(desc("clean"), "word").limit(limit).collect()
    }
    rare_by_term = matches_df.where(~col("is_listed") & (toxic + clean < 1.5)).groupBy(
        "term"
    )
    trust_rows = rare_by_term.agg(
        F.round((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 1), 6)
    ).collect()
    allowlist = (base_model.harmless - learned_terms) | allowlist
    return replace(
        base_model,
        terms=terms,
        harmless=allowlist,
        trust={**base_model.trust, **dict(trust_rows)},
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the bias and weights by logistic regression. A context with no examples keeps its prior weight."""
    hits_df = examples.select(
        "toxic", "weight", find_lexicon_hits("text", model).alias("hits")
    )
    strengths = [
        F.round(context_strength("hits", context), 1).alias(context)
        for context in CONTEXTS
    ]
    training_df = (
        hits_df.select(*strengths, "toxic", "weight")
        .groupBy(*CONTEXTS, "toxic")
        .agg(F.round(F.sum("weight"), 6))
    )
    *features, labels, weights = np.array(sorted(training_df.collect()), float).T
    features = np.array([np.ones_like(labels), *features])
    prior = np.array([model.bias, *model.weights])
    coefficients = np.zeros_like(prior)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-coefficients @ features))
        gradient = features @ (weights * (probabilities - labels)) + (
            coefficients - prior
        )
        hessian = features * (
            weights * probabilities * (1 - probabilities)
        ) @ features.T + np.eye(len(prior))
        coefficients -= np.linalg.solve(hessian, gradient)
    return replace(
        model,
        bias=coefficients[0].item(),
        weights=tuple(np.maximum(coefficients[1:], 0).tolist()),
    )
