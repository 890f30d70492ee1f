"""Tests for toxicity scoring and training. All insults and misspellings are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import frame
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpus import documents, edit_distance, prose
from tickframe.llm.lexicon import LexiconAutomaton, max_edit_distance
from tickframe.llm.queries import read_table, toxicity_scores
from tickframe.llm.toxicity import (
    FUZZY_MATCH_ALLOWLIST,
    INSULTS,
    ToxicityModel,
    drop_toxic,
    extract_author_words,
    score_toxicity,
)
from tickframe.llm.toxicity_training import train

LABELS_SCHEMA = "doc_id long, toxic int"


@settings(deadline=None)
@given(
    st.sets(st.text("abé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abéx", max_size=12)),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in [
        *words,
        *(term[1:] for term in terms),
        *("x" + term[:-1] for term in terms),
    ]:
        matches = [
            (edits, term)
            for term in terms
            if (edits := edit_distance(term, word)) <= max_edit_distance(term)
        ]
        assert automaton.match(word) == min(matches, default=None)


def test_stems_match_any_suffix_and_leetspeak_costs_no_edits():
    match = LexiconAutomaton(["grob*", "idiot"]).match
    assert [
        match(word) for word in ("grob", "grobian", "grabian", "1d10t", "1d1t")
    ] == [
        (0, "grob*"),
        (0, "grob*"),
        None,
        (0, "idiot"),
        (1, "idiot"),
    ]


def test_distinguishes_abuse_from_quotation_and_detects_misspellings(spark):
    abusive = [
        "You are an IDIOT.",
        "what a stupd, patheetic l0ser",
        "He said hello. You m*ron!",
        "you looooserrr",
    ]
    benign = [
        'The troll wrote "you stupid idiot" and was banned.',
        "The word moron was a medical term.",
        "Fine.",
    ]
    scores = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(abusive + benign))), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 4 + [False] * 3


def test_detects_long_and_multiline_quotations(spark):
    bodies = [
        f"{prose(1, 2000)} you stupid idiot, don't",
        f"{prose(2, 8)}\nyou stupid idiot\n{prose(3, 8)}",
    ]
    quote_pairs = ['""', "''", "“”", "„“", "‘’", "«»", "»«", ("« ", " »")]
    texts = [
        f"It read {opener}{body}{closer} in full."
        for body in bodies
        for opener, closer in quote_pairs
    ]
    texts += [
        'It read "you stupid\n\n"you idiot" in full.',
        "It read “you “stupid” little idiot” in full.",
    ]
    scored = score_toxicity(documents(spark, enumerate(texts))).selectExpr(
        "hits.context", "score < 0.5"
    )
    assert to_sorted_tuples(scored) == [(["quoted"] * 2, True)] * len(texts)
    assert all(
        extract_author_words(text) == {"it", "read", "in", "full"} for text in texts
    )


def test_abuse_between_quotations_or_unmatched_quotes_is_classified_as_directed(spark):
    texts = [
        f'"{prose(1, 60)}" and you idiot like "this"',
        'A 5" nail, you idiot, not a 6" one',
        '"Never closed\n \nYou idiot, take the 6" one',
        '"Never closed, you idiot, unlike "this"',
        "In the '90s, you idiot,\nit was the dogs' park",
        "»Eins« you idiot »zwei«",
        "“a " * 50_000 + "you idiot" + " b»" * 50_000,
    ]
    scored = score_toxicity(documents(spark, enumerate(texts))).selectExpr(
        "hits.context", "score >= 0.5"
    )
    assert to_sorted_tuples(scored) == [(["directed"], True)] * len(texts)


def test_common_words_one_edit_from_an_insult_are_not_flagged(spark):
    texts = [
        "You can lower your batch size, or take a closer look at your pitch.",
        "As we were discussing, you generate the report and you lose nothing.",
        "Bist du Leser? Wir geben dir einen Termin.",
        "Could you come clooooser?",
    ]
    assert to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(texts))), "hits"
    ) == [([],)] * len(texts)
    assert all(map(LexiconAutomaton(INSULTS).match, FUZZY_MATCH_ALLOWLIST))


def test_hit_offsets_span_matched_words(spark):
    text = "İ😀 “Idiiot” and you, moron"
    (row,) = to_records(score_toxicity(documents(spark, [(1, text)])))
    assert [
        (text[hit["start"] : hit["end"]], hit["term"], hit["edits"], hit["context"])
        for hit in row["hits"]
    ] == [
        ("Idiiot", "idiot", 1, "quoted"),
        ("moron", "moron", 0, "directed"),
    ]


def test_edge_case_rows_are_scored_independently_and_filter_preserves_columns(spark):
    long_text = prose(1, 150_000) + " you idiot"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "you moron"),
            (3, long_text),
            (4, "fine"),
            (4, "fine"),
        ],
    )
    assert [
        score >= 0.5
        for _, score in to_sorted_tuples(score_toxicity(docs), "doc_id", "score")
    ] == [1, 0, 0, 1, 0, 0]
    non_toxic = drop_toxic(docs)
    assert non_toxic.columns == docs.columns
    assert to_sorted_tuples(non_toxic, "doc_id", "hits") == [
        (1, "mine"),
        (2, "mine"),
        (4, "mine"),
        (4, "mine"),
    ]


def test_no_training_examples_return_default_model_and_empty_input_returns_no_scores(
    spark,
):
    assert (
        train(
            documents(spark, [(1, None)]),
            frame(spark, [(1, 1), (None, 1), (2, None)], LABELS_SCHEMA),
        )
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, [])).isEmpty()


def test_training_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    suffixes = "ak ek ik ok uk an en in on un".split()
    texts = [
        f"{prose(seed, 30)} a closer look at a closer gnarf" for seed in range(200)
    ]
    insults = [
        f"zorblat gnarf{rng.choice(suffixes)} gnarf{rng.choice(suffixes)}"
        for _ in range(25)
    ]
    texts += [
        f"{prose(1000 + seed, 30)} {insult}" for seed, insult in enumerate(insults)
    ]
    texts += [f"{prose(5000, 80)} zorblat zorblat copy{i}" for i in range(60)]
    labels = frame(
        spark,
        [(doc_id, int(doc_id >= 200)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train(documents(spark, enumerate(texts)), labels)
    unseen = [
        "zorblatt zorblot",
        "gnarfosh gnarfiest",
        prose(5000, 80),
        "closer closer closer gnarf gnarf gnarf",
    ]
    scores = to_sorted_tuples(
        score_toxicity(documents(spark, enumerate(unseen)), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True, True, False, False]


def test_training_learns_insult_quoted_equally_often_in_clean_documents(spark):
    phrases = [
        "you zorblat",
        'it read "you zorblat" once',
        "what a zorblat",
        "the word zorblat is rude",
    ]
    docs = documents(
        spark,
        [(seed, f"{prose(seed, 40)}. {phrases[seed % 4]}") for seed in range(104)],
    )
    model = train(
        docs, frame(spark, [(seed, 1 - seed % 2) for seed in range(100)], LABELS_SCHEMA)
    )
    scores = to_sorted_tuples(
        score_toxicity(docs.where("doc_id >= 100"), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True, False, True, False]


def test_held_out_predictions_match_labels(spark, sample_dir):
    held_out = toxicity_scores(spark, sample_dir).where("held_out")
    results = to_sorted_tuples(
        held_out.join(read_table(spark, sample_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert results.count((1, 1)) >= 5
    assert sum(label == predicted for label, predicted in results) / len(
        results
    ) == pytest.approx(1, abs=0.03)
