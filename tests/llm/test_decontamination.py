import random

import pytest

from tests.building import frame
from tests.comparing import to_records, to_sorted_tuples
from tests.llm.corpus import documents, edit_distance, apply_random_edits, prose
from tickframe.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tickframe.llm.queries import benchmark_leaks, read_table

BENCHMARK_SCHEMA = "item_id long, text string"


def test_candidate_filter_keeps_all_brute_force_matches(spark):
    rng = random.Random(4)

    def make_random_text(length: int) -> str:
        return "".join(rng.choices("acgt", k=length))

    items = [make_random_text(length) for length in (30, 39, 40, 47, 50)]
    copies = [
        apply_random_edits(rng.choice(items), rng.randint(0, 9), rng, "acgt")
        for _ in range(200)
    ]
    texts = [
        make_random_text(rng.choice([0, 30]))
        + copy
        + make_random_text(rng.randrange(9))
        for copy in copies
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := edit_distance(item, text, anywhere=True)) <= len(item) // 10
    ]
    rule = LeakRule(passage_chars=50, error_rate=0.1, q=7)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        frame(spark, list(enumerate(items)), BENCHMARK_SCHEMA),
        rule,
        100,
    )
    assert 50 < len(expected) < 190
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id", "edits") == expected


def test_finds_80_char_and_13_word_excerpts_at_every_offset(spark):
    item = prose(7, 30)
    words = [word[:3] for word in prose(8, 50).split()]
    excerpts = [(0, item[start : start + 80]) for start in range(len(item) - 79)]
    excerpts += [
        (1, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
    ]
    texts = [f"{prose(9, 10)} {excerpt} {prose(10, 10)}" for _, excerpt in excerpts]
    docs_df = documents(spark, enumerate([*texts, " ".join(words[5:15])]))
    benchmark_df = frame(spark, [(0, item), (1, " ".join(words))], BENCHMARK_SCHEMA)
    expected = [(doc_id, item_id, 0) for doc_id, (item_id, _) in enumerate(excerpts)]
    assert (
        to_sorted_tuples(
            find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "edits"
        )
        == expected
    )
    assert to_sorted_tuples(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (len(texts),)
    ]


def test_edited_excerpts_match_brute_force_passage_alignment(spark):
    # The benchmark item and its edited excerpts are synthetic.
    rng = random.Random(5)
    words = ["".join(rng.choices("acgt", k=rng.randint(2, 5))) for _ in range(17)]
    item = " ".join(words)
    ngrams = [" ".join(words[start : start + 8]) for start in range(len(words) - 7)]
    passages = [item[start : start + 40] for start in range(len(item) - 39)] + [
        ngram for ngram in ngrams if len(ngram) < 40
    ]
    excerpts = [
        item[start : start + rng.randint(30, 55)]
        for start in range(len(item) - 30)
        for _ in range(2)
    ]
    texts = [
        " ".join(
            f"x{apply_random_edits(text, rng.randint(0, 6), rng, 'acgt')}x".split()
        )
        for text in excerpts
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        distances = [
            (edit_distance(passage, text, anywhere=True), len(passage) // 10)
            for passage in passages
        ]
        if match_distances := [
            edits for edits, max_edits in distances if edits <= max_edits
        ]:
            expected.append(
                (doc_id, min(match_distances), len(match_distances) / len(passages))
            )
    rule = LeakRule(
        passage_chars=40, error_rate=0.1, q=6, least_chars=20, passage_words=8
    )
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        frame(spark, [(0, item)], BENCHMARK_SCHEMA),
        rule,
    )
    assert 20 < len(expected) < len(texts)
    assert to_sorted_tuples(leaks_df, "doc_id", "edits", "coverage") == expected


def test_locates_reformatted_and_partial_copies(spark):
    item = "Die Straße: " + prose(1, 60)
    reformatted = item.upper().replace(" ", " ,\n ")
    texts = [
        "ßß😀 " * 20 + reformatted + " " + prose(2, 50),
        prose(3, 20) + " " + item[100:230],
        item[:50],
        item[50:100],
    ]
    benchmark_df = frame(spark, [(7, item)], BENCHMARK_SCHEMA)
    leaks = to_records(
        find_leaks(documents(spark, enumerate(texts)).coalesce(1), benchmark_df)
    )
    full_match, partial_match = sorted(leaks, key=lambda leak: leak["doc_id"])
    assert (
        texts[0][full_match["start"] : full_match["end"]],
        full_match["edits"],
        full_match["coverage"],
    ) == (reformatted, 0, 1)
    assert partial_match["doc_id"] == 1 and partial_match["coverage"] < 0.3


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = prose(5, 20)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "yes"),
        (5, "a" * 99),
    ]
    benchmark_df = frame(spark, items, BENCHMARK_SCHEMA)
    long_text = prose(6, 150_000) + " " + item
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, "yes"),
        (3, item),
        (None, long_text),
        (4, "a" * 20_000),
    ]
    docs_df = documents(spark, rows)
    match_counts = to_sorted_tuples(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "n_items"
    )
    assert match_counts == [(None, 2), (1, 0), (2, 0), (3, 0), (3, 0), (3, 2), (4, 1)]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert to_sorted_tuples(clean_df, "doc_id", "text") == rows[:4]


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, prose(1, 30))]), frame(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), frame(spark, [(1, prose(1, 30))], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_rejects_rule_when_qgram_lemma_gives_no_bound():
    with pytest.raises(ValueError, match="Lower q"):
        LeakRule(error_rate=0.2)


def test_flags_exactly_the_contaminated_documents_in_generated_data(spark, sample_dir):
    items = [
        text.upper()
        for (text,) in to_sorted_tuples(
            read_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = to_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in texts
    ]
    assert (
        to_sorted_tuples(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
