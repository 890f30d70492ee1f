"""Detect licenses that documents mention or include."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    create_map,
    lit,
    sort_array,
    transform,
)

from tickframe.llm.batches import map_texts
from tickframe.llm.license_markup import TemplateAutomaton, tokenize_words
from tickframe.llm.license_templates import SCORES_BY_KIND, TEMPLATES, Template

_SCAN_SCHEMA = "struct<n_words: long, matches: array<struct<start: long, end: long, label: string, kind: string>>>"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the template ``matches`` and a ``score`` for each row, without a shuffle.

    Each match has a ``label``, a ``kind``, and zero-based ``start`` and ``end`` word offsets. The score is the highest
    among the matched kinds, or 0 if nothing matches. A license's opening is reported only where its full terms don't
    match.

    Null or empty text has zero words, and long text is scanned in full. Rows are processed independently, so duplicates
    and null IDs get no special handling. Empty input returns no rows, and extra columns are ignored.
    """
    automaton = TemplateAutomaton([template.markup for template in templates])
    template_keys = [(template.label, template.kind) for template in templates]

    def scan_text(text: bytes) -> tuple:
        words = tokenize_words(text)
        match_ends = {
            (start, template_idx): end
            for template_idx, start, end in automaton.find(words)
        }
        matches = sorted(
            (start, end, *template_keys[template_idx])
            for (start, template_idx), end in match_ends.items()
        )
        redundant_openings = {
            (start, label, "opening")
            for start, _, label, kind in matches
            if kind == "terms"
        }
        return len(words), [
            (start, end, *key)
            for start, end, *key in matches
            if (start, *key) not in redundant_openings
        ]

    scanned = documents.select(
        "doc_id",
        map_texts(
            "text", lambda: lambda texts: list(map(scan_text, texts)), _SCAN_SCHEMA
        ),
    )
    score_map = create_map(
        *(lit(item) for pair in SCORES_BY_KIND.items() for item in pair)
    )
    max_score = array_max(transform("matches", lambda match: score_map[match.kind]))
    return (
        scanned.toDF("doc_id", "scan")
        .select("doc_id", "scan.*")
        .withColumn("score", coalesce(max_score, lit(0.0)))
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches.label)), ",")
