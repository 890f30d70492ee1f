"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score hits words size copies target fingerprint line lines shard offset host path rule".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 9)))
        for _ in range(num_words)
    )


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = ascii_lowercase
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        replacement, num_deleted = rng.choice(
            [(rng.choice(alphabet), 0), (rng.choice(alphabet), 1), ("", 1)]
        )
        text = text[:position] + replacement + text[position + num_deleted :]
    return text


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere`` is set."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[index] + (pattern_char != text_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus columns that test for name collisions."""
    return with_conflicting_columns(
        frame(spark, list(rows), "doc_id long, text string, source string")
    )


def brute_force_components(items: Sequence[Hashable], are_linked: Callable) -> dict:
    """Map each item to the first item in its connected component by comparing all pairs."""
    labels = {item: index for index, item in enumerate(items)}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and are_linked(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                item: min_label if label == max_label else label
                for item, label in labels.items()
            }
    return {item: items[label] for item, label in labels.items()}


def partition(labeled_items: Iterable[tuple]) -> set[frozenset]:
    """Group ``(item, label)`` pairs by label and return the groups with at least two items."""
    groups: dict = {}
    for item, label in labeled_items:
        groups.setdefault(label, set()).add(item)
    return {frozenset(group) for group in groups.values() if len(group) > 1}
