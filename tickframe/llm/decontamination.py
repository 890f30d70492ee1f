"""Benchmark contamination detection using q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A passage of ``n`` characters that occurs with at most ``e`` edits shares at least ``n + 1 - q * (e + 1)`` of its
q-grams with the document, on ``e + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal
bands, using a sliding window over every offset of an item, and only passages that reach this threshold in a band are
aligned. No occurrence within the maximum edit distance is missed.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.llm.batches import (
    to_code_points,
    decoded,
    map_texts,
    concat_ranges,
    chunk_by_weight,
)
from tickframe.llm.documents import document_key, join_decisions
from tickframe.workspace import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, start: long, end: long, edits: int, coverage: double>>"
)
# Document separator: a lone surrogate, which never appears in decoded text.
_PADDING_CHAR = "\ud800"
_HITS_PER_BATCH = 500_000
_BANDS_PER_BATCH = 10_000


@dataclass(frozen=True)
class LeakRule:
    """Criteria for a leak: a benchmark passage that matches with up to ``error_rate`` edits per character.

    Matching ignores case, punctuation and spacing. A passage is any ``passage_chars`` consecutive characters at any
    offset, any shorter span of ``passage_words`` consecutive words, or an entire item if it is shorter. Text below
    ``least_chars`` is too generic to indicate a leak, so such word spans are extended with the following characters
    and such items are skipped.
    """

    passage_chars: int = 80
    error_rate: float = 0.08
    q: int = 9
    least_chars: int = 30
    passage_words: int = 13

    def __post_init__(self):
        if not self.q <= self.least_chars <= self.passage_chars:
            raise ValueError(
                "q, least_chars and passage_chars must not decrease in this order."
            )
        if self.passage_words < 1:
            raise ValueError("passage_words must be positive.")
        if (
            self.least_shared(np.arange(self.least_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "At this error rate a match need share no q-gram. Lower q."
            )

    def edits(self, num_chars: np.ndarray | int) -> np.ndarray:
        return np.floor(np.multiply(num_chars, self.error_rate) + 1e-9).astype(np.int64)

    def least_shared(self, num_chars: np.ndarray) -> np.ndarray:
        return num_chars + 1 - self.q * (self.edits(num_chars) + 1)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    chars_per_pass: int = 1_000_000,
) -> DataFrame:
    """Return one row per document (identified by ``doc_id`` and ``key``) and leaked ``item_id``.

    ``start`` and ``end`` are zero-based code point offsets spanning all of the item's matches. ``edits`` is the edit
    distance of the best-matching passage, and ``coverage`` is the fraction of the item's passages that matched.

    The benchmark is shipped to the executors, so the documents are never shuffled. At most about ``chars_per_pass``
    benchmark characters are held in memory at once; a larger benchmark takes multiple passes with the same result.

    Null and empty texts on either side match nothing, and long texts are never truncated. Duplicate items count once,
    while duplicate documents produce duplicate rows. Null IDs are preserved. Extra columns are ignored.
    """
    items = materialize(
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    (total_chars,) = items.select(F.sum(length("text"))).first()
    num_passes = math.ceil((total_chars or 1) / chars_per_pass)
    pass_results = []
    for pass_index in range(num_passes):
        shard = [
            tuple(item)
            for item in items.where(
                pmod(xxhash64("item_id"), num_passes) == pass_index
            ).collect()
        ]
        leaks = map_texts("text", partial(_BenchmarkIndex, shard, rule), _LEAKS_SCHEMA)
        document_leaks = documents.select(
            "doc_id", document_key().alias("key"), leaks.alias("leaks")
        )
        pass_results.append(
            materialize(document_leaks.select("doc_id", "key", inline("leaks")))
        )
    return reduce(DataFrame.union, pass_results)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the leaked item count ``n_items``, and the ``leaks``."""
    leak = struct("item_id", "start", "end", "edits", "coverage")
    leaks_by_document = (
        find_leaks(documents, benchmark, rule)
        .groupBy("key")
        .agg(collect_set(leak).alias("leaks"))
    )
    leaks = sort_array(coalesce("leaks", array()))
    return join_decisions(
        documents.select("doc_id", "text"), leaks_by_document, "left"
    ).select(
        "key.doc_id",
        (size(leaks) > 0).alias("contaminated"),
        size(leaks).alias("n_items"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak, preserving all columns."""
    contaminated_keys = find_leaks(documents, benchmark, rule).select("key")
    return join_decisions(documents, contaminated_keys, "left_anti").select("row.*")


class _BenchmarkIndex:
    """A q-gram index over a shard of concatenated benchmark items, with their passages sorted by start offset."""

    def __init__(self, items: list[tuple[int | None, str]], rule: LeakRule):
        self._rule = rule
        self._band = int(rule.edits(rule.passage_chars)) + 1
        self._is_letter = np.char.isalnum(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )
        self._is_letter[ord(_PADDING_CHAR)] = True
        index_by_id: dict[int | None, int] = {}
        item_codes = [np.zeros(0, np.uint32)]
        passages = [np.zeros((3, 0), np.int64)]
        offset = 0
        for item_id, text in items:
            codes = self._normalized(text.casefold() + " ")[0][:-1]
            if len(codes) >= rule.least_chars:
                starts, lengths = self._cut(codes)
                item_index = index_by_id.setdefault(item_id, len(index_by_id))
                passages.append(
                    np.stack(
                        [starts + offset, lengths, np.full(len(starts), item_index)]
                    )
                )
                item_codes.append(codes)
                offset += len(codes)
        self._item_ids = list(index_by_id)
        self._letters = np.concatenate(item_codes)
        self._starts, self._lengths, self._items = np.concatenate(passages, axis=1)
        self._passages_of = np.bincount(self._items).tolist()
        self._needed = rule.least_shared(self._lengths)
        self._least_needed = int(self._needed.min(initial=rule.passage_chars))
        self._slot_bits = min(offset.bit_length() + 5, 23)
        slots = self._slots(self._letters)
        self._offset_at = np.argsort(slots)
        self._slot_sizes = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._slot_starts = (
            np.cumsum(self._slot_sizes, dtype=np.int32) - self._slot_sizes
        )
        self._is_used = self._slot_sizes > 0

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        decoded_texts = list(map(decoded, texts))
        casefolded = [text.casefold() for text in decoded_texts]
        padding = _PADDING_CHAR * (self._rule.passage_chars + 3 * self._band)
        codes, keep_mask = self._normalized(
            padding + padding.join(casefolded) + padding
        )
        doc_starts = np.cumsum(
            [len(padding), *(len(text) + len(padding) for text in casefolded)]
        )
        source_pos = np.flatnonzero(keep_mask)
        matches_by_doc: list[dict] = [{} for _ in texts]
        for passages, first_pos, last_pos, edits in self._matches(codes):
            doc_indices = (
                np.searchsorted(
                    doc_starts, source_pos[(first_pos + last_pos) // 2], "right"
                )
                - 1
            )
            first_pos = source_pos[first_pos] - doc_starts[doc_indices]
            last_pos = source_pos[last_pos] - doc_starts[doc_indices]
            doc_item_keys = doc_indices << 32 | self._items[passages]
            for key in np.unique(doc_item_keys).tolist():
                mask = doc_item_keys == key
                matched_passages, spans = matches_by_doc[key >> 32].setdefault(
                    key & 0xFFFFFFFF, (set(), [])
                )
                matched_passages.update(passages[mask].tolist())
                spans.append(
                    (
                        first_pos[mask].min(),
                        last_pos[mask].max(),
                        int(edits[mask].min()),
                    )
                )
        return [
            list(self._leaks(text, matches)) if matches else []
            for text, matches in zip(decoded_texts, matches_by_doc)
        ]

    def _normalized(self, casefolded: str) -> tuple[np.ndarray, np.ndarray]:
        """Collapse non-alphanumeric runs to one space. Return the code points and a mask of the retained positions."""
        codes = to_code_points(casefolded)
        is_alnum = self._is_letter[codes]
        keep_mask = is_alnum.copy()
        keep_mask[1:] |= is_alnum[:-1]
        return np.where(is_alnum, codes, np.uint32(ord(" ")))[keep_mask], keep_mask

    def _cut(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of an item's passages, sorted by start offset."""
        window_size = min(self._rule.passage_chars, len(codes))
        num_words = self._rule.passage_words
        word_bounds = np.r_[0, np.flatnonzero(codes == ord(" ")) + 1, len(codes) + 1]
        ngram_starts = word_bounds[:-num_words]
        ngram_lengths = np.maximum(
            word_bounds[num_words:] - 1 - ngram_starts, self._rule.least_chars
        )
        is_short = (ngram_lengths < window_size) & (
            ngram_starts + ngram_lengths <= len(codes)
        )
        window_starts = np.arange(len(codes) - window_size + 1)
        starts = np.r_[window_starts, ngram_starts[is_short]]
        lengths = np.r_[
            np.full(len(window_starts), window_size), ngram_lengths[is_short]
        ]
        order = np.argsort(starts)
        return starts[order], lengths[order]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions can only increase counts, so no match is lost."""
        hashes = np.zeros(max(len(codes) - self._rule.q + 1, 0), np.uint32)
        for offset in range(self._rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._slot_bits)

    def _matches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each passage's best alignment per band, if it is within the maximum edit distance.

        Each batch holds arrays of passage indices, first positions, last positions and edit distances.
        """
        slots = self._slots(codes)
        positions = np.flatnonzero(self._is_used[slots])
        for chunk in chunk_by_weight(
            self._slot_sizes[slots[positions]], _HITS_PER_BATCH
        ):
            # Overlap the next chunk enough to fully cover any match that starts in this one.
            chunk_positions = positions[
                chunk.start : chunk.stop + self._rule.passage_chars + self._band
            ]
            for passages, band_starts in self._dense_bands(
                self._hits(chunk_positions, slots[chunk_positions])
            ):
                for start in range(0, len(passages), _BANDS_PER_BATCH):
                    batch = slice(start, start + _BANDS_PER_BATCH)
                    yield self._aligned(codes, passages[batch], band_starts[batch])

    def _hits(self, positions: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return sorted q-gram hits, packed with the band in the high 32 bits and the benchmark offset in the low 32.

        Adjacent bands overlap, so each q-gram is counted in two bands and every alignment fits entirely within one.
        """
        slot_sizes = self._slot_sizes[slots]
        offsets = self._offset_at[concat_ranges(self._slot_starts[slots], slot_sizes)]
        hits = (
            np.repeat(positions, slot_sizes) - offsets
        ) // self._band << 32 | offsets
        return np.sort(np.concatenate([hits, hits - (1 << 32)]))

    def _dense_bands(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages that reach the shared q-gram threshold in a band, with their earliest start in it."""
        max_span = self._rule.passage_chars - self._rule.q
        lookahead = hits[self._least_needed - 1 :]
        anchors = np.flatnonzero(lookahead - hits[: len(lookahead)] <= max_span)
        # A passage is counted from its first hit in the band (its anchor), so it must start after the previous hit.
        lookback = np.where(
            anchors > 0,
            np.minimum(hits[anchors] - hits[anchors - 1] - 1, max_span),
            max_span,
        )
        offsets = hits[anchors] & 0xFFFFFFFF
        first_passages = np.searchsorted(self._starts, offsets - lookback)
        counts = np.searchsorted(self._starts, offsets, "right") - first_passages
        for chunk in chunk_by_weight(counts, _HITS_PER_BATCH):
            passages = concat_ranges(first_passages[chunk], counts[chunk])
            hit_starts = np.repeat(anchors[chunk], counts[chunk])
            bands = hits[hit_starts] >> 32
            starts = self._starts[passages]
            hit_stops = np.searchsorted(
                hits,
                bands << 32 | (starts + self._lengths[passages] - self._rule.q),
                "right",
            )
            meets_threshold = hit_stops - hit_starts >= self._needed[passages]
            yield passages[meets_threshold], (bands * self._band + starts)[
                meets_threshold
            ]

    def _aligned(
        self, codes: np.ndarray, passages: np.ndarray, band_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded edit-distance alignment from the diagonals ``band_starts``, vectorized across passages.

        Each cost is encoded as ``edits * width + start_shift``, where ``start_shift`` counts back from the band's last
        diagonal, so the minimum cost also identifies where the alignment starts.
        """
        width = 2 * self._band
        lengths = self._lengths[passages]
        passage_codes = self._letters.take(
            np.arange(lengths.max())[:, None] + self._starts[passages], mode="clip"
        )
        doc_windows = codes.take(
            np.arange(width + len(passage_codes))[:, None] + band_starts, mode="clip"
        )
        costs = np.repeat(
            np.arange(width, dtype=np.int32)[::-1, None], len(passages), axis=1
        )
        for pos, current_codes in enumerate(passage_codes):
            next_costs = costs + (
                doc_windows[pos : pos + width] != current_codes
            ) * np.int32(width)
            np.minimum(next_costs[:-1], costs[1:] + width, out=next_costs[:-1])
            for lower, upper in pairwise(next_costs):
                np.minimum(upper, lower + width, out=upper)
            np.copyto(costs, next_costs, where=pos < lengths)
        edits, start_shift = np.divmod(costs.min(axis=0), width)
        first_pos = band_starts + width - 1 - start_shift
        last_pos = band_starts + costs.argmin(axis=0) + lengths - 1
        is_match = edits <= self._rule.edits(lengths)
        return (
            passages[is_match],
            first_pos[is_match],
            last_pos[is_match],
            edits[is_match],
        )

    def _leaks(
        self, text: str, matches_by_item: dict[int, tuple[set, list]]
    ) -> Iterator[tuple]:
        """Aggregate matches per item and map offsets to the original text, as case folding can expand characters."""
        is_expanded = len(text.casefold()) > len(text)
        casefolded_ends = (
            np.cumsum([len(char.casefold()) for char in text])
            if is_expanded
            else np.arange(len(text)) + 1
        )
        for item_index, (passages, spans) in matches_by_item.items():
            first_pos, last_pos, edits = zip(*spans)
            first, last = np.searchsorted(
                casefolded_ends[:-1], [min(first_pos), max(last_pos)], "right"
            ).tolist()
            yield self._item_ids[item_index], first, last + 1, min(edits), len(
                passages
            ) / self._passages_of[item_index]
