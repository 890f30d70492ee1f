"""Document toxicity scoring using exact and fuzzy lexicon matches, weighted by context."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, least, lit, struct

from tickframe.llm.batches import decoded, map_texts
from tickframe.llm.lexicon import LexiconAutomaton

# Seed lexicon of common English insults. Training adds terms and allowlists those the labels show to be harmless.
INSULTS = """
    asshole bastard bitch cretin degenerate dickhead dimwit disgusting dumbass halfwit idiot imbecile jackass jerk
    loser lowlife moron nitwit pathetic scum scumbag stupid vermin worthless
""".split()
# Harmless English, German, French and Spanish words within the allowed edit distance of a seed term.
FUZZY_MATCH_ALLOWLIST = frozenset("""
    apathetic batch birch boron botch bustard butch closer cretan decelerate degeneracy degenerated digesting
    discussing disguising disputing disrupting distrusting ditch generate hitch idiom itch jackals laser loner looser
    lose loses lover lower mirthless mitch mormon morn morton myron pitch poser regenerate regenerated regenerates
    toothless witch wordless workless worthies worthiest worthiness
    leser losen löser termin
    doser loger louer loyer oser
    bastar bastara bastará coser moro moros toser
    """.split())
# Words that signal reported speech or the mention of a word, in the same languages.
REPORTED_SPEECH_WORDS = frozenset("""
    called calling quote quoted said says slur term word wrote
    genannt nannte sagte schrieb wort zitat
    citation dit mot terme traité écrit
    cita dijo escribió llamó palabra término
    """.split())
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dir euch toi tu vous eres tú usted vosotros".split()
)

CONTEXTS = ("quoted", "reported", "plain", "directed")
WINDOW_WORDS = 5
HITS_SCHEMA = "array<struct<start: long, end: long, term: string, edits: int, context: string, strength: double>>"

_WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$!][^\W_]+)*")
# Maps each quotation mark to the opening marks it can close.
_CLOSING_TO_OPENING_QUOTES = {
    '"': '"',
    "'": "'",
    "”": "“„",
    "“": "„“",
    "„": "",
    "’": "‘",
    "‘": "‚",
    "‚": "",
    "»": "«",
    "«": "»",
}
_QUOTE_OR_BLANK_LINE_PATTERN = re.compile(
    rf"[{''.join(_CLOSING_TO_OPENING_QUOTES)}]|\n[^\S\n]*\n\s*"
)
_ELISION_PATTERN = re.compile(r"(?:\d\ds|em|n|til|tis|twas)\b")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")
_WINDOW_CHARS = 30 * WINDOW_WORDS
_STRENGTH_DECAY_PER_EDIT = 0.85
_SATURATION = 5.0
_WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its scoring weights. The defaults work untrained; use ``toxicity_training.train`` to tune them.

    ``harmless`` is an allowlist of words that never match, regardless of edit distance. ``trust`` scales the strength
    of each term's fuzzy hits. The score is the logistic function of ``bias`` plus the weighted sum of hit strengths
    across ``CONTEXTS``.
    """

    terms: tuple[str, ...] = tuple(INSULTS)
    harmless: frozenset[str] = FUZZY_MATCH_ALLOWLIST
    trust: Mapping[str, float] = field(default_factory=dict)
    bias: float = -4.0
    weights: tuple[float, ...] = (0.2, 0.5, 2.8, 5.5)


def extract_author_words(text: str) -> set[str]:
    """Return the distinct words in a text, excluding quotations and sentences with reported speech."""
    text = _lower_preserving_length(text)
    bounds = [0, *chain.from_iterable(_find_quotation_spans(text)), len(text)]
    unquoted = " ".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    words = set(_WORD_PATTERN.findall(unquoted))
    if REPORTED_SPEECH_WORDS.isdisjoint(words):
        return words
    return set().union(
        *filter(
            REPORTED_SPEECH_WORDS.isdisjoint,
            map(_WORD_PATTERN.findall, _SENTENCE_END_PATTERN.split(unquoted)),
        )
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase text without changing its length. Only the dotted capital I would expand to two code points."""
    return text.replace("İ", "I").lower()


def _find_quotation_spans(text: str) -> list[tuple[int, int]]:
    """Find the outermost quotation spans in a single pass, with no limit on length or line count.

    An unclosed quote is discarded at a blank line, unless the next paragraph continues it with the same opening mark.
    """
    spans, stack, depths, continuation_pos = [], [], Counter(), -1
    for match in _QUOTE_OR_BLANK_LINE_PATTERN.finditer(text):
        mark, (pos, end) = match[0], match.span()
        if mark.isspace():
            stack = [
                (opener, start)
                for opener, start in stack
                if text.startswith(opener, end)
            ][-1:]
            depths, continuation_pos = Counter(opener for opener, _ in stack), (
                end if stack else -1
            )
        elif pos != continuation_pos:
            can_open, can_close = _classify_quote_mark(text, pos)
            if can_close and any(
                depths[opener] for opener in _CLOSING_TO_OPENING_QUOTES[mark]
            ):
                while True:
                    opener, start = stack.pop()
                    depths[opener] -= 1
                    if opener in _CLOSING_TO_OPENING_QUOTES[mark]:
                        break
                while spans and spans[-1][0] > start:
                    spans.pop()
                spans.append((start, end))
            elif can_open:
                stack.append((mark, pos))
                depths[mark] += 1
    return spans


def _classify_quote_mark(text: str, pos: int) -> tuple[bool, bool]:
    """Return ``(can_open, can_close)`` for the quotation mark at ``pos``, based on the adjacent characters."""
    mark = text[pos]
    before = text[pos - 1] if pos else " "
    after = text[pos + 1 : pos + 2] or " "
    if (
        mark in "'’"
        and after.isalnum()
        and (
            before.islower()
            or before.isdigit()
            or _ELISION_PATTERN.match(text, pos + 1)
        )
    ):
        return False, False
    follows_delimiter = before.isspace() or before in ":(["
    is_leading = follows_delimiter and after.isalnum()
    is_trailing = not follows_delimiter and (
        after.isspace() or (before.isalnum() and not after.isalnum())
    )
    if mark in "”’":
        return False, not is_leading
    if mark == "'":
        return not (before.isalnum() or after.isspace()), not after.isalnum()
    return is_leading if mark == "»" else not is_trailing, not is_leading


class _HitFinder:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._automaton = LexiconAutomaton(model.terms)
        self._terms = set(model.terms)
        self._cleared: set[str] = set()

    def __call__(self, texts: list[bytes]) -> list[list[tuple]]:
        if not 0 < len(self._cleared) < _WORD_CACHE_SIZE:
            self._cleared = set(self._model.harmless)
        return [list(self._hits(decoded(text))) for text in texts]

    def _match(self, word: str) -> tuple[int, str] | None:
        """Match a word against the lexicon, retrying with runs of 3+ identical characters collapsed at no edit cost."""
        match = self._automaton.match(word)
        if match or not _REPEATED_CHAR_PATTERN.search(word):
            return match
        collapsed = _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        return (
            None
            if collapsed in self._model.harmless
            else self._automaton.match(collapsed)
        )

    def _hits(self, text: str) -> Iterator[tuple]:
        text = _lower_preserving_length(text)
        candidates = set(_WORD_PATTERN.findall(text)) - self._cleared
        matches = {word: match for word in candidates if (match := self._match(word))}
        self._cleared.update(candidates.difference(matches))
        if not matches:
            return
        quotations = iter(_find_quotation_spans(text))
        quotation = next(quotations, None)
        for word in (
            word for word in _WORD_PATTERN.finditer(text) if word[0] in matches
        ):
            while quotation and quotation[1] <= word.start():
                quotation = next(quotations, None)
            is_quoted = quotation and quotation[0] < word.start()
            edits, term = matches[word[0]]
            strength = (
                1.0
                if word[0] in self._terms
                else self._model.trust.get(term, 1.0) * _STRENGTH_DECAY_PER_EDIT**edits
            )
            yield *word.span(), term, edits, (
                "quoted" if is_quoted else _classify_context(text, *word.span())
            ), strength


def _classify_context(text: str, start: int, end: int) -> str:
    """Classify a hit's context from up to ``WINDOW_WORDS`` words on each side, within the same sentence."""
    before = _SENTENCE_END_PATTERN.split(text[max(start - _WINDOW_CHARS, 0) : start])[
        -1
    ]
    after = _SENTENCE_END_PATTERN.split(text[end : end + _WINDOW_CHARS])[0]
    window = {
        *_WORD_PATTERN.findall(before)[-WINDOW_WORDS:],
        *_WORD_PATTERN.findall(after)[:WINDOW_WORDS],
    }
    if window & REPORTED_SPEECH_WORDS:
        return "reported"
    return "directed" if window & SECOND_PERSON_WORDS else "plain"


def find_lexicon_hits(text: Column | str, model: ToxicityModel) -> Column:
    """Return hits in text order as ``HITS_SCHEMA``. ``start`` and ``end`` are zero-based code point offsets."""
    return map_texts(text, lambda: _HitFinder(model), HITS_SCHEMA)


def context_strength(hits: Column | str, context: str) -> Column:
    """Sum the hit strengths for one context, capped so that quotations alone cannot make a document toxic."""
    context_hits = F.filter(hits, lambda hit: hit.context == context)
    return least(
        aggregate(context_hits, lit(0.0), lambda total, hit: total + hit.strength),
        lit(_SATURATION),
    )


def _compute_score(hits: Column | str, model: ToxicityModel) -> Column:
    weighted_sum = sum(
        context_strength(hits, context) * weight
        for context, weight in zip(CONTEXTS, model.weights)
    )
    return 1 / (1 + math.exp(-model.bias) * exp(-weighted_sum))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` for each row, without a shuffle.

    The score depends only on the full ``text``, so duplicate rows and null ids are scored like any other row.
    Null or empty text has no hits and gets the minimum score. Empty input returns no rows; extra columns are ignored.
    """
    hits_df = documents.select("doc_id", find_lexicon_hits("text", model).alias("hits"))
    return hits_df.select(
        "doc_id", _compute_score("hits", model).alias("score"), "hits"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    hits_df = documents.select(
        struct("*").alias("row"), find_lexicon_hits("text", model).alias("hits")
    )
    return hits_df.where(_compute_score("hits", model) < threshold).select("row.*")
