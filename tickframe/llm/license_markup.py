"""Compile templates with optional and replaceable regions into a single word-level automaton.

The markup is based on that of the SPDX license list:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, and can be nested;
- ``<<var;match="one|the other">>`` matches one of the given alternatives;
- ``<<var;name="holder";words="1,12">>`` matches any 1 to 12 words.

All other words are required and must appear in exact sequence. Case and punctuation are ignored.
"""

import re
from collections.abc import Iterator, Sequence

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="([^"]*)"')
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_ANY_WORD, _NO_WORD = b"*", b""


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that matches all templates in a single pass over a text's words."""

    def __init__(self, templates: Sequence[str]):
        self._edges: list[dict[bytes, list[int]]] = [{}]
        self._accepting: dict[int, int] = {}
        self._anchors: set[bytes] = set()
        for template_idx, markup in enumerate(templates):
            self._accepting[self._compile(markup)] = template_idx
        self._closures = [self._closure(state) for state in range(len(self._edges))]
        self._openers = {
            word for state in self._closures[0] for word in self._edges[state]
        }

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the template index, start and exclusive end of each template's longest match at each end position."""
        if self._anchors.isdisjoint(words):
            return
        active_states: dict[int, int] = {}
        for idx, word in enumerate(words):
            if word in self._openers or _ANY_WORD in self._openers:
                active_states = dict.fromkeys(self._closures[0], idx) | active_states
            if active_states:
                active_states = self._read(active_states, word)
                for state in active_states.keys() & self._accepting.keys():
                    yield self._accepting[state], active_states[state], idx + 1

    def _read(self, active_states: dict[int, int], word: bytes) -> dict[int, int]:
        """Consume ``word`` and return the next states, each mapped to the earliest match start that reaches it."""
        next_states: dict[int, int] = {}
        for state, start in active_states.items():
            edges = self._edges[state]
            for target in (*edges.get(word, ()), *edges.get(_ANY_WORD, ())):
                for next_state in self._closures[target]:
                    next_states[next_state] = min(
                        start, next_states.get(next_state, start)
                    )
        return next_states

    def _compile(self, markup: str) -> int:
        state = self._chain(0, [_NO_WORD])
        open_regions = []
        required_words = []
        for idx, part in enumerate(_TAG_PATTERN.split(markup)):
            if idx % 2 == 0:
                state = self._chain(state, tokenize_words(part.encode()))
                required_words += [] if open_regions else tokenize_words(part.encode())
            elif part == "beginOptional":
                open_regions.append(state)
            elif part == "endOptional" and open_regions:
                state = self._merge([state, open_regions.pop()])
            else:
                state = self._replaceable(state, part)
        if open_regions or not required_words:
            raise ValueError(
                f"A template must close its regions and have a mandatory word: {markup!r}"
            )
        # Prefilter on each template's longest required word: a text with none of them can be skipped.
        self._anchors.add(max(required_words, key=len))
        return state

    def _replaceable(self, state: int, tag: str) -> int:
        attributes = (
            dict(_ATTRIBUTE_PATTERN.findall(tag)) if tag.startswith("var;") else {}
        )
        if "match" in attributes:
            return self._merge(
                [
                    self._chain(state, tokenize_words(alt.encode()))
                    for alt in attributes["match"].split("|")
                ]
            )
        if "words" not in attributes:
            raise ValueError(f"Unknown or misplaced markup: <<{tag}>>")
        min_words, max_words = map(int, attributes["words"].split(","))
        states = [state]
        for _ in range(max_words):
            states.append(self._chain(states[-1], [_ANY_WORD]))
        return self._merge(states[min_words:])

    def _chain(self, state: int, words: list[bytes]) -> int:
        for word in words:
            self._edges[state].setdefault(word, []).append(len(self._edges))
            state = len(self._edges)
            self._edges.append({})
        return state

    def _merge(self, states: list[int]) -> int:
        for state in states:
            self._edges[state].setdefault(_NO_WORD, []).append(len(self._edges))
        self._edges.append({})
        return len(self._edges) - 1

    def _closure(self, state: int) -> set[int]:
        return {state}.union(*map(self._closure, self._edges[state].get(_NO_WORD, ())))
