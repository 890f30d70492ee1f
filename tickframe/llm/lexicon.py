"""Fuzzy matching of possibly misspelled words against a lexicon."""

from collections.abc import Iterable

STEM_WILDCARD = "*"

# Characters substituted for letters to evade filters. These substitutions have no edit cost.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_DEAD, _START = 0, 1


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for ``term``. Stems and short terms allow none, to avoid false positives."""
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


class LexiconAutomaton:
    """The Levenshtein automata of all terms, intersected with the trie of those terms.

    A state is the set of trie nodes within the edit budget of the input so far, each with its edit distance. States and
    transitions are built lazily and cached, so matching costs one lookup per character regardless of lexicon size, and
    most words reach the dead state after a few characters. A term ending in ``STEM_WILDCARD`` matches as a prefix.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget_below = [0]
        self._words: dict[int, str] = {}
        self._stems: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._numbers: dict[frozenset, int] = {}
        self._states: list[dict[int, int]] = []
        self._moves: list[dict[str, int]] = []
        self._verdicts: list[tuple[int, str] | None] = []
        self._number({})
        self._number({0: 0})

    def match(self, word: str) -> tuple[int, str] | None:
        """Return the edit distance and the closest term matching ``word``, or None. Ties are broken alphabetically."""
        state = _START
        for char in word:
            transitions = self._moves[state]
            if char not in transitions:
                transitions[char] = self._number(self._read(self._states[state], char))
            state = transitions[char]
            if state == _DEAD:
                return None
        return self._verdicts[state]

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term.removesuffix(STEM_WILDCARD):
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget_below.append(0)
        for node in path:
            self._budget_below[node] = max(
                self._budget_below[node], max_edit_distance(term)
            )
        if term.endswith(STEM_WILDCARD):
            # Add a dedicated wildcard node with a self-loop on any character.
            self._children[path[-1]][""] = len(self._children)
            self._stems[len(self._children)] = term
            self._children.append({})
            self._budget_below.append(0)
        else:
            self._words[path[-1]] = term

    def _read(self, state: dict[int, int], char: str) -> dict[int, int]:
        """Return the edit distance of each node reached by consuming ``char`` as an insertion, match or substitution."""
        distances: dict[int, int] = {}
        for node, distance in state.items():
            steps = [(node, node not in self._stems)]
            for expected, child in self._children[node].items():
                steps.append((child, expected not in (char, LEETSPEAK_MAP.get(char))))
            for target, cost in steps:
                distances[target] = min(
                    distance + cost, distances.get(target, distance + cost)
                )
        return distances

    def _number(self, distances: dict[int, int]) -> int:
        """Add the nodes reachable by deletions, prune those over the edit budget, and return the resulting state ID."""
        state: dict[int, int] = {}
        pending = list(distances.items())
        while pending:
            node, distance = pending.pop()
            if distance < state.get(node, self._budget_below[node] + 1):
                state[node] = distance
                pending += [
                    (child, distance + len(char))
                    for char, child in self._children[node].items()
                ]
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            candidates = [
                (distance, self._words.get(node) or self._stems.get(node))
                for node, distance in state.items()
            ]
            matches = [
                (distance, term)
                for distance, term in candidates
                if term and distance <= max_edit_distance(term)
            ]
            self._states.append(state)
            self._moves.append({})
            self._verdicts.append(min(matches, default=None))
        return state_id
