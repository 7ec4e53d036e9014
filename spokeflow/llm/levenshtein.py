"""Fuzzy matching of words against a lexicon, with one automaton transition per character."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.llm.blocks import lengths_to_offsets
from spokeflow.llm.words import text_bytes

NO_TERM = -1

_DEAD, _START = 0, 1
_CODE_POINTS = 0x110000
# A trie node and the number of edits used to turn the input read so far into that node's prefix.
_Position = tuple[int, int]


class LexiconAutomaton:
    """A Levenshtein automaton intersected with a lexicon trie and precompiled into a DFA.

    A state is the set of trie nodes reachable from the input read so far within their terms' edit budgets (Schulz
    and Mihov 2002). It has a transition for each character that extends one of those nodes, plus a default transition.
    With ``swaps``, a transposition of adjacent characters counts as one edit instead of two.
    """

    def __init__(
        self, terms: Sequence[str], max_edits: Sequence[int], swaps: bool = False
    ):
        trie = _Trie(terms, max_edits)
        if swaps:
            trie.add_swaps()
        states = [frozenset(), trie.closure([(0, 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def get_or_add_state(positions: list[_Position]) -> int:
            state = trie.closure(positions)
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        arcs, default_targets = [], []
        for state_id, state in enumerate(states):
            edited, matched = trie.moves(state)
            default_targets.append(get_or_add_state(edited))
            arcs += [
                (
                    state_id * _CODE_POINTS + ord(c),
                    get_or_add_state(edited + matched[c]),
                )
                for c in sorted(matched)
            ]
        self._arc_keys, self._arc_targets = np.array(
            [*arcs, (len(states) * _CODE_POINTS, _DEAD)]
        ).T.copy()
        self._otherwise = np.array(default_targets)
        self._edits, self._terms = np.array(
            [trie.nearest_term(state) for state in states]
        ).T

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (or ``NO_TERM``) and edit distance. Ties go to the earlier term."""
        code_points = np.frombuffer(
            text_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        state = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        depth = 0
        while len(active):
            keys = state[active] * _CODE_POINTS + code_points[offsets[active] + depth]
            arcs = np.searchsorted(self._arc_keys, keys)
            next_state = np.where(
                self._arc_keys[arcs] == keys,
                self._arc_targets[arcs],
                self._otherwise[state[active]],
            )
            state[active], depth = next_state, depth + 1
            active = active[
                (next_state != _DEAD) & (offsets[active] + depth < offsets[active + 1])
            ]
        return self._terms[state], self._edits[state]


class _Trie:
    """A trie that stores each node's children, the term ending there, and the largest edit budget in its subtree."""

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self.children = [{}]
        self.budget = [max(max_edits, default=0)]
        self.ending = {}
        self.detours, self.awaited = defaultdict(list), {}
        for term_id, (term, budget) in enumerate(zip(terms, max_edits)):
            node = 0
            for char in term:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
                self.budget[node] = max(self.budget[node], budget)
            self.ending.setdefault(node, (term_id, budget))

    def add_swaps(self) -> None:
        """Add transposition paths that accept two adjacent characters in reverse order via an intermediate node."""
        for node, children in list(enumerate(self.children)):
            for first, child in children.items():
                for second, grandchild in self.children[child].items():
                    if first != second and self.budget[grandchild]:
                        self.detours[node].append((second, len(self.children)))
                        self.awaited[len(self.children)] = first, grandchild
                        self.children.append({})
                        self.budget.append(self.budget[grandchild])

    def moves(
        self, state: Iterable[_Position]
    ) -> tuple[list[_Position], dict[str, list[_Position]]]:
        """Return the wildcard transitions (insertion or substitution) and the additional per-character transitions."""
        edited, matched = [], defaultdict(list)
        for node, edits in state:
            for char, child in self.children[node].items():
                matched[char].append((child, edits))
            for char, intermediate in self.detours[node]:
                matched[char].append((intermediate, edits + 1))
            if node in self.awaited:
                char, target = self.awaited[node]
                matched[char].append((target, edits))
            elif edits < self.budget[node]:
                edited += [
                    (target, edits + 1)
                    for target in (node, *self.children[node].values())
                ]
        return edited, matched

    def closure(self, positions: Iterable[_Position]) -> frozenset[_Position]:
        """Return the epsilon closure under deletions, keeping each node's minimum edit count if within budget."""
        min_edits, stack = {}, list(positions)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self.budget[node] + 1):
                min_edits[node] = edits
                if edits < self.budget[node]:
                    stack += [
                        (child, edits + 1) for child in self.children[node].values()
                    ]
        return frozenset(min_edits.items())

    def nearest_term(self, state: Iterable[_Position]) -> tuple[int, int]:
        candidates = (
            (edits, *self.ending[node]) for node, edits in state if node in self.ending
        )
        return min(
            (
                (edits, term_id)
                for edits, term_id, budget in candidates
                if edits <= budget
            ),
            default=(0, NO_TERM),
        )
