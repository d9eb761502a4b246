"""Fuzzy matching by intersecting the Levenshtein automata of many words with a trie of terms.

Each word's automaton uses bit-parallel simulation (Wu and Manber, 1992): bit ``i`` of state ``e``
is set if the input so far is within ``e`` edits of the word's first ``i`` letters. Traversing the
trie checks all terms at once, and a branch is pruned as soon as no state is active.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.support.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)

STEM_WILDCARD = "*"
# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
# Each state is a 32-bit mask that must cover every position from a word's start to its end.
STATE_BITS = 32
MAX_TERM_LETTERS = STATE_BITS - MAX_EDITS - 2
WORDS_PER_BATCH = 4096


class Matches(NamedTuple):
    """Indices of matching words and terms, with the edit distance of each pair."""

    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``, which is 0 for a stem."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)
    )


class Trie:
    """A prefix tree of terms. A term ending in ``*`` is a stem, which matches any suffix.

    Nodes are numbered breadth first: node ``n`` has the children ``children[n]:children[n + 1]``.
    """

    def __init__(self, terms: Sequence[str]):
        paths = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(path) <= MAX_TERM_LETTERS for path in paths):
            raise ValueError(f"A term must have from 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {
            path[:length] for path in paths for length in range(1, len(path) + 1)
        }
        nodes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        prefix_to_node = {prefix: node for node, prefix in enumerate(nodes)}
        parents = np.array([prefix_to_node[prefix[:-1]] for prefix in nodes[1:]], int)
        self.children = 1 + sizes_to_bounds(np.bincount(parents, minlength=len(nodes)))
        last_letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in nodes[1:])], np.uint32
        )
        self.alphabet, self.letter = np.unique(last_letters, return_inverse=True)

        # Record the terms ending at each node, and its subtree's edit and word length bounds.
        self.allowed = np.array([allowed_edits(term) for term in terms], int)
        self.whole_term, self.stem = np.full((2, len(nodes)), -1)
        self.most_edits, self.longest = np.zeros((2, len(nodes)), int)
        self.shortest = np.full(len(nodes), STATE_BITS)
        for term_id, (term, path, edits) in enumerate(zip(terms, paths, self.allowed)):
            is_stem = term != path
            (self.stem if is_stem else self.whole_term)[prefix_to_node[path]] = term_id
            path_nodes = [
                prefix_to_node[path[:length]] for length in range(len(path) + 1)
            ]
            np.maximum.at(self.most_edits, path_nodes, edits)
            np.maximum.at(
                self.longest, path_nodes, STATE_BITS if is_stem else len(path) + edits
            )
            np.minimum.at(self.shortest, path_nodes, len(path) - edits)

    def matches(self, words: pa.Array) -> Matches:
        """Return all word-term pairs that match within the edit limit, or by prefix for stems."""
        results = [np.zeros((3, 0), int)]
        for start in range(0, len(words), WORDS_PER_BATCH):
            for word_ids, term_ids, edits in self._walk(
                words.slice(start, WORDS_PER_BATCH)
            ):
                results.append(np.array([word_ids + start, term_ids, edits]))
        return Matches(*np.hstack(results))

    def _walk(self, words: pa.Array) -> list[Matches]:
        """Traverse the trie breadth first, with one column of states per active word-node pair."""
        word_lengths, letter_masks = self._letter_masks(words)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), int)
        initial_masks = ((2 << edits) - 1 for edits in range(MAX_EDITS + 1))
        states = [np.full(len(words), mask, np.uint32) for mask in initial_masks]
        results = []
        while len(word_ids):
            fan_out = self.children[nodes + 1] - self.children[nodes]
            parents, nodes = parent_indices(sizes_to_bounds(fan_out)), concat_ranges(
                self.children[nodes], fan_out
            )
            lengths = word_lengths[word_ids[parents]]
            in_range = np.flatnonzero(
                (self.shortest[nodes] <= lengths) & (lengths <= self.longest[nodes])
            )
            parents, nodes = parents[in_range], nodes[in_range]
            word_ids = word_ids[parents]
            match_masks = letter_masks[
                word_ids * len(self.alphabet) + self.letter[nodes]
            ]
            states = _advance_automata(
                [state[parents] for state in states], match_masks
            )

            active = np.flatnonzero(np.choose(self.most_edits[nodes], states))
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            results += self._accepted(word_ids, nodes, states, word_lengths)
        return results

    def _accepted(
        self,
        word_ids: np.ndarray,
        nodes: np.ndarray,
        states: list[np.ndarray],
        word_lengths: np.ndarray,
    ) -> list[Matches]:
        stem_hits = np.flatnonzero((self.stem[nodes] >= 0) & (states[0] != 0))
        terminals = np.flatnonzero(self.whole_term[nodes] >= 0)
        term_ids = self.whole_term[nodes[terminals]]
        edits = len(states) - sum(
            state[terminals] >> word_lengths[word_ids[terminals]] & 1
            for state in states
        )
        within_limit = edits <= self.allowed[term_ids]
        return [
            Matches(
                word_ids[stem_hits],
                self.stem[nodes[stem_hits]],
                np.zeros(len(stem_hits), int),
            ),
            Matches(
                word_ids[terminals][within_limit],
                term_ids[within_limit],
                edits[within_limit],
            ),
        ]

    def _letter_masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's length and a position bitmask for each word-letter pair.

        A word too long for the state mask cannot match a whole term, but may still match a stem.
        """
        word_lengths = pc.utf8_length(words).to_numpy().astype(int)
        utf32_bytes = flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4")
        letter_ids = np.searchsorted(self.alphabet, code_points).clip(
            max=len(self.alphabet) - 1
        )
        positions = concat_ranges(1, word_lengths)
        valid = (self.alphabet[letter_ids] == code_points) & (positions < STATE_BITS)
        flat_indices = (
            parent_indices(sizes_to_bounds(word_lengths))[valid] * len(self.alphabet)
            + letter_ids[valid]
        )
        masks = np.bincount(
            flat_indices, 1 << positions[valid], len(words) * len(self.alphabet)
        )
        return np.minimum(word_lengths, STATE_BITS - 1), masks.astype(np.uint32)


def _advance_automata(
    states: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one letter; ``match_masks`` marks its positions in each word."""
    next_states = [states[0] << 1 & match_masks]
    for lower_edit_state, state in zip(states, states[1:]):
        inserted = lower_edit_state
        substituted = lower_edit_state << 1
        deleted = next_states[-1] << 1
        next_states.append(state << 1 & match_masks | inserted | substituted | deleted)
    return next_states
