"""Fuzzy matching of words against a lexicon, within a bounded Levenshtein distance.

A word's Levenshtein automaton has one state per (characters consumed, edit count) pair. Intersecting
it with the lexicon trie adds a trie node to each state. States that cannot reach any term within its
edit limit are pruned, so most words are rejected after a few characters regardless of lexicon size.
The traversal is vectorized across words, and words with a common prefix share their states.

Based on Schulz and Mihov, "Fast String Correction with Levenshtein Automata" (2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    lengths_to_offsets,
    to_values_and_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)

MAX_EDITS = 3
# Maximum number of word-term pairs per batch, which bounds the number of active states.
_WORK_AT_ONCE = 2**23
_CODE_BITS = 21


class FuzzyMatches(NamedTuple):
    """Matching ``word`` and ``term`` indices, with their Levenshtein distance in code points."""

    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray


class LexiconTrie:
    """A trie of distinct ``terms``, each with its own maximum edit distance.

    Nodes are numbered in breadth-first order, so each node's children are contiguous.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]) -> None:
        if not all(0 <= edits <= MAX_EDITS for edits in max_edits):
            raise ValueError(f"A term may be missed by 0 to {MAX_EDITS} edits")
        prefixes = {term[:size] for term in terms for size in range(len(term) + 1)} | {
            ""
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        self._n_terms = len(terms)
        self._code = np.array(
            [ord(prefix[-1]) if prefix else -1 for prefix in node_ids]
        )
        self._n_children = np.bincount(
            [node_ids[prefix[:-1]] for prefix in node_ids], minlength=len(node_ids)
        )
        self._n_children[0] -= 1
        self._first_child = 1 + lengths_to_offsets(self._n_children)[:-1]
        # Per node: the term ending there, its edit limit, and the subtree's maximum edit limit and matchable word length.
        self._term, self._own_edits, self._most_edits, self._longest = np.full(
            (4, len(node_ids)), -1
        )
        for term_id, (term, edits) in enumerate(zip(terms, max_edits)):
            path = [node_ids[term[:size]] for size in range(len(term) + 1)]
            self._term[path[-1]], self._own_edits[path[-1]] = term_id, edits
            self._most_edits[path] = np.maximum(self._most_edits[path], edits)
            self._longest[path] = np.maximum(self._longest[path], len(term) + edits)

    def search(self, words: pa.StringArray) -> FuzzyMatches:
        """Return every word-term pair within the term's maximum edit distance, in no particular order."""
        candidates = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= self._longest[0]
        )
        batch_size = max(1, _WORK_AT_ONCE // max(self._n_terms, 1))
        if len(candidates) > batch_size:
            candidates = candidates[pc.sort_indices(words.take(candidates)).to_numpy()]
        matches = [np.empty((3, 0), np.int64)]
        for batch in np.split(
            candidates, range(batch_size, len(candidates), batch_size)
        ):
            matches += [
                (batch[word], term, edits)
                for word, term, edits in self._walk(words.take(batch))
            ]
        return FuzzyMatches(*np.concatenate(matches, axis=1))

    def _walk(self, words: pa.StringArray) -> list[FuzzyMatches]:
        code_points = np.frombuffer(
            to_values_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        matches = []
        # Indices of the active words, and the id of the prefix each has consumed so far.
        word = np.arange(len(words))
        word_prefix = np.zeros(len(words), np.int64)
        prefix, node, edits = self._settled(*np.zeros((3, 1), np.int64))
        for depth in count():
            n_states = np.bincount(prefix, minlength=word_prefix.max(initial=0) + 1)
            word = word[n_states[word_prefix] > 0]
            word_prefix = word_prefix[n_states[word_prefix] > 0]
            at_end = offsets[word] + depth == offsets[word + 1]
            accepting = np.flatnonzero(edits <= self._own_edits[node])
            n_terms = np.bincount(prefix[accepting], minlength=len(n_states))
            state = accepting[
                concat_ranges(
                    lengths_to_offsets(n_terms)[word_prefix[at_end]],
                    n_terms[word_prefix[at_end]],
                )
            ]
            matches.append(
                FuzzyMatches(
                    np.repeat(word[at_end], n_terms[word_prefix[at_end]]),
                    self._term[node[state]],
                    edits[state],
                )
            )
            if at_end.all():
                return matches

            word = word[~at_end]
            transitions, word_prefix = np.unique(
                word_prefix[~at_end] << _CODE_BITS | code_points[offsets[word] + depth],
                return_inverse=True,
            )
            prev_prefix, code_point = np.divmod(transitions, 2**_CODE_BITS)
            state = concat_ranges(
                lengths_to_offsets(n_states)[prev_prefix], n_states[prev_prefix]
            )
            prefix = segment_ids(n_states[prev_prefix])
            prefix, node, edits = self._advanced(
                prefix, node[state], edits[state], code_point[prefix], depth + 1
            )

    def _advanced(
        self,
        prefix: np.ndarray,
        node: np.ndarray,
        edits: np.ndarray,
        code_point: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the states after consuming one character as an insertion, a match or a substitution."""
        state, child = self._children(node)
        prefix = np.concatenate([prefix, prefix[state]])
        node = np.concatenate([node, child])
        edits = np.concatenate(
            [edits + 1, edits[state] + (self._code[child] != code_point[state])]
        )
        active = np.flatnonzero(
            (edits <= self._most_edits[node]) & (depth <= self._longest[node])
        )
        return self._settled(prefix[active], node[active], edits[active])

    def _settled(
        self, prefix: np.ndarray, node: np.ndarray, edits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Add the states reachable by deletions (epsilon closure), keeping the fewest edits per prefix and node."""
        packed = [np.empty(0, np.int64)]
        while len(node):
            packed.append(prefix << 32 | node << 2 | edits)
            under_limit = np.flatnonzero(edits < self._most_edits[node])
            state, node = self._children(node[under_limit])
            active = edits[under_limit[state]] < self._most_edits[node]
            prefix = prefix[under_limit[state[active]]]
            node = node[active]
            edits = edits[under_limit[state[active]]] + 1
        states = np.sort(np.concatenate(packed))
        states = states[run_offsets(states >> 2)[:-1]]
        return states >> 32, states >> 2 & 2**30 - 1, states & 3

    def _children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for every child of ``nodes``, its parent's index in ``nodes`` and its own node id."""
        return segment_ids(self._n_children[nodes]), concat_ranges(
            self._first_child[nodes], self._n_children[nodes]
        )
