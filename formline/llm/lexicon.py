"""Fuzzy term matching using a trie, searched with one Levenshtein automaton per word to catch misspellings."""

from collections.abc import Mapping

import numpy as np

from formline.llm.arrays import lengths_to_offsets, concat_ranges

STEM_WILDCARD = "*"
MAX_EDITS = 2
# An automaton's state is a 32-bit mask with one bit per prefix of its word.
_STATE_BITS = 32
MAX_TERM_LETTERS = _STATE_BITS - 1 - MAX_EDITS
_WORDS_PER_BATCH = 8192


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly, as their misspellings resemble ordinary words."""
    return (
        0
        if term.endswith(STEM_WILDCARD) or len(term) < 5
        else 1 if len(term) < 9 else MAX_EDITS
    )


def _advance_automata(states: np.ndarray, match_masks: np.ndarray) -> np.ndarray:
    """Advance each automaton by one letter, given as a bitmask of that letter's positions in the automaton's word.

    Bit i of ``states[e]`` is set if the word's first i letters are within e edits of the input consumed so far.
    """
    next_states = (states & match_masks) << 1
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states


class Lexicon:
    """A trie of weighted terms, each up to ``MAX_TERM_LETTERS`` lowercase letters long.

    A word matches a term if it has the same first letter and is within ``allowed_edits`` edits of it.
    A term ending in ``STEM_WILDCARD`` matches every word that starts with its stem.
    """

    def __init__(self, weights: Mapping[str, float]):
        self.terms = sorted(weights)
        self.weights = np.array([weights[term] for term in self.terms], float)
        stripped_terms = [term.removesuffix(STEM_WILDCARD) for term in self.terms]
        if not all(
            0 < len(stripped) <= MAX_TERM_LETTERS for stripped in stripped_terms
        ):
            raise ValueError(f"A term has 1 to {MAX_TERM_LETTERS} letters.")
        # Number nodes in breadth-first order so that each node's children are contiguous.
        prefixes = {
            stripped[:end]
            for stripped in stripped_terms
            for end in range(len(stripped) + 1)
        } | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = 1 + lengths_to_offsets(
            np.bincount(parents, minlength=len(node_by_prefix))
        )
        self._letters = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._whole_at, self._stem_at = np.full((2, len(node_by_prefix)), -1)
        for term_index, (term, stripped) in enumerate(zip(self.terms, stripped_terms)):
            (self._whole_at if term == stripped else self._stem_at)[
                node_by_prefix[stripped]
            ] = term_index
        self._allowed = np.array([allowed_edits(term) for term in self.terms], np.int64)

    def _intersect(self, letters: np.ndarray, lengths: np.ndarray, max_edits: int):
        """Traverse the trie with all words' automata at once, pruning a branch when its automaton has no active states."""
        words = np.arange(len(letters))
        nodes = np.zeros(len(letters), np.int64)
        states = np.repeat(
            (np.uint32(2) << np.arange(max_edits + 1, dtype=np.uint32))[:, None] - 1,
            len(words),
            axis=1,
        )
        at_root = True
        while len(words):
            fanout = self._children[nodes + 1] - self._children[nodes]
            words = np.repeat(words, fanout)
            nodes = concat_ranges(self._children[nodes], fanout)
            match_masks = np.packbits(
                letters[words] == self._letters[nodes, None], bitorder="little"
            ).view("<u4")
            states = _advance_automata(np.repeat(states, fanout, axis=1), match_masks)
            is_active = states[0 if at_root else -1] != 0
            words = words[is_active]
            nodes = nodes[is_active]
            states = states[:, is_active]
            at_root = False

            stem_matches = np.flatnonzero(
                (self._stem_at[nodes] >= 0) & (states[0] != 0)
            )
            yield words[stem_matches], self._stem_at[
                nodes[stem_matches]
            ], np.zeros_like(stem_matches)
            terminal_indices = np.flatnonzero(
                (self._whole_at[nodes] >= 0) & (lengths[words] < _STATE_BITS)
            )
            terms = self._whole_at[nodes[terminal_indices]]
            edits = len(states) - (
                states[:, terminal_indices] >> lengths[words[terminal_indices]] & 1
            ).sum(axis=0)
            is_match = edits <= np.minimum(self._allowed[terms], max_edits)
            yield words[terminal_indices[is_match]], terms[is_match], edits[is_match]

    def matches(
        self, letters: np.ndarray, offsets: np.ndarray, max_edits: int = MAX_EDITS
    ) -> np.ndarray:
        """Match words given as code points and offsets. Returns three rows: each match's word index, term index and edit distance."""
        first_letters = self._letters[self._children[0] : self._children[1]]
        candidates = np.flatnonzero(np.isin(letters[offsets[:-1]], first_letters))
        results = [np.empty((3, 0), np.int64)]
        positions = np.arange(_STATE_BITS)
        for start in range(0, len(candidates), _WORDS_PER_BATCH):
            batch = candidates[start : start + _WORDS_PER_BATCH]
            lengths = offsets[batch + 1] - offsets[batch]
            padded = letters.take(offsets[batch, None] + positions, mode="clip") * (
                positions < lengths[:, None]
            )
            results += [
                np.stack([batch[words], *rest])
                for words, *rest in self._intersect(padded, lengths, max_edits)
            ]
        return np.concatenate(results, axis=1)
