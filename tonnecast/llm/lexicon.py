"""Fuzzy matching of words against a lexicon, using Levenshtein automata and a trie.

A word's automaton accepts the strings within a small edit distance of it. Its states are stored as one bit mask
per edit count (Wu and Manber, 1992): bit i is set if the word's first i characters can be consumed.
The trie traversal feeds each edge's character to the automata of all words at once, and prunes a branch
as soon as none has an active state, so terms with a common prefix share the computation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

MAX_FUZZY_TERM_LENGTH = 28
MAX_EDIT_DISTANCE = 2
_MASK_BITS = 32


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word or, if ``is_stem`` is set, a prefix of longer words."""

    spelling: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The default edit distance limit. Short words must match exactly to avoid false positives."""
        return (
            0
            if self.is_stem or len(self.spelling) < 5
            else 1 if len(self.spelling) < 9 else MAX_EDIT_DISTANCE
        )

    @property
    def max_guarded_edits(self) -> int:
        """The limit when benign near matches are known: four-letter words and stems of five or more get one edit."""
        return max(
            self.max_edits, int(len(self.spelling) >= (5 if self.is_stem else 4))
        )


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0


def _advance_automata(
    states: np.ndarray, transpositions: np.ndarray, char_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the automata by one character, whose positions in each word are given by ``char_masks``.

    ``transpositions`` holds the states that are halfway through transposing two adjacent characters.
    """
    next_states = (states << 1) & char_masks
    for edits in range(1, len(states)):
        prev_level = states[edits - 1]
        deletions = prev_level
        substitutions = prev_level << 1
        insertions = next_states[edits - 1] << 1
        next_states[edits] |= (
            deletions
            | substitutions
            | insertions
            | (transpositions[edits - 1] & (char_masks << 1))
        )
    return next_states, (states[:-1] << 2) & char_masks


class Lexicon:
    """A trie of terms for fuzzy matching. An edit is an insertion, deletion, substitution or adjacent transposition.

    ``guarded`` raises the edit distance limit for short terms and stems, for models that know their benign near matches.
    Words too long for an automaton's bit mask are matched exactly.
    """

    def __init__(self, terms: Iterable[Term], guarded: bool = False):
        self.terms = list(terms)
        self._root = _Node()
        self._long_words = {}
        self._max_edits = [
            term.max_guarded_edits if guarded else term.max_edits for term in self.terms
        ]
        for term_index, term in enumerate(self.terms):
            if not term.spelling or (
                term.is_stem and len(term.spelling) > MAX_FUZZY_TERM_LENGTH
            ):
                raise ValueError(
                    f"a term needs a letter, and a stem has at most {MAX_FUZZY_TERM_LENGTH}: {term}"
                )
            if len(term.spelling) > MAX_FUZZY_TERM_LENGTH:
                self._long_words[term.spelling] = term_index
                continue
            node = self._root
            for char in term.spelling:
                node = node.children.setdefault(char, _Node())
                node.max_edits = max(node.max_edits, self._max_edits[term_index])
            node.terms.append(term_index)

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(term index, edit distance, word indices)`` for the words at exactly that distance from the term."""
        for word_index, word in enumerate(words if self._long_words else ()):
            if word in self._long_words:
                yield self._long_words[word], 0, np.array([word_index])
        # Truncation is safe: a word that fills the mask is too long to match a whole term in the trie,
        # and the dropped characters cannot affect a stem match.
        truncated_words = words.astype(f"U{_MASK_BITS - 1}").astype(f"U{_MASK_BITS}")
        code_points = truncated_words.view(np.uint32).reshape(-1, _MASK_BITS)
        end_bits = np.uint32(1) << np.strings.str_len(truncated_words).astype(np.uint32)
        valid_bits = end_bits | (end_bits - 1)
        mask_cache = {}

        def get_char_masks(char: str) -> np.ndarray:
            if char not in mask_cache:
                mask_cache[char] = (
                    np.packbits(code_points == ord(char), bitorder="little").view("<u4")
                    << 1
                )
            return mask_cache[char]

        initial_masks = np.array(
            [2 ** (edits + 1) - 1 for edits in range(MAX_EDIT_DISTANCE + 1)],
            dtype=np.uint32,
        )
        initial_states = np.repeat(initial_masks[:, None], len(words), axis=1)
        stack = [
            (
                self._root,
                np.arange(len(words)),
                initial_states,
                np.zeros_like(initial_states),
            )
        ]
        while stack:
            node, candidates, states, transpositions = stack.pop()
            for term_index in node.terms:
                # A whole-word term must consume the entire word, while a stem must leave at least one character.
                accept_masks = (
                    end_bits[candidates] - 1
                    if self.terms[term_index].is_stem
                    else end_bits[candidates]
                )
                accepted = states[: self._max_edits[term_index] + 1] & accept_masks != 0
                for edits, newly_accepted in enumerate(
                    np.diff(accepted, axis=0, prepend=False)
                ):
                    if newly_accepted.any():
                        yield term_index, edits, candidates[newly_accepted]
            for char, child in node.children.items():
                next_states, next_transpositions = _advance_automata(
                    states[: child.max_edits + 1],
                    transpositions,
                    get_char_masks(char)[candidates],
                )
                if len(
                    active := np.flatnonzero(next_states[-1] & valid_bits[candidates])
                ):
                    stack.append(
                        (
                            child,
                            candidates[active],
                            next_states.take(active, axis=1),
                            next_transpositions.take(active, axis=1),
                        )
                    )
