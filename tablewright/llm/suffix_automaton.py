"""A generalised suffix automaton that indexes word sequences and finds their n-grams in a word stream."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Accepts every substring of the input sequences, using at most two states per word.

    Sequence ``i`` is indexed by its n-grams of ``ngram_sizes[i]`` consecutive words.
    """

    def __init__(
        self, sequences: Sequence[Sequence[Hashable]], ngram_sizes: Sequence[int]
    ) -> None:
        self._moves: list[dict] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

        # ``holders`` maps each n-gram, keyed by (state, length), to the sequences that contain it.
        self.holders: dict[tuple[int, int], set[int]] = defaultdict(set)
        for sequence_id, (sequence, ngram_size) in enumerate(
            zip(sequences, ngram_sizes, strict=True)
        ):
            for state, length in self._longest_matches(sequence, at_most=ngram_size):
                if length == ngram_size:
                    self.holders[state, ngram_size].add(sequence_id)

        # Each state stores its own n-grams and those inherited through suffix links.
        self._windows: list[tuple] = [()] * len(self._moves)
        for state, ngram_size in self.holders:
            self._windows[state] += ((state, ngram_size),)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            self._windows[state] += self._windows[self._links[state]]

    def find(self, words: Sequence[Hashable]) -> Iterator[tuple[int, tuple[int, int]]]:
        """Yield the end position and ``holders`` key of every n-gram match."""
        for end, (state, length) in enumerate(
            self._longest_matches(words, at_most=len(words)), start=1
        ):
            for ngram_key in self._windows[state]:
                if ngram_key[1] <= length:
                    yield end, ngram_key

    def _longest_matches(
        self, words: Iterable[Hashable], at_most: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at ``at_most`` words."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state, length = ROOT, 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = min(length + 1, at_most)
                if lengths[suffix_links[state]] == length:
                    state = suffix_links[state]
            yield state, length

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self._moves[last_state]:
            return self._direct_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._direct_successor(state, word)
        return new_state

    def _direct_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
