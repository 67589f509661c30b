"""A generalised suffix automaton over word ids (Blumer et al. 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every n-gram of a set of sequences, using at most two states per word.

    A state represents the n-grams that share the same end positions. The longest has
    `lengths[state]` words. `links[state]` is the suffix link: the state of the longest suffix that
    also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def window_states(self, sequence: Sequence[int], window_size: int) -> Iterator[int]:
        """Yield the state of each `window_size`-word window of an already indexed sequence."""
        state = 0
        for count, word in enumerate(sequence, start=1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if count >= window_size:
                yield state

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._split(state, word)
        new_state = self._add_state(self.lengths[state] + 1, {}, 0)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`; clone if needed."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, dict(self.moves[target]), self.links[target])
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
