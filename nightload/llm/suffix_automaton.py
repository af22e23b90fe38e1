"""A word-level suffix automaton that tracks the end position of each substring's first occurrence."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts all substrings of the given passages, each a pair of its start position in the corpus and its words."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ends = [0]
        last_state = 0
        for start, words in sorted(passages):
            # Append the start position as a unique non-word sentinel so that matches cannot span passages.
            for position, word in enumerate([*words, start], start):
                last_state = self._append(last_state, word, position)

    def matching_statistics(self, start: int, words: Iterable[bytes]) -> Iterator[int]:
        """For each word, yield the length of the longest sequence ending at it that also occurs earlier.

        ``start`` is the corpus position of the first word.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        first_ends = self._first_ends
        state = match_length = 0
        for position, word in enumerate(words, start):
            while True:
                target = transitions[state].get(word)
                if target and first_ends[target] < position:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            yield match_length

    def _append(self, last_state: int, word: Hashable, position: int) -> int:
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[last_state] + 1, position)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        clone = self._add_state(
            transitions[target].copy(),
            suffix_links[target],
            lengths[state] + 1,
            self._first_ends[target],
        )
        suffix_links[target] = suffix_links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return new_state

    def _add_state(
        self,
        transitions: dict[Hashable, int],
        suffix_link: int,
        length: int,
        first_end: int,
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self._first_ends.append(first_end)
        return len(self._links) - 1
