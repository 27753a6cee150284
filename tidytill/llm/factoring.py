"""Relative Lempel-Ziv factorization of word sequences against a growing reference."""

from collections.abc import Hashable, Iterator, Sequence


class ReferenceIndex:
    """A suffix automaton over blocks of words that matches any contiguous span within a block."""

    def __init__(self):
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._depths = [0]
        self._last = 0

    def add(self, block: Sequence[Hashable]) -> None:
        """Add a block to the index, with a ``None`` separator so no factor spans two blocks."""
        transitions = self._moves
        links = self._links
        depths = self._depths
        last = self._last
        for word in (*block, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = transitions[state][word]
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            depths.append(depths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = links[state]
        self._last = last

    def long_factors(
        self, words: Sequence[Hashable], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each greedy factor of at least ``min_length`` words.

        A factor is extended while it still occurs in the reference. A standard parse would then
        restart, splitting any match that crosses the boundary. Here the next factor is first
        extended backward as far as the reference allows, so no long match is missed.
        """
        transitions = self._moves
        links = self._links
        depths = self._depths
        state = length = 0
        for position, word in enumerate(words):
            if word not in transitions[state]:
                if length >= min_length:
                    yield position - length, position
                while state and word not in transitions[state]:
                    state = links[state]
                length = depths[state]
                if word not in transitions[state]:
                    continue
            state = transitions[state][word]
            length += 1
        if length >= min_length:
            yield len(words) - length, len(words)
