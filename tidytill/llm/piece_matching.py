"""Token matching and adjacent-token compatibility checks for a BPE vocabulary."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

_NO_MERGE = float("-inf")
_CACHE_BITS = 21
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenAutomaton:
    """An Aho-Corasick automaton over the tokens' UTF-8 bytes, stored as arrays for batch matching.

    ``moves[state, byte]`` is the transition table, with initial state 0. ``longest[state]`` is the
    longest token ending in a state, and ``shorter[token]`` links to the next longest. The chain
    ends at ``no_token``.
    """

    def __init__(self, tokens: Mapping[int, str], no_token: int):
        ids = {text.encode(): token for token, text in tokens.items()}
        prefixes = {text[:size] for text in ids for size in range(len(text) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self.no_token = no_token
        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.longest = np.full(len(states), no_token)
        self.shorter = np.full(no_token, no_token)
        self.sizes = np.ones(no_token, np.int64)
        self._neighbours = np.zeros(1 << 16, bool)

        del states[b""]
        for prefix, state in states.items():
            self.moves[states.get(prefix[:-1], 0), prefix[-1]] = state
            self._neighbours[int.from_bytes(prefix[-2:], "big")] |= len(prefix) > 1
        # Breadth-first order ensures that a failure link's target is fully built before it is used.
        fail_links = {}
        for prefix, state in states.items():
            fail_state = (
                self.moves.item(fail_links[prefix[:-1]], prefix[-1])
                if prefix[1:]
                else 0
            )
            fail_links[prefix] = fail_state
            np.copyto(
                self.moves[state], self.moves[fail_state], where=self.moves[state] == 0
            )
            self.longest[state] = ids.get(prefix, self.longest[fail_state])
            if prefix in ids:
                self.shorter[ids[prefix]] = self.longest[fail_state]
                self.sizes[ids[prefix]] = len(prefix)

    def matches(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the id and byte length of each token ending in ``state``, longest first."""
        token = self.longest.item(state)
        while token != self.no_token:
            yield token, self.sizes.item(token)
            token = self.shorter.item(token)

    def may_span(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that occur in at least one token."""
        return self._neighbours[data[:-1].astype(np.uint16) << 8 | data[1:]]


class TokenCompatibility:
    """Checks whether BPE encodes the concatenation of two tokens as the same two tokens.

    A non-token id, such as a byte fallback id, never merges and can also mark the start of a text.
    Results are stored in a fixed-size cache, where a hash collision evicts the older entry.
    """

    def __init__(self, tokens: Mapping[int, str], scores: Sequence[float]):
        self._scores = {text: scores[token] for token, text in tokens.items()}
        self._histories = {token: self._history(text) for token, text in tokens.items()}
        self._ids = len(scores) + 1
        self._answers = np.full(1 << _CACHE_BITS, -1)

    def of_pair(self, left: int, right: int) -> bool:
        key = left * self._ids + right
        slot = key * _HASH_MULTIPLIER % 2**64 >> 64 - _CACHE_BITS
        if self._answers.item(slot) >> 1 != key:
            self._answers[slot] = 2 * key + self._stay_apart(left, right)
        return bool(self._answers.item(slot) & 1)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._ids + right
        entries = self._answers[
            (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _CACHE_BITS).view("int64")
        ]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        if len(cache_misses):
            unique_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            results = [
                self.of_pair(*divmod(key, self._ids)) for key in unique_keys.tolist()
            ]
            entries[cache_misses] = np.array(results)[inverse]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left_token: int, right_token: int) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary takes priority.

        Score ties go to the leftmost merge.
        """
        left = self._histories.get(left_token)
        right = self._histories[right_token]
        if not (left and right):
            return bool(right)
        left_step = right_step = 0
        while True:
            _, left_suffix, left_score = left[left_step]
            right_prefix, _, right_score = right[right_step]
            boundary_score = self._scores.get(left_suffix + right_prefix, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, token: str) -> list[tuple[str, str, float]]:
        """Return a token's merge history: the first and last part before each merge, and its score.

        The history is empty if BPE merges cannot produce the token, in which case it is never used.
        """
        parts, steps = list(token), []
        while len(parts) > 1:
            scores = [
                self._scores.get(a + b, _NO_MERGE) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores)
            if best_score == _NO_MERGE:
                return []
            steps.append((parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, (token, token, _NO_MERGE)]
