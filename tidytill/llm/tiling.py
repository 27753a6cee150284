"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Pairs of matching windows are never enumerated, since repetitive texts have quadratically many.
The longest match length is found using hashes only, then its tiles are marked in a single scan.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

_MODULUS = 2**61 - 1
_BASE = 1_000_003

Tile = tuple[int, int, int]


class _TokenSequence:
    """A sequence of integer tokens in which tokens covered by a tile are marked."""

    def __init__(self, tokens: Sequence[int]):
        self._free: list[int | None] = list(tokens)
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _BASE + token) % _MODULUS, initial=0
            )
        )

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
        shift = pow(_BASE, length, _MODULUS)
        run_length = 0
        for end, token in enumerate(self._free, start=1):
            run_length = 0 if token is None else run_length + 1
            if run_length >= length:
                start = end - length
                yield start, (
                    self._prefixes[end] - self._prefixes[start] * shift
                ) % _MODULUS

    def window(self, start: int, length: int) -> list[int | None]:
        return self._free[start : start + length]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Checking the endpoints is sufficient because no earlier tile is shorter than the window.
        """
        return None not in (self._free[start], self._free[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._free[start : start + length] = [None] * length


def _find_longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, lengths: range
) -> int:
    """Binary search ``lengths`` for the longest match of unmarked tokens, returning 0 if none."""

    def is_too_long(length: int) -> bool:
        hashes = {window_hash for _, window_hash in pattern.free_windows(length)}
        return not hashes or hashes.isdisjoint(
            window_hash for _, window_hash in text.free_windows(length)
        )

    n_matching = bisect_left(lengths, True, key=is_too_long)
    return lengths[n_matching - 1] if n_matching else 0


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Mark and yield tiles pairing each unmarked pattern window with its first unmarked match."""
    starts_by_hash = defaultdict(deque)
    for start, window_hash in text.free_windows(length):
        starts_by_hash[window_hash].append(start)
    for pattern_start, window_hash in pattern.free_windows(length):
        text_starts = starts_by_hash.get(window_hash)
        while text_starts and not text.is_free(text_starts[0], length):
            text_starts.popleft()
        if not text_starts or not pattern.is_free(pattern_start, length):
            continue
        for text_start in text_starts:
            if text.window(text_start, length) == pattern.window(pattern_start, length):
                pattern.mark(pattern_start, length)
                text.mark(text_start, length)
                yield pattern_start, text_start, length
                break


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Return non-overlapping matches of at least ``min_length`` tokens, longest first.

    Each tile is ``(pattern_start, text_start, length)``, and tiles do not overlap in either
    sequence. Ties are broken by the earliest start in the pattern, then in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []
    length = min(len(pattern), len(text)) + 1
    while length := _find_longest_match_length(
        pattern_seq, text_seq, range(min_length, length)
    ):
        tiles += _mark_tiles(pattern_seq, text_seq, length)
    return tiles
