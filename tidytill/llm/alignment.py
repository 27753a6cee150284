"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_array = np.array(right, np.int64)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == value))
        )
    return row


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def aligned_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of one LCS of two sequences of 64-bit integers."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]

    head = _common_prefix_length(left, right)
    tail = _common_prefix_length(left[head:][::-1], right[head:][::-1])
    left, right = left[head : len(left) - tail], right[head : len(right) - tail]
    if len(left) <= 1 or not right:
        inner = [0] if left and left[0] in right else []
    else:
        mid = len(left) // 2
        forward_lengths = _lcs_lengths(left[:mid], right)
        backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward_lengths + backward_lengths))
        inner = aligned_positions(left[:mid], right[:split])
        inner += [mid + i for i in aligned_positions(left[mid:], right[split:])]
    return [
        *indices[:head],
        *(indices[head + i] for i in inner),
        *indices[len(indices) - tail :],
    ]
