"""Shingle sets and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidytill.llm.words import TokenizedTexts, mix64, concat_ranges

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketch operations for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent`` percent. Each set has ``hashes`` MinHash values. Each band of ``band_size`` values
    produces a bucket key, and the lowest ``bits`` bits of each value form the signature.

    A pair is missed if it shares no bucket or its similarity is underestimated by more than
    ``margin`` standard errors. With the defaults, the false negative rate is about two in a million
    at the threshold and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    band_size: int = 5
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self):
        if self.hashes % 64 or not 0 < self.band_size <= self.hashes:
            raise ValueError(
                "hashes must be a multiple of 64 and hold at least one band"
            )
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 32 and self.shingle_words > 0
        ):
            raise ValueError("percent, bits or shingle_words is out of range")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        shingles = words.run_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(sizes, counts)
        )
        return [
            _distinct(doc_shingles)
            for doc_shingles in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(np.arange(1, self.hashes + 1))

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum hash per permutation, remixed so all bits are unbiased."""
        multipliers = self._salts.astype(np.uint32) | 1
        offsets = (self._salts >> 32).astype(np.uint32)
        minima = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for set_minima, shingles in zip(minima, shingle_sets):
            column = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(column), _SHINGLES_PER_BATCH):
                permuted = column[start : start + _SHINGLES_PER_BATCH] * multipliers
                permuted += offsets
                np.minimum(set_minima, permuted.min(axis=0), out=set_minima)
        return mix64(minima + self._salts)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit LSH bucket key per band for each set."""
        num_bands = self.hashes // self.band_size
        banded = minima[:, : num_bands * self.band_size].reshape(
            len(minima), num_bands, self.band_size
        )
        return banded.sum(axis=2).view(np.int64)

    def pack(self, minima: np.ndarray) -> list[bytes]:
        """Pack the low bits of each set's minima into bit planes, least significant first."""
        planes = (
            minima[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        )
        return [row.tobytes() for row in np.packbits(planes.astype(bool), axis=2)]

    def unpack(self, signatures) -> np.ndarray:
        """Unpack signatures into a uint64 array of shape ``(n, bits, hashes // 64)``."""
        lanes = np.frombuffer(b"".join(signatures), np.uint64)
        return lanes.reshape(-1, self.bits, self.hashes // 64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for b-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ candidates, axis=-2)
        ).sum(axis=-1)
        return 1 - mismatches / self.hashes / (1 - 0.5**self.bits)

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for exact comparison."""
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
        return self.percent / 100 - self.margin * std_error

    def confirm(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of candidates whose exact similarity to ``shingles`` meets the threshold.

        All shingle sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * overlap >= self.percent * (len(shingles) + sizes - overlap)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
