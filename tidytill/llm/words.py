"""Vectorized word tokenization of text batches into arrays of offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# Longer spans are rare enough to be hashed individually.
_VECTORISED_BYTES = 4 * _LANE_BYTES
_BASE = 0x9E3779B97F4A7C15


def build_byte_mask(byte_values) -> bytes:
    """Build a ``bytes.translate`` table that maps the given bytes to 1 and all others to 0."""
    return bytes(byte in byte_values for byte in range(256))


WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = build_byte_mask(set(range(256)) - set(WHITE_SPACE))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """A batch of non-null texts split into words, indexed consecutively across the batch.

    ``data`` holds the UTF-8 bytes of each text followed by a newline, and text ``i`` starts at
    ``offsets[i]``. Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``i`` has ``counts[i]`` words,
    starting at word index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.data = b"\n".join([*encoded, bytes(_LANE_BYTES)])
        boundaries = np.flatnonzero(np.diff(self.bytes_in(word_bytes), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean mask of the text bytes selected by a :func:`build_byte_mask` table."""
        return np.frombuffer(self.data.translate(byte_mask), bool, self.offsets[-1])

    def per_text(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a batch-wide word mask."""
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), self.bounds))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range. The hash depends only on the range's contents."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = ends - starts
        hashes = sizes.astype(np.uint64) * _BASE
        pending = np.arange(len(starts))
        for offset in range(0, _VECTORISED_BYTES, _LANE_BYTES):
            remaining = sizes[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining > _LANE_BYTES]
        spans = zip(starts[pending].tolist(), ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, len(self)), out=prefix_sums[1:])
        return prefix_sums, _powers(pow(_BASE, -1, 1 << 64), len(self) + 1)

    def run_hashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the Karp-Rabin hash of each word n-gram, ignoring separators."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def joined(self, word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``word_idx`` into space-separated strings of ``counts`` words each."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), self.offsets[-1]
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        words = words_and_separators.take(2 * word_idx).cast(pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, counts.cumsum()), words), " "
        )
