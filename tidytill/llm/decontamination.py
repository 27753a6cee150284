"""Detect benchmark contamination in training documents, including reordered or partly edited items.

Each document's token n-grams (seeds) are matched against the benchmark's. Items whose shared seeds
could meet the coverage threshold become candidates, which are then verified with greedy string
tiling. The benchmark is broadcast in size-limited shards, so seeds are never shuffled.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tidytill.llm.batches import chunked_udf, broadcast_model, text_or_empty
from tidytill.llm.tiling import find_greedy_tiles
from tidytill.llm.words import TokenizedTexts, build_byte_mask, concat_ranges
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup

SHARD_BYTES = 8 << 20
_LEAKS_TYPE = (
    "array<struct<item_id: long, coverage: double, "
    "tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)
_TILE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
)
_LEAK = pa.struct(
    [("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))]
)
_TOKEN_BYTES = build_byte_mask(
    {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    Tiles of at least ``least_tile`` tokens must cover a ``coverage`` fraction of the item. To avoid
    flagging common phrases, they must also cover ``least_tokens`` tokens, or the whole item if it
    is shorter. Items shorter than ``least_tile`` are never detected.
    """

    least_tile: int = 4
    coverage: float = 0.5
    least_tokens: int = 8

    def __post_init__(self):
        if self.least_tile < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "least_tile must be positive, and coverage above 0 and at most 1"
            )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lower-cased runs of letters and digits. In scripts without spaces, single characters."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return TokenizedTexts(texts, _TOKEN_BYTES)


class _Shard:
    """A shard of benchmark items, indexed by sorted seed hashes."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        tokenized = tokenize(items["text"].combine_chunks())
        self.seed_size = rule.least_tile
        self.item_ids = items["item_id"].to_pylist()
        self.tokens = tokenized.hashes
        self.bounds = tokenized.bounds
        self.needed = np.maximum(
            np.ceil(np.round(rule.coverage * tokenized.counts, 9)),
            np.minimum(tokenized.counts, rule.least_tokens),
        )
        _, starts = tokenized.windows(self.seed_size)
        seeds = tokenized.run_hashes(starts, self.seed_size)
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.seed_places = starts[order].astype(np.int32)
        # A sparse bitmap over the top hash bits rejects most lookups before the binary search.
        self.shift = 64 - min(len(seeds).bit_length() + 6, 24)
        self.maybe_seed = np.zeros(1 << 64 - self.shift, bool)
        self.maybe_seed[seeds >> self.shift] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked benchmark items for each text."""
        tokenized = tokenize(texts)
        doc_indices, starts = tokenized.windows(self.seed_size)
        seeds = tokenized.run_hashes(starts, self.seed_size)
        hits = np.flatnonzero(self.maybe_seed[(seeds >> self.shift).view(np.int64)])
        nearest = self.seeds.take(np.searchsorted(self.seeds, seeds[hits]), mode="clip")
        hits = hits[nearest == seeds[hits]]

        results = [[] for _ in range(len(texts))]
        matched_docs, first_hits = np.unique(doc_indices[hits], return_index=True)
        for doc, doc_hits in zip(matched_docs, np.split(hits, first_hits[1:])):
            start, end = tokenized.bounds[doc : doc + 2]
            results[doc] = list(
                self._tile(
                    tokenized.hashes[start:end],
                    starts[doc_hits] - start,
                    seeds[doc_hits],
                )
            )
        return pa.array(results, pa.list_(_LEAK))

    def _tile(
        self, tokens: np.ndarray, starts: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple]:
        for item, shared_seeds in self._reachable_items(np.unique(seeds)):
            # Tiles consist of shared seeds, so skip the rest of the document. Each skipped span is
            # replaced by a zero sentinel so that tiles cannot cross the gap.
            match_starts = starts[np.isin(seeds, shared_seeds)]
            covered = np.unique(match_starts[:, None] + np.arange(self.seed_size))
            positions = np.union1d(covered, covered + 1)
            text = np.where(
                np.isin(positions, covered), tokens.take(positions, mode="clip"), 0
            )
            pattern = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            tiles = find_greedy_tiles(pattern.tolist(), text.tolist(), self.seed_size)
            n_tiled_tokens = sum(length for _, _, length in tiles)
            if n_tiled_tokens >= self.needed[item]:
                tiles = [
                    (item_pos, int(positions[text_pos]), length)
                    for item_pos, text_pos, length in tiles
                ]
                yield self.item_ids[item], n_tiled_tokens / len(pattern), tiles

    def _reachable_items(self, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that the distinct ``seeds`` cover enough of, with its matching seeds."""
        starts = np.searchsorted(self.seeds, seeds)
        entries = concat_ranges(
            starts, np.searchsorted(self.seeds, seeds, side="right") - starts
        )
        entries = entries[np.argsort(self.seed_places[entries])]
        positions = self.seed_places[entries]
        item_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        items, starts, counts = np.unique(
            item_indices, return_index=True, return_counts=True
        )
        gains = np.minimum(
            np.diff(positions, append=positions[-1] + self.seed_size), self.seed_size
        )
        for i in np.flatnonzero(np.add.reduceat(gains, starts) >= self.needed[items]):
            yield items[i], self.seeds[entries[starts[i] : starts[i] + counts[i]]]


def _split_into_shards(
    items: DataFrame, shard_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Hash-partition distinct items until each shard fits ``shard_bytes`` or has a single item."""
    n_items, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    if n_items > 1 and total_bytes > shard_bytes:
        n_shards = min(math.ceil(1.1 * total_bytes / shard_bytes), n_items)
        shard_id = pmod(xxhash64("item_id", "text", lit(depth)), lit(n_shards))
        for i in range(n_shards):
            yield from _split_into_shards(
                items.filter(shard_id == i), shard_bytes, depth + 1
            )
    elif n_items:
        yield items


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule, shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``leaks``.

    The texts are scanned once per shard. Every pass except the last materializes only the leaks it
    found, keyed by a digest of the document text.
    """
    rows = docs.select(struct("*").alias("row"))
    text = text_or_empty("row.text")
    digest = md5(text).alias("digest")
    no_leaks = array().cast(_LEAKS_TYPE)

    def detect_leaks(items: DataFrame) -> Column:
        shard = broadcast_model(docs.sparkSession, _Shard(items.toArrow(), rule))
        return chunked_udf(lambda texts: shard.value.leaks(texts), _LEAKS_TYPE)(text)

    def materialize_leaks(items: DataFrame) -> DataFrame:
        return materialize(
            rows.select(digest, posexplode(detect_leaks(items))).distinct(), "leaks"
        )

    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    shards = list(_split_into_shards(items, shard_bytes))
    leaks = detect_leaks(shards.pop()) if shards else no_leaks
    if not shards:
        return rows.withColumn("leaks", leaks)
    prior_leaks = reduce(DataFrame.union, map(materialize_leaks, shards))
    prior_leaks = prior_leaks.groupBy("digest").agg(
        collect_list("col").alias("earlier")
    )
    joined = join_lookup(
        rows.select("row", digest), prior_leaks, ["digest"], is_final=True
    )
    return joined.select(
        "row", concat(coalesce("earlier", no_leaks), leaks).alias("leaks")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (sorted by item) for each row of ``docs``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each leak has the ``item_id``, the covered
    fraction of the item, and ``tiles`` as token offsets. Matching ignores case and punctuation.

    Null and empty texts on either side never match. Long texts are not truncated. Duplicate
    documents each get a row, duplicate items count once, and ids may be null. Extra columns are
    ignored. Empty ``docs`` produces no rows, and an empty benchmark produces no leaks.
    """
    return _with_leaks(
        docs.select("doc_id", "text"), benchmark, rule, shard_bytes
    ).select(
        "row.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    docs_with_leaks = _with_leaks(docs, benchmark, rule, shard_bytes)
    return docs_with_leaks.filter(size("leaks") == 0).select("row.*")
