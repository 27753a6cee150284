"""Cross-document passage deduplication using relative Lempel-Ziv parsing.

Each document is factorized against the blocks of all documents with a smaller id. An index prunes
the blocks that cannot produce a long factor:

1. A window's anchor is the minimum hash of its shorter word n-grams, so identical windows have the
   same anchor. Consecutive windows with the same anchor form a block, indexed by that anchor.
2. A block that appears verbatim in an earlier document is a single factor.
3. The remaining blocks are grouped by anchor. Each group is processed in one task, which greedily
   factorizes each block against those of earlier documents.
4. If an anchor has too many distinct blocks for one task, they are split into individual windows,
   each of which either matches in full or is not a factor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    nullif,
    pmod,
    struct,
    when,
)

from tidytill.llm.batches import select_id_and_text, map_chunks, map_groups
from tidytill.llm.factoring import ReferenceIndex
from tidytill.llm.words import TokenizedTexts, build_coverage_mask, concat_ranges
from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import get_shuffle_partitions
from tidytill.scale.skew import join_lookup

_NO_ID = 2**63 - 1
# ``version`` distinguishes different texts with the same id; ``start`` and ``size`` are in words.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "size"]
_SPAN_SCHEMA = "doc_id long, version int, start int, size int"
_BLOCK_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, content long"


def remove_repeated_passages(
    docs: DataFrame, least_words: int = 50, max_blocks: int = 1024
) -> DataFrame:
    """Remove passages of at least ``least_words`` words that occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    as half-open ranges of word indices, and ``text``, the remaining words joined by single spaces.
    Passages are matched against the original input, and repeats within a document are kept.

    Null or empty texts have no words, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Extra columns are ignored, and
    empty input returns no rows. ``max_blocks`` limits the size of the reference index a task holds
    in memory and does not affect the result.
    """
    texts_df = select_id_and_text(docs).select(
        coalesce("doc_id", lit(_NO_ID)).alias("doc_id"),
        F.hash("text").alias("version"),
        "text",
    )
    blocks_df = materialize(
        map_chunks(texts_df, partial(_build_block_index, least_words), _BLOCK_SCHEMA),
        "blocks",
    )
    shared_df = materialize(
        _flag_duplicate_blocks(_filter_shared_anchors(blocks_df).drop("blocks")),
        "shared",
    )
    variants_df = materialize(
        _filter_shared_anchors(shared_df.filter(~col("is_factor"))), "variants"
    )

    # The three joins with texts_df below are in the same query plan, so they reuse one shuffle.
    is_skewed = col("blocks") > max_blocks
    passages_df = map_chunks(
        texts_df.join(
            _collect_spans_by_document(variants_df.filter(~is_skewed), "anchor"),
            _DOCUMENT_KEYS,
        ),
        _extract_passages,
        "anchor long, doc_id long, version int, start int, words string",
    )
    windows_df = map_chunks(
        texts_df.join(
            _collect_spans_by_document(variants_df.filter(is_skewed), "anchor"),
            _DOCUMENT_KEYS,
        ),
        partial(_extract_windows, least_words),
        _BLOCK_SCHEMA,
    )
    factors_df = (
        map_groups(
            passages_df,
            ["anchor"],
            partial(_factorize_passages, least_words),
            _SPAN_SCHEMA,
        )
        .union(shared_df.filter("is_factor").select(*_SPAN_COLUMNS))
        .union(
            _flag_duplicate_blocks(windows_df)
            .filter("is_factor")
            .select(*_SPAN_COLUMNS)
        )
    )
    cleaned_df = map_chunks(
        texts_df.join(_collect_spans_by_document(factors_df), _DOCUMENT_KEYS, "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string",
    )
    return cleaned_df.withColumn("doc_id", nullif("doc_id", lit(_NO_ID)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_block_index(window: int, docs: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(docs["text"])
    anchor_size = max(window // 3, 1)
    ngrams_per_window = window - anchor_size + 1
    ngram_hashes = words.run_hashes(
        np.arange(len(words) - anchor_size + 1), anchor_size
    )
    doc_idx, starts = words.windows(window)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]

    is_boundary = np.ones(len(starts), bool)
    is_boundary[1:] = (anchors[1:] != anchors[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    # An anchor can repeat indefinitely in periodic text, so cap blocks at the normal maximum size.
    idx = np.arange(len(starts))
    block_idx = np.flatnonzero(
        (idx - np.maximum.accumulate(idx * is_boundary)) % ngrams_per_window == 0
    )
    sizes = np.diff(block_idx, append=len(starts)) + window - 1
    doc_idx = doc_idx[block_idx]
    starts = starts[block_idx]
    span_cols = (
        *_take_document_keys(docs, doc_idx),
        starts - words.bounds[doc_idx],
        sizes,
    )
    return (
        *span_cols,
        anchors[block_idx].view(np.int64),
        words.run_hashes(starts, sizes).view(np.int64),
    )


def _filter_shared_anchors(blocks_df: DataFrame) -> DataFrame:
    """Keep blocks whose anchor occurs in multiple documents, adding its ``blocks`` count."""
    anchors_df = (
        blocks_df.groupBy("anchor")
        .agg(
            count("*").alias("blocks"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    return join_lookup(blocks_df, anchors_df, ["anchor"]).filter(
        col("blocks").isNotNull()
    )


def _flag_duplicate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Set ``is_factor`` on blocks that also appear in an earlier document.

    Identical blocks are first compared within salted groups, then only each group's earliest
    document is compared across groups. This avoids straggler tasks even when a block appears in
    a third of all documents.
    """

    def has_earlier_doc(salt_col):
        window_spec = Window.partitionBy("anchor", "content", salt_col)
        return F.min("doc_id").over(window_spec) < col("doc_id")

    salt = pmod(F.hash("doc_id"), lit(get_shuffle_partitions(blocks_df.sparkSession)))
    is_factor = col("is_factor")
    return blocks_df.withColumn("is_factor", has_earlier_doc(salt)).withColumn(
        "is_factor", is_factor | has_earlier_doc(when(is_factor, salt))
    )


def _collect_spans_by_document(spans_df: DataFrame, *extra_cols: str) -> DataFrame:
    spans_agg = collect_set(struct("start", "size", *extra_cols)).alias("spans")
    return spans_df.groupBy(*_DOCUMENT_KEYS).agg(spans_agg)


def _take_document_keys(docs: pa.RecordBatch, doc_idx: np.ndarray) -> list[pa.Array]:
    return [docs[name].take(doc_idx) for name in _DOCUMENT_KEYS]


def _flatten_spans(docs: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten ``spans`` into an array of document indices followed by one array per span field."""
    counts = docs["spans"].value_lengths().fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in docs["spans"].flatten().flatten()]
    return [np.repeat(np.arange(len(docs)), counts), *fields]


def _extract_passages(docs: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(docs["text"])
    doc_idx, starts, sizes, anchors = _flatten_spans(docs)
    passages = words.joined(concat_ranges(words.bounds[doc_idx] + starts, sizes), sizes)
    return (anchors, *_take_document_keys(docs, doc_idx), starts, passages)


def _extract_windows(window: int, docs: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(docs["text"])
    doc_idx, starts, sizes, anchors = _flatten_spans(docs)
    counts = sizes - window + 1
    doc_idx = np.repeat(doc_idx, counts)
    starts = concat_ranges(starts, counts)
    hashes = words.run_hashes(words.bounds[doc_idx] + starts, window).view(np.int64)
    sizes = np.full(len(starts), window)
    return (
        *_take_document_keys(docs, doc_idx),
        starts,
        sizes,
        np.repeat(anchors, counts),
        hashes,
    )


def _factorize_passages(least_words: int, passages: list[tuple]) -> Iterator[tuple]:
    """Factorize one anchor's passages in document order against those of earlier documents."""
    reference, pending_passages = ReferenceIndex(), []
    for _, doc_passages in groupby(sorted(set(passages)), key=itemgetter(0)):
        for words in pending_passages:
            reference.add(words)
        pending_passages = []
        for doc_id, version, offset, passage in doc_passages:
            pending_passages.append(passage.split(" "))
            for start, end in reference.long_factors(pending_passages[-1], least_words):
                yield doc_id, version, offset + start, end - start


def _remove_spans(docs: pa.RecordBatch) -> tuple:
    words = TokenizedTexts(docs["text"])
    doc_idx, starts, sizes = _flatten_spans(docs)
    batch_starts = words.bounds[doc_idx] + starts
    removed_mask = build_coverage_mask(batch_starts, batch_starts + sizes, len(words))
    n_removed = words.per_text(removed_mask)

    spans = [[] for _ in range(len(docs))]
    for i in np.flatnonzero(n_removed):
        doc_mask = removed_mask[words.bounds[i] : words.bounds[i + 1]]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        spans[i] = list(zip(boundaries[0::2], boundaries[1::2]))
    cleaned_texts = words.joined(
        np.flatnonzero(~removed_mask), words.counts - n_removed
    )
    return docs["doc_id"], words.counts, n_removed, spans, cleaned_texts
