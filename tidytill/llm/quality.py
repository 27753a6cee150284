"""Document quality filtering on text statistics: two fixed rules, then an isolation forest.

The forest is trained on documents labelled good. Any document isolated by only a few random splits
is anomalous, which also catches types of low-quality text missing from the labels. The rejection
threshold is chosen to minimize classification errors on all labelled documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, xxhash64

from tidytill.llm.batches import chunked_udf, select_id_and_text, text_or_empty
from tidytill.llm.isolation import IsolationForest
from tidytill.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    build_byte_mask,
    build_coverage_mask,
    mix64,
)
from tidytill.scale.scratch import materialize, materialize_if_large
from tidytill.scale.sizes import is_broadcastable

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
_SHORT_WORD_BYTES = 3
# Counts up to these limits are normal even in short texts, e.g. a phone number or a single typo.
_FEATURE_TOLERANCES = {
    "n_digits": 30,
    "n_punctuation": 8,
    "n_doubled_words": 1,
    "n_dup_lines": 1,
}
# Scores are quantized to this many bins to bound the size of the calibration histogram.
_SCORE_BINS = 10_000

# Byte masks for the character classes to count. Each code point is counted by its leading byte.
_CHARACTER_COUNTS = {
    "word_chars": build_byte_mask(
        set(range(256)) - set(WHITE_SPACE) - set(range(0x80, 0xC0))
    ),
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
    "n_punctuation": build_byte_mask(set(string.punctuation.encode()) - set(b".,")),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)


def _count_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.bytes_in(build_byte_mask(b"\n")))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    _, first_indices = np.unique(
        words.span_hashes(starts, ends) ^ mix64(rows), return_index=True
    )
    line_counts = np.bincount(rows, minlength=len(words.counts))
    distinct_counts = np.bincount(rows[first_indices], minlength=len(words.counts))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    rows, starts = words.windows(REPEAT_WINDOW)
    keys = words.run_hashes(starts, REPEAT_WINDOW) ^ mix64(rows)
    order = np.argsort(keys)
    dup_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    dup_starts = starts[order[np.append(dup_indices, dup_indices + 1)]]
    return words.per_text(
        build_coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW, len(words))
    )


def _count_doubled_words(words: TokenizedTexts) -> np.ndarray:
    rows, starts = words.windows(2)
    is_doubled = words.hashes[starts] == words.hashes[starts + 1]
    return np.bincount(rows[is_doubled], minlength=len(words.counts))


def _count(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    counts = {
        "n_words": words.counts,
        "n_short_words": words.per_text(words.ends - words.starts <= _SHORT_WORD_BYTES),
        "n_doubled_words": _count_doubled_words(words),
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(words),
    }
    for name, mask in _CHARACTER_COUNTS.items():
        counts[name] = np.add.reduceat(
            words.bytes_in(mask), words.offsets[:-1], dtype=np.int32
        )
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def compute_rule_statistics(text: Column) -> Column:
    """Compute a struct of :data:`STATISTICS` for a non-null text column.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by repeated word 5-grams, including the first occurrence.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return chunked_udf(_count, f"struct<{fields}>")(text)


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive for further evaluation."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _compute_ratio_features(counts: pa.StructArray) -> np.ndarray:
    """Compute length-normalized features for the isolation forest."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        excess = counts.field(numerator).to_numpy() - _FEATURE_TOLERANCES.get(
            numerator, 0
        )
        return np.clip(
            excess / np.maximum(counts.field(denominator).to_numpy(), 1), 0, 1
        )

    return np.column_stack(
        [
            ratio("n_words", "word_chars"),
            ratio("n_short_words", "n_words"),
            ratio("n_symbols", "n_words"),
            ratio("n_punctuation", "n_words"),
            ratio("n_capitals", "word_chars"),
            ratio("n_digits", "word_chars"),
            ratio("n_doubled_words", "n_words"),
            ratio("n_dup_lines", "n_lines"),
            ratio("n_repeat_words", "n_words"),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum accepted score. Without a forest, all scores are 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def score(self, counts: Column) -> Column:
        """Compute the anomaly score from a :func:`compute_rule_statistics` struct."""

        def anomaly_score(batch: pa.Array) -> pa.Array:
            return pa.array(self._scores(batch))

        return arrow_udf(anomaly_score, "double")(counts)

    def keeps(self, counts: Column, score: Column) -> Column:
        """Return whether a text passes the base rules and threshold. Also accepts NumPy arrays."""
        return ~fails_base_rules(counts) & (score <= self.threshold)

    def keeps_text(self, text: Column) -> Column:
        """Return whether a non-null text passes, counting and scoring in a single Python worker."""

        def passes_filter(batch: pa.Array) -> pa.Array:
            counts = {name: batch.field(name).to_numpy() for name in STATISTICS}
            return pa.array(self.keeps(counts, self._scores(batch)))

        return arrow_udf(passes_filter, "boolean")(compute_rule_statistics(text))

    def _scores(self, counts: pa.StructArray) -> np.ndarray:
        if self.forest is None:
            return np.zeros(len(counts))
        return (
            np.rint(self.forest.scores(_compute_ratio_features(counts)) * _SCORE_BINS)
            / _SCORE_BINS
        )


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and its :func:`compute_rule_statistics` as ``counts``."""
    counts = compute_rule_statistics(col("text")).alias("counts")
    return materialize(select_id_and_text(docs).select("doc_id", counts), "statistics")


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, training_rows: int = 20_000
) -> QualityModel:
    """Fit the forest on at most ``training_rows`` good documents; calibrate on all labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and
    conflicting labels resolve to bad. If fewer than two good documents or no bad documents pass the
    base rules, calibration is not possible and the model applies only the base rules.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    labelled = stats_df.filter(~fails_base_rules(col("counts"))).join(
        doc_labels, "doc_id"
    )
    labelled = materialize(labelled, "labelled")
    training_stats = _sample_statistics(labelled.filter("good"), training_rows)
    if len(training_stats) < 2:
        return QualityModel()
    forest = IsolationForest.fit(_compute_ratio_features(training_stats))
    histogram = labelled.groupBy(
        QualityModel(forest).score(col("counts")).alias("score")
    ).agg(count_if("good"), count_if(~col("good")))
    return QualityModel(
        forest, _find_best_threshold(*np.array(sorted(histogram.collect())).T)
    )


def _sample_statistics(stats_df: DataFrame, size: int) -> pa.StructArray:
    """Deterministically sample counts for up to ``size`` documents, regardless of partitioning."""
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    id_hash = xxhash64("doc_id")
    modulus = max(stats_df.count() // (2 * size), 1)
    sample_df = (
        stats_df.filter(id_hash % modulus == 0).orderBy(id_hash, "counts").limit(size)
    )
    return sample_df.select("counts").toArrow()["counts"].combine_chunks()


def _find_best_threshold(
    scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> float:
    """Return the midpoint between scores that minimizes errors, preferring the highest on ties."""
    errors = np.cumsum(n_bad) + n_good.sum() - np.cumsum(n_good)
    best_idx = np.flatnonzero(errors == errors.min())[-1]
    return (
        1.0
        if best_idx == len(scores) - 1
        else float(scores[best_idx : best_idx + 2].mean())
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = 20_000
) -> DataFrame:
    """Return each row's id, statistics, ``base_failed``, ``kept`` and ``anomaly_score``.

    Null or empty texts have no words and fail the base rules. Long texts are never truncated.
    Duplicate rows and rows with null ids are evaluated normally, extra columns are ignored, and
    empty input returns no rows. See :func:`fit_quality_model` for the format of ``labels``.
    """
    stats_df, counts = measure(docs), col("counts")
    model = fit_quality_model(stats_df, labels, training_rows)
    return stats_df.withColumn("anomaly_score", model.score(counts)).select(
        "doc_id",
        "counts.*",
        fails_base_rules(counts).alias("base_failed"),
        model.keeps(counts, col("anomaly_score")).alias("kept"),
        "anomaly_score",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = 20_000
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, preserving all columns.

    To avoid shuffling text, statistics are computed twice for the documents read during fitting:
    the labelled ones if their ids fit the broadcast threshold, otherwise all of them. The fitted
    model is the same either way.
    """
    ids = materialize_if_large(labels.select("doc_id").distinct(), "ids")
    labelled = (
        docs.join(broadcast(ids), "doc_id", "semi") if is_broadcastable(ids) else docs
    )
    model = fit_quality_model(measure(labelled), labels, training_rows)
    return docs.filter(model.keeps_text(text_or_empty()))
