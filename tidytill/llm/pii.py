"""PII detection and redaction using fixed patterns and weakly supervised span classifiers.

The first pass aggregates labeling function votes over all candidates in the corpus. These counts
are used to estimate each function's accuracy and to train one classifier per PII kind. The second
pass applies the classifiers. Only the counts are shuffled.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidytill.llm.batches import chunked_udf, map_chunks, text_or_empty
from tidytill.llm.pii_labelers import (
    KINDS,
    LABELERS,
    BINARY_FEATURES,
    find_candidates,
    extract_features,
)
from tidytill.llm.pii_patterns import find_base_spans
from tidytill.llm.weak_supervision import LabelPriors, SpanClassifier

PiiModel = Mapping[str, SpanClassifier]

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"
_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("is_base", pa.bool_()),
    ]
)
_KIND_ORDER = {kind: index for index, kind in enumerate(KINDS)}


def _count_features(docs: pa.RecordBatch) -> tuple:
    counts = Counter(
        (candidate.kind, extract_features(candidate))
        for _, candidate in find_candidates(docs["text"])
    )
    return (
        [kind for kind, _ in counts],
        [features for _, features in counts],
        list(counts.values()),
    )


def fit_pii_model(docs: DataFrame, priors: LabelPriors = LabelPriors()) -> PiiModel:
    """Train one classifier per PII kind from the votes on all candidates in ``docs``.

    If a kind has no candidates, e.g. on empty input, its classifier relies on ``priors`` alone.
    """
    partial_counts = map_chunks(
        docs.select(text_or_empty().alias("text")),
        _count_features,
        "kind string, evidence array<tinyint>, candidates long",
    )
    totals = sorted(
        partial_counts.groupBy("kind", "evidence").sum("candidates").collect()
    )
    model = {}
    for kind in KINDS:
        matrix = np.array(
            [[*features, count] for name, features, count in totals if name == kind],
            float,
        )
        matrix = matrix.reshape(-1, len(LABELERS) + len(BINARY_FEATURES) + 1)
        model[kind] = SpanClassifier.train(
            matrix[:, :-1], matrix[:, -1], len(LABELERS), priors
        )
    return model


def _detect_spans(model: PiiModel, texts: pa.Array) -> list[list[tuple]]:
    """Return each text's spans sorted by start and kind, dropping nested classifier spans."""
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")).tolist():
        spans_by_row[row] = [
            (*span, True) for span in find_base_spans(texts[row].as_py())
        ]
    for row, candidate in find_candidates(texts):
        if model[candidate.kind].probability(extract_features(candidate)) > 0.5:
            spans_by_row[row].append(
                (candidate.kind, candidate.start, candidate.end, False)
            )

    for spans in filter(None, spans_by_row):
        retained, max_end = [], 0
        for kind, start, end, is_base in sorted(
            spans, key=lambda s: (s[1], -s[2], not s[3])
        ):
            if is_base or end > max_end:
                retained.append((kind, start, end, is_base))
            max_end = max(max_end, end)
        spans[:] = sorted(
            retained, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2])
        )
    return spans_by_row


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, with spans sorted by start and then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and an
    ``is_base`` flag for fixed-pattern matches. If no model is given, one is fitted on ``docs``.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows each
    produce a result and each contribute votes. Null ids are allowed, extra columns are ignored, and
    empty input returns no rows.
    """
    model = model or fit_pii_model(docs)
    spans_udf = chunked_udf(
        lambda texts: pa.array(_detect_spans(model, texts), pa.list_(_SPAN)),
        _SPANS_TYPE,
    )
    return docs.select("doc_id", spans_udf(text_or_empty()).alias("spans"))


def _redact(model: PiiModel, texts: pa.Array) -> pa.Array:
    spans_by_row = _detect_spans(model, texts)
    redacted = []
    for row, spans in enumerate(spans_by_row):
        if spans:
            text, parts, cursor = texts[row].as_py(), [], 0
            for kind, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
    has_spans = pa.array(map(bool, spans_by_row), pa.bool_())
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace each :func:`find_pii` span with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Null texts remain null.
    """
    redact_udf = chunked_udf(partial(_redact, model or fit_pii_model(docs)), "string")
    return docs.withColumn(
        "text", when(col("text").isNotNull(), redact_udf(text_or_empty()))
    )
