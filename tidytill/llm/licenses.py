"""License detection by Dice coefficient over word bigrams, using only column expressions.

A license may be a whole document, a header or a single sentence, so the full text and each
paragraph, line and sentence are normalised and compared with the templates. Segments that resemble
a template are compared too, which detects a license regardless of formatting.
Two prefilters skip most comparisons without introducing false negatives:

- Size bound. A passage with ``n`` bigrams, ``k`` of which occur in any template, scores at most
  ``2 min(k, m) / (n + m)`` against a template with ``m`` bigrams.
- Keywords. Each template has a few long words, at least one of which a passage must contain to
  reach the threshold.
"""

import json
import zlib
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    crc32,
    exists,
    expr,
    flatten,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidytill.llm.expressions import with_value
from tidytill.llm.license_templates import TEMPLATES

# Spelling variants mapped to their canonical form.
_EQUIVALENTS = {"licence": "license", "https": "http"}
# Delimiters for paragraphs (a line without letters or digits), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s++(?!\d)|\n")
# Maximum consecutive non-template bigrams allowed in a run, e.g. for a copyright holder's name.
_MAX_GAP = 8
# Templates with fewer bigrams are titles or notices. Their first and last bigrams distinguish a
# grant from a mention and one version from another, so within a sentence they are anchored at both
# ends rather than matched as a run.
_MIN_BODY_LENGTH = 20
_HASH_SET_TYPE = "array<array<string>>"
_TEMPLATES_TYPE = f"""array<struct<
    license: string, size: int, length: int, first: string, last: string, bigrams: {_HASH_SET_TYPE}
>>"""


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens with canonical spelling."""
    text = lower(replace(text, lit("I"), lit("i")))
    for variant, canonical in _EQUIVALENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]++"), 0)


def _ordered_bigrams(words: Column) -> Column:
    """Return all word bigrams in order, including duplicates."""
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return array_compact(bigrams)


def _distinct_bigrams(words: Column) -> Column:
    return array_distinct(_ordered_bigrams(words))


def _build_hash_set(bigrams: Collection[str]) -> list[list[str]]:
    """Group distinct bigrams into hash buckets, since Spark array and map lookups are linear."""
    buckets = [[] for _ in range(len(bigrams) // 4 + 1)]
    for bigram in sorted(bigrams):
        buckets[zlib.crc32(bigram.encode()) % len(buckets)].append(bigram)
    return buckets


def _hash_set_contains(buckets: Column, bigram: Column) -> Column:
    bucket = crc32(bigram.cast("binary")) % F.size(buckets)
    return array_contains(get(buckets, bucket.cast("int")), bigram)


def _filter_in_hash_set(bigrams: Column, buckets: Column) -> Column:
    return F.filter(bigrams, lambda bigram: _hash_set_contains(buckets, bigram))


def _shared_bigrams(bigrams: Column, template: Column) -> Column:
    return _filter_in_hash_set(bigrams, template["bigrams"])


def _dice(overlap: Column, size: Column, template: Column) -> Column:
    return 2 * overlap / (size + template["size"])


def _matching_runs(bigrams: Column, template: Column) -> Column:
    """Find runs of template bigrams, allowing short gaps, and return each run's bigram set."""

    def tag_bigram(bigram: Column) -> Column:
        return concat(
            when(_hash_set_contains(template["bigrams"], bigram), "+").otherwise("-"),
            bigram,
        )

    pattern = rf"\+([^+-]++(?:(?:-[^+-]++){{0,{_MAX_GAP}}}+\+[^+-]++)*+)"
    runs = regexp_extract_all(
        array_join(transform(bigrams, tag_bigram), ""), lit(pattern)
    )
    return transform(runs, lambda run: array_distinct(split(run, "[+-]")))


def _anchored_segment(
    bigrams: Column, start: Column, template: Column, least_dice: float
) -> Column:
    """Return the distinct bigrams from ``start`` through the template's last bigram.

    Uses the occurrence nearest the expected end position. Returns null if that bigram does not
    occur within the length allowed by the size bound.
    """
    max_length = ceil(template["length"] * (2 / least_dice - 1))
    positions = sequence(
        start, least(start + max_length, F.size(bigrams)).cast("int") - 1
    )
    ends = F.filter(positions, lambda i: get(bigrams, i) == template["last"])
    expected_end = start + template["length"] - 1
    nearest = array_min(
        transform(ends, lambda i: struct(F.abs(i - expected_end), i.alias("at")))
    )

    def extract_segment(end: Column) -> Column:
        length = end - start + 1
        segment = transform(sequence(start, end), lambda i: get(bigrams, i))
        return when(
            _dice(length, length, template) >= least_dice, array_distinct(segment)
        )

    return with_value(nearest["at"], extract_segment)


def _matching_segments(
    bigrams: Column, known_bigrams: Column, templates: Column, least_dice: float
) -> Column:
    """Extract candidate segments per template and return the bigram sets of those that match it."""

    def could_match(template: Column) -> Column:
        def can_reach_threshold(overlap: Column) -> Column:
            return _dice(overlap, overlap, template) >= least_dice

        has_first, has_last = (
            array_contains(known_bigrams, template[field])
            for field in ("first", "last")
        )
        is_candidate = can_reach_threshold(F.size(known_bigrams)) & (
            (template["size"] >= _MIN_BODY_LENGTH) | has_first & has_last
        )
        return is_candidate & with_value(
            F.size(_shared_bigrams(known_bigrams, template)), can_reach_threshold
        )

    def match_template(template: Column) -> Column:
        def keep_if_similar(segment: Column) -> Column:
            dice = _dice(
                F.size(_shared_bigrams(segment, template)), F.size(segment), template
            )
            return when(segment.isNotNull() & (dice >= least_dice), segment)

        def match_at(bigram: Column, start: Column) -> Column:
            segment = with_value(
                _anchored_segment(bigrams, start, template, least_dice), keep_if_similar
            )
            return when(bigram == template["first"], segment)

        runs = transform(_matching_runs(bigrams, template), keep_if_similar)
        runs = when(template["size"] >= _MIN_BODY_LENGTH, runs).otherwise(array())
        return array_compact(concat(transform(bigrams, match_at), runs))

    return flatten(transform(F.filter(templates, could_match), match_template))


def _best_match(
    bigrams: Column, known_bigrams: Column, templates: Column, least_dice: float
) -> Column:
    def is_within_bounds(template: Column) -> Column:
        max_overlap = least(F.size(known_bigrams), template["size"])
        return _dice(max_overlap, F.size(bigrams), template) >= least_dice

    def score_template(template: Column) -> Column:
        def build_match(shared: Column) -> Column:
            rank = -_dice(F.size(shared), F.size(bigrams), template)
            name = template["license"]
            return struct(
                rank.alias("rank"), name.alias("license"), shared.alias("shared")
            )

        return with_value(_shared_bigrams(known_bigrams, template), build_match)

    return array_min(transform(F.filter(templates, is_within_bounds), score_template))


def _drop_fragments(matches: Column) -> Column:
    """Drop inexact matches contained in a larger match, such as half of a line-wrapped notice."""

    def is_fragment(match: Column) -> Column:
        def is_strict_superset(other: Column) -> Column:
            is_larger = F.size(other["shared"]) > F.size(match["shared"])
            return is_larger & (
                F.size(array_except(match["shared"], other["shared"])) == 0
            )

        return (-match["rank"] < 1) & exists(matches, is_strict_superset)

    return F.filter(matches, lambda match: ~is_fragment(match))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Normalise templates and extract their bigrams with the expressions used for documents."""
    raw_templates = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    prepared = transform(
        raw_templates,
        lambda entry: struct(
            entry[0], with_value(normalised_words(entry[1]), _ordered_bigrams)
        ),
    )
    return [
        {
            "license": name,
            "size": len(set(bigrams)),
            "length": len(bigrams),
            "first": bigrams[0],
            "last": bigrams[-1],
            "bigrams": list(dict.fromkeys(bigrams)),
        }
        for name, bigrams in spark.range(1, numPartitions=1).select(prepared).first()[0]
        if bigrams
    ]


def _prefilter_words(templates: list[dict], least_dice: float) -> set[str]:
    """Return keywords such that any passage matching a template contains at least one."""
    keywords = set()
    for template in templates:
        uncovered = [
            bigram
            for bigram in map(str.split, template["bigrams"])
            if keywords.isdisjoint(bigram)
        ]
        while 2 * len(uncovered) / (len(uncovered) + template["size"]) >= least_dice:
            keyword = max((word for bigram in uncovered for word in bigram), key=len)
            keywords.add(keyword)
            uncovered = [bigram for bigram in uncovered if keyword not in bigram]
    return keywords


def _in_list_sql(values) -> str:
    """Build an ``IN`` predicate for normalised words. Long lists build much faster as SQL."""
    literals = ", ".join(f"'{value}'" for value in sorted({"", *values}))
    return f"value -> value IN ({literals})"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``dice`` score and all ``licenses`` per row.

    ``templates`` holds (license, template text) pairs. Each passage matches at most one license,
    the most similar. The best match is the one sharing the most bigrams with its passage, so a full
    license text outranks the copyright line above it. Ties are broken by highest score, then by
    license name. An inexact match is dropped if a larger match contains all of its shared bigrams.

    Rows with no match, including null or empty text, get a null ``license`` and ``dice`` and an
    empty ``licenses`` array. Text is never truncated. Duplicate rows each get a result, IDs may be
    null, extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("least_dice must be above 0 and at most 1")
    prepared = _prepare_templates(docs.sparkSession, templates)
    hashed = [
        template | {"bigrams": _build_hash_set(template["bigrams"])}
        for template in prepared
    ]
    templates_col = from_json(lit(json.dumps(hashed)), _TEMPLATES_TYPE)
    vocabulary = _build_hash_set(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    vocabulary = from_json(lit(json.dumps(vocabulary)), _HASH_SET_TYPE)
    is_keyword = _in_list_sql(_prefilter_words(prepared, least_dice))

    def with_lookups(func: Callable[[Column, Column], Column]) -> Column:
        """Bind both lookups once per row: Spark does not constant-fold them on local relations."""
        return with_value(
            templates_col, lambda t: with_value(vocabulary, lambda v: func(t, v))
        )

    def find_segments(templates_col: Column, vocabulary: Column) -> Column:
        bigrams = col("pairs")
        known_bigrams = array_distinct(_filter_in_hash_set(bigrams, vocabulary))
        return with_value(
            known_bigrams,
            lambda known: _matching_segments(bigrams, known, templates_col, least_dice),
        )

    def find_best_matches(templates_col: Column, vocabulary: Column) -> Column:
        known_bigrams = transform(
            "bigrams", lambda bigrams: _filter_in_hash_set(bigrams, vocabulary)
        )
        return zip_with(
            "bigrams",
            known_bigrams,
            lambda bigrams, known: _best_match(
                bigrams, known, templates_col, least_dice
            ),
        )

    text = col("text")
    passages = concat(
        array(text), *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
    )
    passages = transform(array_distinct(passages), normalised_words)
    passage_matches = when(col("bigrams").isNotNull(), with_lookups(find_best_matches))
    matches = F.filter(passage_matches, lambda match: -match["rank"] >= least_dice)
    matches = with_value(array_distinct(matches), _drop_fragments)
    segments = when(col("pairs").isNotNull(), with_lookups(find_segments))
    matches_by_overlap = transform(
        "matches", lambda match: struct(-F.size(match["shared"]), match.alias("match"))
    )
    best = array_min(matches_by_overlap)["match"]
    return (
        docs.select("doc_id", text.cast("string").alias("text"))
        .withColumn("words", normalised_words(text))
        .withColumn("words", when(expr(f"exists(words, {is_keyword})"), col("words")))
        .withColumn("pairs", _ordered_bigrams(col("words")))
        .withColumn("passages", when(col("words").isNotNull(), passages))
        .withColumn(
            "passages", expr(f"filter(passages, own -> exists(own, {is_keyword}))")
        )
        .select(
            "doc_id",
            concat(transform("passages", _distinct_bigrams), segments).alias("bigrams"),
        )
        .select("doc_id", matches.alias("matches"))
        .select(
            "doc_id",
            best["license"].alias("license"),
            (-best["rank"]).alias("dice"),
            coalesce(sort_array(array_distinct("matches.license")), array()).alias(
                "licenses"
            ),
        )
    )
