import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_corpus, read_stored_rows, words
from tests.support.frames import rows
from tidytill.llm import queries
from tidytill.llm.minhash import MinHash
from tidytill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tidytill.llm.rare_shingles import build_rare_shingle_buckets

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] = f"edit{rng.random()}"
    return edited


def test_minhash_estimates_correct_for_random_collisions():
    minhash, errors = MinHash(), {}
    for overlap in (0, 100, 172):
        for seed in range(40):
            tokens = words(seed, 404 - overlap)
            pair = pa.array([" ".join(tokens[:204]), " ".join(tokens[-204:])])
            left, right = minhash.unpack(
                minhash.pack(minhash.minima(minhash.shingle_sets(pair)))
            )
            error = minhash.estimate(left, right) - overlap / (400 - overlap)
            errors.setdefault(overlap, []).append(error)
    assert all(
        abs(np.mean(sample)) < 0.02 and np.std(sample) < 0.06
        for sample in errors.values()
    )
    assert len(minhash.pack(minhash.minima([np.arange(3)]))[0]) == 256 * 2 // 8


def test_rejects_invalid_minhash_config():
    with pytest.raises(ValueError):
        MinHash(hashes=100)


def test_clusters_near_threshold_match_brute_force_with_small_blocks(any_session):
    rng, texts = random.Random(1), []
    texts += [
        apply_random_edits(words(1, 100), rng.randint(0, 5), rng) for _ in range(90)
    ]
    texts += [words(2, 400)[start : start + 100] for start in range(0, 300, 10)]
    texts += [words(3, 60) + words(100 + seed, 22) for seed in range(40)]
    texts += [words(4, 30)] * 80
    ids = rng.sample(range(-50, 10_000), len(texts))
    docs = list(zip(ids, map(" ".join, texts)))
    actual = collect_by_id(
        near_duplicate_groups(make_corpus(any_session, docs), block_size=6),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.find_near_duplicates(docs)
    assert 50 < sum(is_kept for _, _, is_kept in actual.values()) < 100


def get_rare_buckets(spark, texts):
    df = build_rare_shingle_buckets(make_corpus(spark, enumerate(texts)), MinHash())
    return collect_by_id(
        df.groupBy("doc_id").agg(collect_set("bucket").alias("own")), "own"
    )


def test_near_duplicates_always_share_a_rare_shingle(spark):
    rng, source = random.Random(2), words(6, 40)
    texts = [
        " ".join(source[rng.randint(0, 12) : rng.randint(13, 40)]) for _ in range(150)
    ]
    sets = list(map(brute_force.shingles, texts))
    buckets = get_rare_buckets(spark, texts)
    margins = {
        (left, right): 4 * len(sets[left] & sets[right])
        - 3 * len(sets[left] | sets[right])
        for left, right in combinations(range(len(texts)), 2)
    }
    duplicate_pairs = [pair for pair, margin in margins.items() if margin >= 0]
    assert 0 in margins.values()
    assert all(
        set(buckets[left]) & set(buckets[right]) for left, right in duplicate_pairs
    )


def test_shared_template_below_threshold_produces_no_buckets(spark):
    texts = [" ".join(words(7, 100) + words(200 + seed, 17)) for seed in range(30)]
    assert get_rare_buckets(spark, texts) == {}


def test_edges_into_and_within_hot_buckets_match_brute_force(any_session):
    rng, template = random.Random(3), words(8, 100)
    texts = [template + words(300 + seed, rng.randint(14, 70)) for seed in range(250)]
    texts += [apply_random_edits(text, rng.randint(1, 5), rng) for text in texts[:60]]
    texts += [text[25:] for text in texts[60:120]]
    docs = list(zip(rng.sample(range(-50, 10_000), len(texts)), map(" ".join, texts)))
    actual = collect_by_id(
        near_duplicate_groups(make_corpus(any_session, docs), block_size=4),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.find_near_duplicates(docs)


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    tokens = words(5, 60_000)
    texts = [
        None,
        "",
        " \n\t",
        "Hi",
        "hI\n",
        "hi there",
        "É a",
        "é a",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "x " * 99,
    ]
    texts += [
        "x x x x x",
        " ".join(tokens),
        " ".join(tokens[:50_000]),
        " ".join(tokens[:30_000]),
    ]
    docs = list(enumerate(texts))
    actual = collect_by_id(
        near_duplicate_groups(make_corpus(spark, docs)), *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicates(docs)
    assert [doc_id for doc_id, _ in docs if not actual[doc_id][2]] == [4, 11, 15, 17]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_corpus(
        spark, [(2, "a b"), (1, "a b"), (1, "a b"), (None, "a b"), (3, None), (4, None)]
    )
    dedup_df = drop_near_duplicates(docs)
    assert dedup_df.columns == docs.columns
    assert rows(dedup_df, "doc_id", "rank") == [
        (doc_id, "own rank") for doc_id in (None, 1, 3, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    actual = collect_by_id(
        queries.near_duplicates(spark, data_root / "sf0.01"), *RESULT_COLUMNS
    )
    assert actual == brute_force.find_near_duplicates(docs)
