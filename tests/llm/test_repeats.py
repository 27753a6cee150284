import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_corpus, read_stored_rows, words
from tests.support.frames import rows
from tidytill.llm import queries
from tidytill.llm.factoring import ReferenceIndex
from tidytill.llm.repeats import remove_repeated_passages

RESULT_COLUMNS = ("n_words", "n_removed", "text")
LETTERS = st.text("abc", max_size=25)


@given(st.lists(LETTERS, max_size=4), LETTERS, st.integers(1, 6))
def test_long_factors_cover_exactly_the_matching_windows(blocks, text, min_length):
    reference = ReferenceIndex()
    for block in blocks:
        reference.add(block)
    starts = range(len(text) - min_length + 1)
    expected = {
        pos
        for pos in starts
        if any(text[pos : pos + min_length] in block for block in blocks)
    }
    factors = reference.long_factors(text, min_length)
    assert {
        pos for start, end in factors for pos in range(start, end - min_length + 1)
    } == expected


def test_finds_match_across_greedy_boundary():
    reference = ReferenceIndex()
    reference.add("abc")
    reference.add("bcde")
    assert list(reference.long_factors("abcde", 4)) == [(1, 5)]


@pytest.mark.parametrize("most_blocks", [4, 10_000])
def test_overlapping_repeats_match_brute_force(any_session, most_blocks):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(90)]
    texts += [
        " ".join(words(seed, 9) + words(0, 14) + words(-seed - 99, 9))
        for seed in range(60)
    ]
    texts += ["z " * 200, "z " * 9, "y z " * 40, "z y " * 5] + [
        " ".join(words(1, 30))
    ] * 70
    docs = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))
    cleaned_df = remove_repeated_passages(
        make_corpus(any_session, docs), 10, most_blocks
    )
    assert collect_by_id(cleaned_df, *RESULT_COLUMNS) == brute_force.remove_repeats(
        docs, 10
    )


def test_handles_edge_case_texts_and_minimum_passage_length(spark):
    long_doc = words(1, 80_000)
    texts = [
        " ".join(long_doc),
        None,
        "",
        "\t",
        "\n ".join(long_doc[5:54]),
        "\n ".join(long_doc[5:55]),
    ]
    texts += [
        " ".join(long_doc[:50]).upper(),
        " ".join(["new", *long_doc[-60:], "end", *long_doc[:70_000]]),
    ]
    docs = list(enumerate(texts))
    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, docs)), *RESULT_COLUMNS, "spans"
    )
    assert {key: row[:3] for key, row in actual.items()} == brute_force.remove_repeats(
        docs, 50
    )
    assert [actual[doc_id][3] for doc_id in (4, 5, 7)] == [
        [],
        [(0, 50)],
        [(1, 61), (62, 70_062)],
    ]


def test_handles_duplicate_and_null_ids(spark):
    docs = [(1, "a b c"), (1, "a b c"), (2, "x a b c"), (2, "q"), (None, "a b c d")]
    cleaned_df = remove_repeated_passages(make_corpus(spark, docs), least_words=3)
    assert rows(cleaned_df, "doc_id", "text") == [
        (None, "d"),
        *docs[:2],
        (2, "q"),
        (2, "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    result_df = queries.repeated_passages(spark, data_root / "sf0.01")
    assert collect_by_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (n_words, n_removed, brute_force.sha256(text))
        for doc_id, (n_words, n_removed, text) in brute_force.remove_repeats(
            docs, 50
        ).items()
    }
