import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_corpus, read_stored_rows, table, words
from tests.support.frames import rows
from tests.support.sessions import physical_plan
from tidytill.llm import queries
from tidytill.llm.decontamination import SHARD_BYTES, drop_contaminated, find_leaks
from tidytill.llm.tiling import find_greedy_tiles

ITEM, OTHER_ITEM = words(1, 40), words(2, 20)
TOKENS = st.lists(st.integers(1, 3), max_size=40)


def make_benchmark(spark, items=((1, ITEM), (1, ITEM), (2, OTHER_ITEM))):
    edge_cases = [
        (3, None),
        (4, ""),
        (5, "so it is"),
        (6, "這是一個編造出來的測試句子"),
    ]
    data = [(item_id, " ".join(item)) for item_id, item in items]
    return table(spark, "item_id long, text string", data + edge_cases)


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_len):
    assert find_greedy_tiles(pattern, text, min_len) == brute_force.tiles(
        pattern, text, min_len
    )


def test_tiles_long_repetitive_texts_without_truncation():
    assert find_greedy_tiles([1] * 2000, [1] * 100_000, 4) == [(0, 0, 2000)]
    tiles = find_greedy_tiles([1, 1, 1, 1, 1, 3] * 300, [1, 1, 1, 1, 2] * 20_000, 4)
    assert tiles == [(6 * i, 5 * i, 4) for i in range(300)]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 400])
def test_detects_verbatim_reordered_and_reworded_items(spark, shard_bytes):
    filler = words(3, 10)
    texts = {
        "reordered": filler + ITEM[25:] + ["so"] + ITEM[:10] + filler + ITEM[10:25],
        "shouted": [f"“{word.upper()}”," for word in ITEM],
        "reworded": [word if i % 10 else "other" for i, word in enumerate(ITEM)],
        "half": ITEM[:20],
        "both after a long text": words(4, 90_000) + OTHER_ITEM + ITEM,
        "without spaces": ["前言這是一個編造出來的測試句子。"],
        "less than half, thrice": ITEM[:19] * 3,
        "scattered": ITEM[::-1] + ["so it is"],
        "empty": [],
    }
    docs = make_corpus(spark, [*enumerate(map(" ".join, texts.values())), (9, None)])
    leaks = collect_by_id(
        find_leaks(docs, make_benchmark(spark), shard_bytes=shard_bytes), "leaks"
    )
    assert [[leak[:2] for leak in leaks[doc_id]] for doc_id in range(10)] == [
        *([(1, coverage)] for coverage in (1.0, 1.0, 0.9, 0.5)),
        [(1, 1.0), (2, 1.0)],
        [(6, 1.0)],
        *[[]] * 4,
    ]
    assert leaks[0][0].tiles == [(10, 46, 15), (25, 10, 15), (0, 26, 10)]


def test_passage_counts_once_toward_item_coverage(spark):
    docs = make_corpus(spark, [(1, " ".join(ITEM[:9])), (2, " ".join(ITEM[:9] * 2))])
    leaks_df = find_leaks(docs, make_benchmark(spark, [(None, ITEM[:9] * 4)]))
    assert collect_by_id(leaks_df, "contaminated") == {1: False, 2: True}


def test_drop_contaminated_preserves_clean_rows_and_columns_without_shuffle(spark):
    docs = make_corpus(
        spark, [(1, " ".join(ITEM)), (2, "clean"), (2, "clean"), (None, None)]
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark))
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "leaks") == [
        (doc_id, "own leaks") for doc_id in (None, 2, 2)
    ]
    assert "Exchange" not in physical_plan(clean_df)


def test_sharding_preserves_results_with_duplicate_rows_and_items(any_session):
    text = " ".join(ITEM + OTHER_ITEM)
    docs = make_corpus(
        any_session, [(1, text), (1, text), (None, text), (1, "clean"), (2, None)]
    )
    items = make_benchmark(
        any_session, [(1, ITEM), (1, [*ITEM, "!"]), (None, OTHER_ITEM)]
    )
    sharded_rows = find_leaks(docs, items, shard_bytes=400).collect()
    assert sorted(map(str, sharded_rows)) == sorted(
        map(str, find_leaks(docs, items).collect())
    )
    assert sorted(len(row.leaks) for row in sharded_rows) == [0, 0, 3, 3, 3]
    assert rows(drop_contaminated(docs, items, shard_bytes=400), "doc_id") == [
        (1,),
        (2,),
    ]


def test_empty_tables(spark):
    assert find_leaks(make_corpus(spark, []), make_benchmark(spark)).collect() == []
    empty_benchmark = make_benchmark(spark).limit(0)
    assert rows(find_leaks(make_corpus(spark, [(1, "a")]), empty_benchmark)) == [
        (1, False, [])
    ]


def test_query_flags_documents_containing_benchmark_items(spark, data_root):
    sf_dir = data_root / "sf0.01"
    items = [
        " ".join(text.split())
        for (text,) in read_stored_rows(sf_dir, "benchmark", "text")
    ]
    expected = {
        doc_id: any(item in " ".join(text.split()) for item in items)
        for doc_id, text in read_stored_rows(sf_dir, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_leaks(spark, sf_dir), "contaminated")
        == expected
    )
