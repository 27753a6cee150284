import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    generate_prose,
    read_stored_rows,
    table,
)
from tests.support.frames import rows
from tests.support.sessions import physical_plan
from tidytill.llm import queries
from tidytill.llm.inputs import read_documents, read_table
from tidytill.llm.isolation import IsolationForest
from tidytill.llm.quality import drop_low_quality, evaluate_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_labels(spark, pairs):
    return table(spark, "doc_id long, quality int", pairs)


def test_anomaly_scores_increase_with_distance_from_training_data():
    inliers = np.column_stack(
        [np.random.default_rng(0).normal(0.3, 0.02, 500), np.zeros(500)]
    )
    centre, edge, outlier, novelty = IsolationForest.fit(inliers).scores(
        np.array([[0.3, 0], [0.36, 0], [0.9, 0], [0.3, 0.9]])
    )
    assert 0 < centre < edge < min(outlier, novelty) < 1


def test_counts_match_brute_force_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n ",
        "a",
        "a\na\n \n \na ",
        "😀 <é> a\u00a0b\x0b#",
        "x " * 6,
        "\0 \0",
    ]
    texts += [
        "a b c d e",
        "a b c d e",
        "w" * 70 + "\n" + "w" * 70,
        generate_prose(1, 90_000) * 2,
    ]
    scored_df = evaluate_quality(
        make_corpus(spark, enumerate(texts)), make_labels(spark, [])
    )
    assert collect_by_id(scored_df, *COUNT_COLUMNS) == dict(
        enumerate(map(brute_force.rule_counts, texts))
    )


def test_applies_only_base_rules_without_labels(spark):
    def make_repeat_text(n_words):
        return " ".join(["a b c d e", *map(str, range(n_words - 10)), "a b c d e"])

    texts = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 0",
        *map(make_repeat_text, (50, 49)),
        None,
    ]
    scored_df = evaluate_quality(
        make_corpus(spark, enumerate(texts)), make_labels(spark, [(0, None), (None, 1)])
    )
    expected = [(failed, not failed) for failed in (True, False, False, True, True)]
    assert collect_by_id(scored_df, "base_failed", "kept") == dict(enumerate(expected))


def test_drops_unseen_types_of_low_quality_text_and_preserves_columns(spark):
    clean = [(seed, generate_prose(seed, 40 + 3 * seed)) for seed in range(120)]
    uppercase = [(seed, generate_prose(seed, 80).upper()) for seed in range(200, 210)]
    unseen = [
        (300, generate_prose(1, 80).replace(" ", " | ")),
        (301, " ".join(map(str, range(5000, 5099)))),
    ]
    edge_cases = [(None, generate_prose(400, 90)), clean[100], (302, None)]
    labels = (
        [(n, 1) for n in range(80)] + [(n, 0) for n in range(200, 205)] + [(200, 1)]
    )
    docs = make_corpus(spark, clean + uppercase + unseen + edge_cases)
    filtered_df = drop_low_quality(docs, make_labels(spark, labels), training_rows=60)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        *((n,) for n in sorted([*range(120), 100])),
    ]
    plan = physical_plan(filtered_df)
    assert (
        plan.count("_count(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_drop_low_quality_is_consistent_with_evaluate_quality(any_session, data_root):
    docs = read_documents(any_session, data_root / "sf0.01")
    labels = read_table(any_session, data_root / "sf0.01", "labels")
    scored_df = evaluate_quality(docs, labels)
    assert rows(drop_low_quality(docs, labels), "doc_id") == rows(
        scored_df.filter("kept"), "doc_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(make_corpus(spark, []), make_labels(spark, [(1, 1)])).collect()
        == []
    )


def test_accuracy_on_held_out_labels(spark, data_root):
    labels = read_table(spark, data_root / "sf0.1", "labels")
    scored_df = evaluate_quality(
        read_documents(spark, data_root / "sf0.1"), labels.filter("doc_id % 2 = 0")
    )
    holdout_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        ~col("base_failed")
    )
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates == pytest.approx({0: 0, 1: 1}, abs=0.01)


def test_query_counts_match_brute_force(spark, data_root):
    docs = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    actual = collect_by_id(
        queries.quality_verdicts(spark, data_root / "sf0.01"), *COUNT_COLUMNS
    )
    assert actual == {doc_id: brute_force.rule_counts(text) for doc_id, text in docs}
