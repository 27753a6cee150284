import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpora import collect_by_id, generate_prose, table
from tests.support.frames import rows
from tidytill.llm.inputs import TEXT_SCHEMAS, read_documents, piece_model_path

CLEAN_TEXTS = {seed: generate_prose(seed, 150 + seed) for seed in range(40)}
BENCHMARK_QUESTION = generate_prose(99, 30)


def write_folder(spark, data_dir, texts):
    tables = {
        "documents": [
            (doc_id, text, None, "test", len(text or "")) for doc_id, text in texts
        ],
        "labels": [(doc_id, int(doc_id < 100), 0) for doc_id in (*range(30), 100)],
        "benchmark": [(1, BENCHMARK_QUESTION)],
    }
    for name, data in tables.items():
        table(spark, TEXT_SCHEMAS[name], data).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    low_quality = [
        (100, CLEAN_TEXTS[1].upper()),
        (-1, CLEAN_TEXTS[2].upper()),
        (101, None),
        (102, ""),
        (103, "Hi"),
    ]
    duplicates = [
        (3, CLEAN_TEXTS[3]),
        (110, CLEAN_TEXTS[4]),
        (111, f"{CLEAN_TEXTS[5]} and more"),
    ]
    contaminated = [(120, f"{generate_prose(50, 200)} {BENCHMARK_QUESTION}")]
    # The email address is fictitious.
    with_pii = [(130, f"{generate_prose(51, 30_000)} jo@mail.example")]
    texts = [*CLEAN_TEXTS.items(), *low_quality, *duplicates, *contaminated, *with_pii]
    return write_folder(spark, tmp_path_factory.mktemp("planted"), texts)


def test_each_stage_drops_expected_documents_from_previous_output(spark, planted):
    docs, dropped_ids = read_documents(spark, planted), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, planted)
        assert output_df.dtypes == docs.dtypes
        output_df = table(spark, TEXT_SCHEMAS["documents"], output_df.collect())
        dropped_ids.append(
            set(collect_by_id(docs, "text")) - set(collect_by_id(output_df, "text"))
        )
        docs = output_df
    assert dropped_ids == [{-1, 100, 101, 102, 103}, {110, 111}, {120}, set()]
    assert all(n_chars == len(text) for n_chars, text in rows(docs, "n_chars", "text"))


def test_token_ids_decode_to_clean_and_redacted_texts(spark, planted):
    decode = sentencepiece.SentencePieceProcessor(model_file=piece_model_path()).decode
    encoded = rows(corpus_pipeline.run(spark, planted), "doc_id", "ids")
    assert [(doc_id, decode(ids)) for doc_id, ids in encoded] == [
        *CLEAN_TEXTS.items(),
        (130, f"{generate_prose(51, 30_000)} [EMAIL]"),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
