import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sha256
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
from tidytill.llm.inputs import piece_model_path
from tidytill.llm.piece_codec import PieceCodec
from tidytill.llm.piece_model import PieceModel
from tidytill.llm.tokenization import PieceTokenizer, tokenize_documents

DIGEST_COLUMNS = ("n_tokens", "ids_sha256", "decoded_sha256")
TOKEN_IDS = st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PieceModel.read(piece_model_path()))


def reference_token_ids(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


def reference_digests(processor, text):
    ids = reference_token_ids(processor, text)
    packed = struct.pack(f"<{len(ids)}I", *ids)
    return len(ids), hashlib.sha256(packed).hexdigest(), sha256(processor.decode(ids))


@settings(max_examples=1500, deadline=None)
@given(text=st.text() | st.text("  ▁\n\t\0.-=*aeinst01😀é", max_size=60))
def test_encode_matches_sentencepiece(library, codec, text):
    assert codec.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


def test_all_pieces_and_repeated_characters_match_sentencepiece(library, codec):
    pieces = codec.model.texts
    texts = [piece + suffix for piece, suffix in zip(pieces, pieces[7:] + pieces[:7])]
    texts += [f"a{char * count}b" for char in " ▁-=.*a0\n_#" for count in range(70)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(max_examples=1500, deadline=None)
@given(ids=TOKEN_IDS)
def test_decode_matches_sentencepiece(library, codec, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_rejects_non_bpe_model(tmp_path):
    # Deliberately corrupt the model by appending a trainer spec that sets the type to unigram.
    (tmp_path / "model").write_bytes(
        Path(piece_model_path()).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not a byte-pair model"):
        PieceModel.read(tmp_path / "model")


def test_tokenizes_edge_case_rows_without_shuffle(spark, library):
    docs = [
        (None, " "),
        (1, None),
        (2, ""),
        (3, "</s> <0x41> ▁x"),
        (4, "😀\0"),
        (4, "😀\0"),
    ]
    docs += [(5, generate_prose(1, 100_000)), (6, "ab" * 50_000)]
    encoded_df = tokenize_documents(make_corpus(spark, docs), piece_model_path())
    assert rows(encoded_df, "doc_id", *DIGEST_COLUMNS, "ids") == [
        (doc_id, *reference_digests(library, text), reference_token_ids(library, text))
        for doc_id, text in docs
    ]
    assert "Exchange" not in physical_plan(encoded_df)
    assert (
        tokenize_documents(make_corpus(spark, []), piece_model_path()).collect() == []
    )


def test_round_trips_text_and_decodes_edge_case_ids(spark):
    tokenizer = PieceTokenizer(spark, piece_model_path())
    text = "  Two\tlines,\n😀 "
    encoded_df = make_corpus(spark, [(1, text)]).select(
        "doc_id", tokenizer.encode().alias("ids")
    )
    edge_case_df = table(
        spark, "doc_id long, ids array<int>", [(2, None), (3, []), (4, [None, 40_000])]
    )
    decoded_df = encoded_df.union(edge_case_df).select(
        "doc_id", tokenizer.decode().alias("text")
    )
    assert collect_by_id(decoded_df, "text") == {1: text, 2: "", 3: "", 4: " ⁇ "}


def test_query_matches_sentencepiece(spark, data_root, library):
    docs = read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    actual = collect_by_id(
        queries.piece_tokens(spark, data_root / "sf0.01"), *DIGEST_COLUMNS
    )
    assert actual == {doc_id: reference_digests(library, text) for doc_id, text in docs}
