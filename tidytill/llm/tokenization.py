"""SentencePiece encoding and decoding of documents, without a shuffle."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from tidytill.llm.batches import (
    chunked_udf,
    select_id_and_text,
    map_chunks,
    broadcast_model,
    text_or_empty,
)
from tidytill.llm.piece_codec import PieceCodec
from tidytill.llm.piece_model import PieceModel


class PieceTokenizer:
    """Column functions for a SentencePiece model loaded from a local path on the driver.

    The vocabulary is broadcast. Its size depends on the model file, not on the corpus.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = broadcast_model(spark, PieceCodec(PieceModel.read(model_path)))

    def encode(self, col_name: str = "text") -> Column:
        """Encode a text column as token ids, adding BOS and EOS, without truncation.

        Null or empty text yields only BOS and EOS. Strings like ``</s>`` are treated as plain text.
        """
        codec = self._codec
        return chunked_udf(lambda texts: codec.value.encode(texts), "array<int>")(
            text_or_empty(col_name)
        )

    def decode(self, col_name: str = "ids") -> Column:
        """Decode a column of token ids. Nulls yield no text; out-of-range ids decode as unknown."""
        codec = self._codec
        return chunked_udf(lambda ids: codec.value.decode(ids), "string")(col_name)


def _tokenize_batch(codec: Broadcast, with_ids: bool, docs: pa.RecordBatch) -> tuple:
    ids = codec.value.encode(docs["text"])
    packed = np.split(ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1])
    decoded = codec.value.decode(ids).cast(pa.binary()).to_pylist()
    digests = (
        [hashlib.sha256(row).hexdigest() for row in rows] for rows in (packed, decoded)
    )
    return docs["doc_id"], ids.value_lengths(), *digests, *([ids] if with_ids else [])


def tokenize_documents(
    docs: DataFrame, model_path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, two audit digests and optionally ``ids`` for each row.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes
    the decoded UTF-8 text. Null or empty text yields only BOS and EOS, and long texts are not
    truncated. Duplicate rows and rows with a null id are encoded normally. Extra columns are
    ignored, and empty input returns no rows.
    """
    codec = broadcast_model(docs.sparkSession, PieceCodec(PieceModel.read(model_path)))
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" if with_ids else ""
    return map_chunks(
        select_id_and_text(docs), partial(_tokenize_batch, codec, with_ids), schema
    )
