"""SentencePiece BPE encoding and decoding, using a table of each prefix's last token to encode.

Two tokens are compatible if applying BPE merges to their concatenation yields the same two tokens.
A sequence is the encoding of its text if and only if all adjacent tokens are compatible, so every
prefix of an encoding is also an encoding. Exactly one of the tokens ending at a position is thus
compatible with the last token of the preceding text. A single Aho-Corasick pass computes that token
for every prefix, and the ids are recovered by backtracking from the end.

Texts are first split into units at boundaries that no token can span. Each distinct unit is encoded
once, and the table computation is vectorized across units, one byte position at a time.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidytill.llm.piece_matching import TokenCompatibility, TokenAutomaton
from tidytill.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
# Sentinel bytes that never occur in UTF-8. The first marks control ids, which end a byte sequence.
_CONTROL_MARK, _INVALID_BYTE = b"\xff", b"\xfe"
# With fewer active units than this, a scalar loop is faster than vectorized processing.
_MIN_VECTORIZED_BATCH = 32


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


class PieceCodec:
    """Batch text encoder and decoder. Lookup tables are built lazily on first use."""

    def __init__(self, model: PieceModel):
        self.model = model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, adding the BOS and EOS ids to each."""
        prefix = " " if self.model.dummy_prefix else ""
        prefixed = (
            text and prefix + text.replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        )
        encoded = [text.encode() for text in prefixed]
        data = b"".join(encoded)
        offsets = np.cumsum([0, *map(len, encoded)])

        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._automaton.may_span(np.frombuffer(data, np.uint8))
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        ids = self._encode_units(units.dictionary).take(units.indices)

        id_offsets = ids.offsets.to_numpy()[np.searchsorted(splits, offsets)]
        special_ids = np.tile([self.model.begin_id, self.model.end_id], len(texts))
        flat_ids = np.insert(
            ids.values.to_numpy(), np.repeat(id_offsets, 2)[1:-1], special_ids
        )
        return pa.ListArray.from_arrays(
            id_offsets + 2 * np.arange(len(id_offsets)), flat_ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, replacing each invalid UTF-8 byte with U+FFFD.

        Null lists decode to empty strings, null ids are skipped, and out-of-vocabulary ids map to
        the unknown token.
        """
        model = self.model
        flat = ids.flatten().fill_null(model.begin_id).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(model.kinds)), flat, model.kinds.index(UNKNOWN)
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat)), b""
        )
        texts = []
        for start, data in zip(offsets, joined.to_pylist()):
            text = "".join(map(_decode_utf8_lossy, data.split(_CONTROL_MARK)))
            if model.dummy_prefix and text.startswith(" "):
                kinds = (model.kinds[piece_id] for piece_id in flat[start:])
                if next(kind for kind in kinds if kind != CONTROL) == NORMAL:
                    text = text[1:]
            texts.append(text)
        return pa.array(texts, pa.string())

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        offsets = np.append(0, pc.binary_length(units).to_numpy().cumsum())
        data = np.frombuffer(units.buffers()[2] or b"", np.uint8, offsets[-1])
        table = self._last_tokens(data, offsets)

        is_token_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._automaton.sizes[table[positions]]
            active = np.flatnonzero(positions >= starts)
            starts = starts[active]
            positions = positions[active]
        ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets), table[ends].astype("int32")
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte, return the last token in the encoding of the unit prefix ending at it.

        Falls back to the byte's own id where no token ends, e.g. in an out-of-vocabulary character.
        """
        automaton = self._automaton
        table = self._byte_ids[data]
        positions, ends = offsets[:-1], offsets[1:]
        states = np.zeros(len(positions), np.int64)
        consumed = 0
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            states = automaton.moves[states, data[positions]]
            consumed = consumed + 1
            pending = positions
            tokens = automaton.longest[states]
            while len(matched := np.flatnonzero(tokens != automaton.no_token)):
                pending = pending[matched]
                tokens = tokens[matched]
                sizes = automaton.sizes[tokens]
                previous = np.where(
                    sizes < consumed, table[pending - sizes], automaton.no_token
                )
                is_compatible = self._compatibility.of_pairs(previous, tokens)
                table[pending[is_compatible]] = tokens[is_compatible]
                tokens = np.where(
                    is_compatible, automaton.no_token, automaton.shorter[tokens]
                )
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]

        for resume_at, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist()
        ):
            for position in range(resume_at, end):
                state = automaton.moves.item(state, data.item(position))
                for token, size in automaton.matches(state):
                    is_first = position - size < resume_at - consumed
                    previous = (
                        automaton.no_token if is_first else table.item(position - size)
                    )
                    if self._compatibility.of_pair(previous, token):
                        table[position] = token
                        break
        return table

    def _pieces(self, kind: int) -> list[tuple[int, str]]:
        pieces = enumerate(self.model.texts)
        return [
            (piece_id, text)
            for piece_id, text in pieces
            if self.model.kinds[piece_id] == kind
        ]

    @cached_property
    def _tokens(self) -> dict[int, str]:
        return {
            piece_id: text.replace(_SPACE_MARK, " ")
            for piece_id, text in self._pieces(NORMAL)
        }

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        by_byte = {
            int(text.strip("<>"), 16): piece_id for piece_id, text in self._pieces(BYTE)
        }
        return np.array([by_byte[byte] for byte in range(256)])

    @cached_property
    def _automaton(self) -> TokenAutomaton:
        return TokenAutomaton(self._tokens, len(self.model.texts))

    @cached_property
    def _compatibility(self) -> TokenCompatibility:
        return TokenCompatibility(self._tokens, self.model.scores)

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = {
            piece_id: token.encode() for piece_id, token in self._tokens.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        surfaces[self.model.kinds.index(UNKNOWN)] = self.model.unknown_text.encode()
        surfaces[self._byte_ids[ord(_CONTROL_MARK)]] = _INVALID_BYTE
        piece_ids = range(len(self.model.kinds))
        return pa.array(
            [surfaces.get(piece_id, _CONTROL_MARK) for piece_id in piece_ids]
        )
