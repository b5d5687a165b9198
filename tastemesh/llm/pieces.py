"""SentencePiece encoding over Arrow batches.

Pieces never span word boundaries, so each distinct word in a batch is encoded only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tastemesh.llm.batches import unflatten_bytes, flatten_bytes

# The character that SentencePiece uses to represent a space.
_SPACE = "▁"
_WORDS_PER_CALL = 8_192


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model that prepends a space to each text and starts a piece at every word.

    The model is loaded on the driver and broadcast to the executors.
    """

    definition: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        definition = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=definition)
        pieces = processor.id_to_piece(list(range(len(processor))))
        spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        if spans_words or not processor.encode("a", out_type=str)[0].startswith(_SPACE):
            raise ValueError(
                f"{path} does not begin a piece with a space at every word"
            )
        return cls(definition)

    def shared(self, spark: SparkSession) -> Callable[[], PieceCodec]:
        """Broadcast the model and return a function that gets the codec, cached per worker."""
        broadcast_model = spark.sparkContext.broadcast({"definition": self.definition})

        def get_codec() -> PieceCodec:
            if "codec" not in broadcast_model.value:
                broadcast_model.value["codec"] = PieceCodec(
                    broadcast_model.value["definition"]
                )
            return broadcast_model.value["codec"]

        return get_codec


class PieceCodec:
    """A worker-side SentencePiece encoder and decoder, with a lookup table of piece bytes."""

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        self._tokens = pa.array(
            map(self._bytes_of, range(len(self._processor))), pa.binary()
        )
        self._sizes = pc.binary_length(self._tokens).to_numpy()

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE, " ").encode()

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Encode texts to token IDs. Each must include the leading space the model would add."""
        data, text_offsets = flatten_bytes(prefixed_texts)
        is_space = data == 0x20
        may_end_space = is_space | (data == _SPACE.encode()[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = is_space[1:-1] & ~may_end_space[:-2] & ~is_space[2:]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._encode_words(pc.binary_replace_slice(words.dictionary, 0, 1, ""))
        ids = ids.take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, lengths = [np.empty(0, np.int32)], [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._processor.encode(word_batch, num_threads=1)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.extend(map(len, encoded))
        return pa.ListArray.from_arrays(
            np.cumsum(lengths, dtype=np.int32), np.concatenate(ids)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs from :meth:`encode` to bytes."""
        data, token_offsets = flatten_bytes(self._tokens.take(ids.values))
        return unflatten_bytes(data, token_offsets[ids.offsets.to_numpy()])

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the length of each token in bytes."""
        return self._sizes[ids]
