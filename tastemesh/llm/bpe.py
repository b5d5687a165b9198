"""Byte-level BPE encoding and decoding over Arrow batches.

The tokenizers library applies the merges. Because words repeat, each batch is split at guaranteed
pre-tokenizer boundaries, and only fragments missing from the worker's cache go to the library.
"""

from __future__ import annotations

import base64
import json
import os
import string
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tastemesh.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    iter_slices,
    sanitise_text,
)

SLICE_BYTES = 4 << 20

_SLICE_IDS = 1 << 19
_KNOWN_BYTES = 8 << 20
_FRAGMENTS_PER_CALL = 256
_REPLACEMENT = "�".encode()
# Bytes that map to themselves in a byte-level vocabulary: the printable part of Latin-1.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes that can start a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to its vocabulary character. Unprintable bytes are numbered from U+0100."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE]
    return {byte: chr(byte) for byte in _PRINTABLE} | {
        byte: chr(0x100 + i) for i, byte in enumerate(unprintable)
    }


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary for the standard byte-level pre-tokenizer.

    It is loaded on the driver and broadcast to the executors.
    """

    definition: str

    @classmethod
    def from_json(cls, path: str | Path) -> ByteBpe:
        """Load a vocabulary from a JSON file in the tokenizers library's format."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in spec["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        return cls(json.dumps(spec | {"truncation": None, "padding": None}))

    @classmethod
    def from_ranks(cls, path: str | Path) -> ByteBpe:
        """Load ``base64(token) rank`` lines. A merge's priority is the rank of the merged token."""
        byte_encoder = bytes_to_unicode()
        ranks = {
            "".join(byte_encoder[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def shared(self, spark: SparkSession) -> Callable[[], Codec]:
        """Return a getter for a per-worker codec whose fragment cache is reused across tasks."""
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})

        def get_codec() -> Codec:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = Codec(ByteBpe(broadcast.value["definition"]))
            return broadcast.value["codec"]

        return get_codec


class Codec:
    """A worker-side BPE encoder and decoder with a lookup table of token bytes."""

    def __init__(self, vocabulary: ByteBpe):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        token_to_id = self._tokenizer.get_vocab(with_added_tokens=False)
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        self._unknown = max([*token_to_id.values(), *special_tokens]) + 1
        byte_decoder = {ord(char): byte for byte, char in bytes_to_unicode().items()}
        tokens = [_REPLACEMENT] * (self._unknown + 1)
        for token, token_id in token_to_id.items():
            tokens[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token_id, token in special_tokens.items():
            tokens[token_id] = token.content.encode()
        self._tokens = pa.array(tokens, pa.binary())
        data, offsets = flatten_bytes(self._tokens)
        is_char_start = data & 0xC0 != 0x80
        self._sizes = np.diff(offsets)
        self._characters = np.diff(np.cumsum(np.append(0, is_char_start))[offsets])
        self._continues = ~is_char_start[offsets[:-1]]
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        split_points = _fragment_bounds(data, offsets)
        fragments = unflatten_bytes(data, split_points).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(split_points, offsets)), ids.values
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Encode distinct fragments through the cache, evicting its newer half when it is full."""
        if self._known.nbytes > _KNOWN_BYTES:
            midpoint = len(self._known) // 2
            self._known, self._known_ids = (
                self._known[:midpoint],
                self._known_ids[:midpoint],
            )
        matches = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_fragments(uncached)]
        )
        self._known = pa.concat_arrays([self._known, uncached])
        return self._known_ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode multiple fragments per tokenizer call, then split the token ids by byte offset."""
        data, offsets = flatten_bytes(fragments)
        can_concat = _is_split_point(data, offsets) & (np.diff(offsets, append=0) > 1)
        can_concat[::_FRAGMENTS_PER_CALL] = False
        chunks = (
            unflatten_bytes(data, offsets[~can_concat]).cast(pa.string()).to_pylist()
        )
        ids = array("i")
        for chunk in chunks:
            ids.fromlist(
                self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.asarray(ids)
        list_offsets = np.searchsorted(
            np.cumsum(self._sizes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end offsets, in code points, of the tokens from :meth:`encode`."""
        flat_ids = ids.values.to_numpy()
        list_offsets = ids.offsets.to_numpy()
        char_offsets = np.cumsum(
            np.append(0, self._characters[flat_ids]), dtype=np.int32
        )
        text_starts = np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
        starts = char_offsets[:-1] - text_starts - self._continues[flat_ids]
        ends = char_offsets[1:] - text_starts
        return pa.ListArray.from_arrays(list_offsets, starts), pa.ListArray.from_arrays(
            list_offsets, ends
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        data, offsets = flatten_bytes(self._tokens.take(lookup_ids))
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return unflatten_bytes(data, offsets[np.cumsum(np.append(0, token_counts))])

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token."""
        return self._sizes[ids]


def _is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a space or line feed that ends a run of whitespace.

    The pre-tokenizer regex starts a new match there, so both sides can be encoded independently.
    """
    mask = positions < len(data) - 1
    current_bytes = data[positions[mask]]
    next_bytes = data[positions[mask] + 1]
    mask[mask] = ((current_bytes == 0x20) | (current_bytes == 0x0A)) & ~_byte_isin(
        next_bytes, _WHITESPACE_LEAD_BYTES
    )
    return mask


def _fragment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split points between texts, before words, and between a letter and a comma or full stop."""
    whitespace_indices = np.flatnonzero(data <= 0x20)
    punct_indices = np.flatnonzero((data == 0x2C) | (data == 0x2E))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_indices] = _is_split_point(data, whitespace_indices)
    is_boundary[punct_indices] = _byte_isin(
        data[punct_indices - 1], [*string.ascii_letters.encode()]
    )
    # The lookahead from a text's last byte is invalid because it reads into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_isin(data: np.ndarray, members: list[int]) -> np.ndarray:
    return np.isin(np.arange(256), members)[data]


def encode_text(
    rows: DataFrame,
    vocabulary: ByteBpe,
    text: str = "text",
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add token ``ids`` and, with ``offsets``, each token's ``starts`` and ``ends`` in code points.

    If a character is split across tokens, each of them spans the whole character. ``round_trip``
    adds the ``decoded_bytes`` of :func:`decode_ids` without sending the ids to Python again.

    A null text yields no tokens, and special token strings are encoded as ordinary text. Each row,
    including duplicates, is encoded independently and without truncation, so empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.
    """
    output_cols = dict.fromkeys(
        ["ids", "starts", "ends"] if offsets else ["ids"], "array<int>"
    )
    output_cols |= {"decoded_bytes": "binary"} if round_trip else {}
    get_codec = vocabulary.shared(rows.sparkSession)

    def encode_slice(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        spans = codec.offsets(ids) if offsets else []
        decoded = [codec.decode(ids)] if round_trip else []
        return pa.StructArray.from_arrays([ids, *spans, *decoded], list(output_cols))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_codec()
        for texts in batches:
            for row_slice in iter_slices(
                texts, SLICE_BYTES // min(len(output_cols), 2)
            ):
                yield encode_slice(codec, texts[row_slice])

    encode_udf = F.arrow_udf(encode, ", ".join(map(" ".join, output_cols.items())))
    tokens = encode_udf(sanitise_text(text))
    return rows.withColumns({name: tokens[name] for name in output_cols})


def decode_ids(rows: DataFrame, vocabulary: ByteBpe, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids, adding its exact ``decoded_bytes`` and its ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A character truncated at either end of the list decodes to U+FFFD, as does a null or unknown id.
    A null list is treated as empty. Existing columns with the same names as the output columns are
    overwritten.
    """
    get_codec = vocabulary.shared(rows.sparkSession)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_codec()
        for id_lists in batches:
            yield from (
                codec.decode(id_lists[row_slice])
                for row_slice in iter_slices(id_lists, _SLICE_IDS)
            )

    decoded_bytes = F.arrow_udf(decode, "binary")(ids)
    return rows.withColumns(
        {
            "decoded_bytes": decoded_bytes,
            "decoded_text": F.make_valid_utf8(decoded_bytes.cast("string")),
        }
    )
