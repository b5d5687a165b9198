"""Vectorized tokenization of an Arrow batch of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.llm.batches import unflatten_bytes, flatten_bytes


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated tokens of a batch of texts, with ASCII letters lowercased.

    Attributes:
        vocabulary: the distinct tokens.
        ids: each token's index in the vocabulary.
        text_bounds: the token offset of each text, followed by the total token count.
        piece_bounds: the equivalent offsets for non-empty segments.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    text_bounds: np.ndarray
    piece_bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes, terminators: bytes = b""
    ) -> TokenizedTexts:
        """Split texts into tokens on ASCII ``separators`` and into segments on ``terminators``."""
        data, byte_offsets = flatten_bytes(pc.ascii_lower(texts))
        class_lookup = np.zeros(256, np.uint8)
        class_lookup[list(separators)], class_lookup[list(terminators)] = 1, 2
        classes = class_lookup[data]
        in_token = classes == 0
        follows_delimiter = np.append(True, ~in_token)
        follows_delimiter[byte_offsets] = True
        is_start = in_token & follows_delimiter[:-1]
        chars = data[in_token]
        starts = np.flatnonzero(is_start)
        tokens = unflatten_bytes(
            chars, np.append(np.flatnonzero(is_start[in_token]), len(chars))
        )
        encoded = tokens.dictionary_encode()
        text_bounds = np.searchsorted(starts, byte_offsets)
        is_bound = np.zeros(len(starts) + 1, bool)
        is_bound[text_bounds] = is_bound[
            np.searchsorted(starts, np.flatnonzero(classes == 2))
        ] = True
        vocabulary = encoded.dictionary.cast(pa.string())
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            text_bounds,
            np.flatnonzero(is_bound),
        )
