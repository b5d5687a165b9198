"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

from tastemesh.llm.bpe import ByteBpe, decode_ids, encode_text
from tastemesh.llm.collocations import (
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from tastemesh.llm.decontamination import drop_contaminated, find_contamination
from tastemesh.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tastemesh.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tastemesh.llm.license_scan import scan_licenses
from tastemesh.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from tastemesh.llm.parity_sketch import Resemblance
from tastemesh.llm.pieces import PieceModel
from tastemesh.llm.pii import replace_personal_data
from tastemesh.llm.positional_index import (
    PositionalIndex,
    build_positional_index,
    find_phrases,
)
from tastemesh.llm.secret_scan import scan_secrets
from tastemesh.llm.token_alignment import align_corpus
from tastemesh.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tastemesh.llm.vector_index import build_vector_index
from tastemesh.llm.vector_search import nearest_vectors
from tastemesh.llm.warc import read_warc, resolve_revisits, write_warc

__all__ = [
    "ByteBpe",
    "PieceModel",
    "PositionalIndex",
    "Resemblance",
    "align_corpus",
    "assemble_sequences",
    "build_positional_index",
    "build_vector_index",
    "cut_pieces",
    "decode_ids",
    "drop_contaminated",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "drop_toxic",
    "encode_text",
    "exact_duplicates",
    "find_contamination",
    "find_phrases",
    "fit_toxicity",
    "frequent_phrases",
    "near_duplicates",
    "nearest_vectors",
    "pack_pieces",
    "read_warc",
    "replace_personal_data",
    "resolve_revisits",
    "scan_licenses",
    "scan_secrets",
    "score_collocations",
    "score_toxicity",
    "top_collocations",
    "write_warc",
]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
