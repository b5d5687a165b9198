"""Shared corpus and vocabulary fixtures."""

import pytest

from tastemesh.llm.bpe import ByteBpe, tokenizer_file


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return ByteBpe.from_json(tokenizer_file("byte_bpe_50k.json"))
