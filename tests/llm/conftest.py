import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.piece_model import DEFAULT_MODEL, PieceModel, load_model


@pytest.fixture(scope="session")
def corpus(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def model_content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="session")
def piece_model(model_content: bytes) -> PieceModel:
    return load_model(model_content)


@pytest.fixture(scope="session")
def library(model_content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_content)
