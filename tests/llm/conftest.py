from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from bracketloom.llm.bpe import get_tokenizer_path
from bracketloom.llm.pieces import PieceVocabulary
from bracketloom.llm.queries import PIECE_MODEL


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
