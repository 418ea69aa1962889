"""Fixtures for building and tokenizing small synthetic document tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feedweir.llm.queries import END_ID, TOKENIZER
from feedweir.llm.tokenizer import tokenizer_path
from tests.llm.support import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def documents(frame) -> Callable[[Sequence], DataFrame]:
    """Return a factory for document DataFrames with extra columns that collide with the operators' internal names."""

    def build_documents(
        rows: Sequence, schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        df = frame(rows, schema)
        return df.withColumns(
            {
                name: lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return build_documents


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls ``tokenizers`` directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
