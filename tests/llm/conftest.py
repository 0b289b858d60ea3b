import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from bidlens.llm import tables
from bidlens.llm.vocabulary import DEFAULT_MODEL, Vocabulary, load_vocabulary
from tests.llm.support import get_physical_plan


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession, model_path: str) -> Vocabulary:
    return load_vocabulary(spark, model_path)


@pytest.fixture(scope="session")
def sentencepiece(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture
def without_broadcasts(as_if_large: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[str]]:
    """Capture the physical plans of the intermediate tables materialized during a test."""
    plans = []
    original_materialize = tables.materialize

    def materialize_spy(df: DataFrame, label: str) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(tables, "materialize", materialize_spy)
    yield plans
