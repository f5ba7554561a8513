"""Fixtures for the corpus operators."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from shelftally.llm.queries import TOKENIZER_FILE
from shelftally.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a reference encoder that gets token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
