import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Make a documents table of (doc_id, text) rows, with columns that operators use inside."""

    def make(rows):
        rows = [(i, t, "en", "s", 0, 1.0, "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, component string")

    return make
