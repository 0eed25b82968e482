import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies int, id string"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes documents from (doc_id, text) pairs, with two extra columns whose names operations use themselves."""
    def make(pairs):
        rows = [(i, t, "en", f"s{(i or 0) % 2}" if i != 3 else None, len(t or ""), 7, "x") for i, t in pairs]
        return spark.createDataFrame(rows, DOCS)
    return make
