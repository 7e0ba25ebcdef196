import pytest

from tests.conftest import spark  # the session of the other tests

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, with two extra columns whose names clash."""
    def build(texts, ids=None, sources=None):
        ids = range(len(texts)) if ids is None else ids
        sources = ["s"] * len(texts) if sources is None else sources
        return spark.createDataFrame(
            [(i, t, "en", s, len(t or ""), "extra", "extra") for i, t, s in zip(ids, texts, sources)],
            DOCUMENT)
    return build
