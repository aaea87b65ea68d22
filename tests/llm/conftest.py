import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts, with ids from 1, and columns whose names clash with results."""
    def build(texts, ids=None):
        rows = [(i, t, "en", "s", "x", 7) for i, t in zip(ids or range(1, len(texts) + 1), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, start int")

    return build
