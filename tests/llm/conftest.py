import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A table of (doc_id, text), with columns whose names the jobs use themselves."""

    def table(*rows, source="s"):
        data = [(i, t, source, "en", 0, "x", "y") for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, source string, lang string, size int, digest string, ids string")

    return table
