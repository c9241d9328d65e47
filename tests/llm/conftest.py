import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, row string, shard int, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with columns whose names operators use themselves."""

    def build(*pairs):
        rows = [(i, t, "en" if i is None or i % 2 else None, f"s{(i or 0) % 3}", 9.0, "r", 7, "k") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null and empty texts, a very long one, repeated rows and null ids."""
    long_text = " ".join(f"word{i % 5000}" for i in range(120_000))
    return documents((1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, "one two"), (5, "one two"), (None, "one two"), (None, None))
