"""Small made-up documents with the odd rows that real tables hold."""

import pytest

LONG_LINE = "This notice stands under many of the pages, in the same words."

# Invented for the tests: empty and null texts, ties, repeated rows, one very long text.
ROWS = [
    (1, "The cat sat on the mat and looked at the rain for a while.", "en", "a"),
    (2, "The  cat sat on\tthe mat and looked at the rain for a while.", "en", "a"),
    (3, None, "en", "b"),
    (4, "", None, None),
    (5, "Le chat dort sur le tapis et regarde la pluie pendant un moment.", "fr", "b"),
    (5, "Le chat dort sur le tapis et regarde la pluie pendant un moment.", "fr", "b"),
    (6, "▁ blank  runs\n\n\x00 and 😀 ünïcode \u3000", "en", None),
    (7, "word " * 30_000, "en", "a"),
    (None, "A text without an id.", "en", "a"),
    *((10 + n, f"Own line {n}\n  {LONG_LINE.upper()} \nlast {n}", "en", "c") for n in range(6)),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def rows():
    return ROWS


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def crowded(docs):
    """The same documents with columns named like those that operators work with."""
    from pyspark.sql import functions as F

    names = ["id", "key", "at", "size", "copies", "n", "words", "labels", "distance", "print", "n_words", "run",
             "_id", "_text", "_source", "_size", "_copies", "_dropped", "row"]
    return docs.withColumns({name: F.lit("x") for name in names})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
