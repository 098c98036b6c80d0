import pytest

# Made-up rows that every operator must cope with: no id, no text, empty and
# blank texts, repeated rows, a very long text, and columns with clashing names.
ODD_ROWS = [
    (None, "a row without an id"), (1, None), (2, ""), (3, " \n\t\n"), (4, "one"), (5, "twice the same row"),
    (5, "twice the same row"), (6, "long " * 50_000), (7, "ÀÉ ñandú 日本語 🎉\x00\x85 end"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")
    return make


@pytest.fixture(scope="session")
def odd(spark, documents):
    """Odd rows with further columns named as operators might name theirs."""
    from pyspark.sql import functions as F
    names = ["runs", "label", "labels", "n_words", "key", "log_weight", "draw", "repeated_id", "contaminated_id", "n_lines"]
    return documents(ODD_ROWS).withColumns({name: F.lit(None).cast("string") for name in names})
