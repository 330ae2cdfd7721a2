import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot int, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls in every column, blank, repeated and
    long texts, repeated ids, and extra columns named like results."""
    long = " ".join(f"word{i % 977} the" for i in range(30_000))
    plain = "the quick brown fox jumps over the lazy dog near the old river bank today"
    texts = [None, "", " \n\t", "one", "one two", plain, plain, plain + " again", long, "É a b  c\n\nd", "!!! ### $$$"]
    rows = [(i, t, "en" if i % 2 else None, "a", 1, 7, "x") for i, t in enumerate(texts)]
    rows += [(None, plain, "de", None, None, None, None), (3, "one", "en", "a", 3, 7, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
