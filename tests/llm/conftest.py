import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, copies string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of (doc_id, text, source), with extra columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "xx", s, None, "s", "r", "c", "q") for i, t, s in rows], DOCUMENT)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Invented texts: null, empty, blank, long, repeated, near copies, ties."""
    words = [f"w{i}" for i in range(400)]
    base = " ".join(words[:120])
    return make_docs([
        (1, base, "a"), (2, base, "a"), (2, base, "a"), (3, base.replace("w60 ", "other "), None), (4, None, "b"), (5, "", "b"), (6, " \n\t ", "c"),
        (7, "one two", "c"), (8, "One  TWO", "d"), (None, "without an id", "a"), (9, " ".join(words * 40), "a"),
        (10, "é" * 300 + " " + base[200:420] + " ü end.", "e"), (11, " ".join(words[200:330]), "e"), (4, "same id, other text " + base[:150], "b")])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
