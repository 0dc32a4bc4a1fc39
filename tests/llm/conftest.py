import pytest

#: Rows that every operator must survive: no text, blank texts, a repeated row, one very long word.
ODD_ROWS = [(900, None, None), (901, "", "a"), (902, " \n\t ", "b"), (903, "word word", None), (903, "word word", None), (904, "y" * 50_000, "b")]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with further
    columns whose names clash with those of results."""
    def make(rows, odd=True):
        rows = [(*r, "a")[:3] for r in rows] + (ODD_ROWS if odd else [])
        return spark.createDataFrame([(*r, "x", -1, None) for r in rows],
                                     "doc_id long, text string, source string, size string, kept int, quality string")

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences: ``prose(seed, n)`` has ``n`` words."""
    import random

    parts = "ka lo mi ren tas vol ber nu sha dor pel qui".split()

    def make(seed, n):
        r = random.Random(seed)
        return " ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(n))

    return make
