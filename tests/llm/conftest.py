import random

import pytest

#: Rows with what real tables also hold; made up for the tests.
ODD_TEXTS = [None, "", " \t\n ", "one", "One two", "a  b \n  c ", "é ü  x", "x" * 5000, "<|role|>end<_|", "tab\tand   wide", "\x00 nul"]


@pytest.fixture(scope="session")
def prose():
    """A maker of reproducible made-up texts of ``n`` words."""

    def make(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i if i else None, text, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, node string")
