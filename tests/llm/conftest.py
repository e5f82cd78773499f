import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, name string, row long, part int"
# Made-up texts: nulls, empty ones, copies, odd white space and characters, and a very long word.
ODD = [
    (7, "The same words\nand a second line of the text", "en", "b", 1, "x", 5, 0),
    (3, "The same words\nand a second line of the text", "en", "b", None, None, None, None),
    (3, "The same words\nand a second line of the text", "en", "b", None, None, None, None),
    (9, None, None, None, None, None, None, None),
    (2, "", "en", None, 0, "", 0, 0),
    (None, "no id here", "en", "a", 10, "y", 1, 1),
    (4, "x" * 30_000, "en", "a", 30_000, "y", 1, 1),
    (5, "Straße   é \x1c\x1d İI <|endoftext|>don't 12.5²　漢字 🙂🙂", "de", "é", 1, "z", 2, 2),
    (6, " \t\r\n\x0b\x0c ", "de", "é", 1, "z", 2, 2),
    (-1, "a" * 8192 + "b" * 8192, "en", "a", 1, "z", 2, 2),
    (11, "a" * 8192 + "b" * 8192, "en", "a", 1, "z", 2, 2),
    (12, "b" * 8192 + "a" * 8192, "en", "a", 1, "z", 2, 2),
    (13, "b" * 8192 + "a" * 8193, "en", "a", 1, "z", 2, 2),
]


@pytest.fixture(scope="session")
def make(spark):
    """Build a documents table, with extra columns, from rows or pairs of id and text."""

    def build(rows):
        full = [tuple(r) + (None,) * (8 - len(r)) for r in rows]
        return spark.createDataFrame(full, COLUMNS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd(make):
    return make(ODD)


@pytest.fixture(scope="session")
def words():
    """A seeded writer of made-up sentences."""
    rng = random.Random(5)

    def write(n, vocabulary=2000):
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

    return write


def rows(df):
    return [tuple(r) for r in df.collect()]
