"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree"


def rows(texts):
    return [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]


# Null, empty, blank, one word, equal texts, a shared passage, non-ASCII, control characters, and a long text.
ODD_TEXTS = [
    None, "", " \n\t ", "word", PASSAGE, PASSAGE, f"Before it all {PASSAGE} and after", "Ünïcode ÉÀ ΟΔΟΣ 日本語 🙂 ﬁ",
    "a\x00b\x01c \x1c \x85 d", "<|endoftext|> as text", " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000)), "x" * 20_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(rows(ODD_TEXTS), SCHEMA)


@pytest.fixture(scope="session")
def awkward_documents(spark):
    """Repeated rows, a null id, and columns named like the operators' own."""
    repeated = [*rows(ODD_TEXTS)[:8], rows(ODD_TEXTS)[4], (None, PASSAGE, None, None, None)]
    df = spark.createDataFrame(repeated, SCHEMA)
    return df.selectExpr("*", "'x' AS score", "1 AS shard", "'y' AS spans", "2 AS n_words", "3 AS component_id", "4 AS piece", "'z' AS hash", "0 AS label")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(12)] + [(50, None, None)], "doc_id long, quality int, toxic int")
