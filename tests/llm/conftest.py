"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators also use for columns of their own.
CLASHING = "shard string, slot string, key string, hits string, _id string, _bucket string, class_id string, score string"


def prose(seed: int, words: int, vocabulary: str = "en") -> str:
    """Invented words that follow a seed."""
    rng = random.Random(f"{vocabulary}{seed}")
    parts = {"en": "th er on an re he in ed nd ha", "de": "sch ung ein ber ver keit der ich zu lich"}[vocabulary].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null and empty texts, null and repeated ids, copies, near copies, and a very long text."""
    text = prose(1, 300)
    rows = [
        (1, text, "en", "a"),
        (2, text, "en", "b"),
        (2, text, "en", "b"),
        (3, text.rsplit(" ", 1)[0] + " changed", None, None),
        (4, None, "en", "a"),
        (5, "", "en", "a"),
        (6, " \n\t.,!", None, None),
        (None, prose(2, 50), "en", "a"),
        (None, None, None, None),
        (7, prose(3, 120, "de"), "de", "a"),
        (7, prose(4, 80, "de"), "de", "b"),
        (8, prose(5, 60_000), "en", "a"),
        (9, "ok", "en", "c"),
        (10, "x" * 50_000, "en", "c"),
    ]
    return [(*r, len(r[1]) if r[1] is not None else None) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def clashing_docs(spark):
    rows = [(*r, *["mine"] * 8) for r in odd_rows()]
    return spark.createDataFrame(rows, f"{DOCUMENT}, {CLASHING}")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
