"""Documents made up for the tests of the corpus operators."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

DOCS = "doc_id long, text string, n_words string, row int"


def made_up_words(n: int, seed: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and empty, null, short, long and
    accented texts."""
    base, passage = made_up_words(120, 1), " ".join(made_up_words(60, 2))
    near = [*base]
    near[40] = "changed"
    return {
        1: " ".join(base),
        2: " ".join(near),
        3: " ".join(base),
        4: " ".join(made_up_words(80, 3)) + ". " + passage,
        5: passage + "\n" + " ".join(made_up_words(90, 4)),
        6: "",
        7: None,
        8: "two words",
        9: "Two  WORDS!",
        10: "é" * 130 + " ünder dem Tisch",
        11: "x" + "é" * 130,
        12: "spam " * 60,
        13: " ".join(made_up_words(4000, 5)),
        14: " \n\t ",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, None, i) for i, text in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
