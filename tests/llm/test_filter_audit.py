"""The filter audit against a run of every order over every document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from velotrip.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int, part string"


def failed_filters(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id, text, _ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }
    return {name for name, fails in found.items() if fails}


def audit_by_hand(rows: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    """Counts of each part, order and step, from one document after another."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    counts = defaultdict(lambda: [0] * 6)
    parts = {row[2] or "" for row in rows}
    failed = [failed_filters(row, rows) for row in rows]
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            left = [(row[0], fails) for row, fails in zip(rows, failed) if (row[2] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                removed = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                counts[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(name in fails for _, fails in everyone) - len(removed),
                    sum(fails == {name} for _, fails in everyone),
                    sum(i in good for i in removed),
                    sum(i in toxic for i in removed),
                ]
    shapley = defaultdict(int)
    for (part, order, step), found in counts.items():
        shapley[part, order[step - 1]] += found[1]
    return {(p, o, s): [*found, shapley[p, o[s - 1]]] for (p, o, s), found in counts.items()}


@pytest.fixture(scope="module")
def mixed_rows() -> list[tuple]:
    """Texts on both sides of every border, copies across parts, repeated rows."""
    varied = " ".join(f"word{i}" for i in range(100))
    texts = [
        varied,
        varied.rsplit(" ", 1)[0],  # 99 words
        varied + " #",  # no white space here, but a symbol
        " ".join(["same"] * 21 + [f"w{i}" for i in range(79)]),  # 80 different words in 100
        " ".join(["same"] * 22 + [f"w{i}" for i in range(78)]),
        "A" + "b" * 9,  # one capital in ten characters
        "A" + "b" * 8,
        "É" * 9 + "A",
        "",
        None,
        "\u001f \v\f",
        "x " * 60_000 + "$",
    ]
    rows = [(i, text, "en" if i % 3 else None) for i, text in enumerate(texts)]
    rows += [(100 + i, varied, ["en", "de", ""][i % 3]) for i in range(40)]
    return [*rows, (0, varied, "en"), (0, varied, "en"), (None, varied, "de"), (None, "", "de")]


def test_audit_equals_every_order_by_hand(spark, mixed_rows):
    labels = [(0, 1, 0), (2, 0, 1), (4, 1, 1), (5, None, 1), (101, 1, None), (102, 1, 0), (102, 0, 1), (999, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, 7) for row in mixed_rows], "doc_id long, text string, lang string, n int").repartition(4)
    found = audit_filters(docs, spark.createDataFrame([(*row, "own") for row in labels], LABELS)).collect()
    named = [label for label in labels if label[0] is not None]
    assert {tuple(row[:3]): list(row[3:]) for row in found} == audit_by_hand(mixed_rows, named)
    assert len(found) == 600 * 3


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], LABELS)).count() == 0
